SELECT CAST(i AS INTEGER) AS fragment, seq, userid, movieid, rating
FROM movierating JOIN range(12) t(i)
  ON rating <= 5 * (i + 1) / 12 AND (rating > 5 * i / 12 OR i = 0 AND rating = 0)
