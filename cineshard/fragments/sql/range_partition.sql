WITH by_range AS (
  SELECT CAST(greatest(ceil(rating) - 1, 0) AS INTEGER) AS fragment, *
  FROM movierating WHERE rating BETWEEN 0 AND 5
)
SELECT fragment, seq, userid, movieid, rating FROM by_range
