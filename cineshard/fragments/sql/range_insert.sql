WITH all_rows AS (
  SELECT NULL AS seq, userid, movieid, CAST(rating AS DOUBLE) AS rating FROM ratings
  UNION ALL SELECT seq, userid, movieid, rating FROM movierating
), by_range AS (
  SELECT CAST(greatest(ceil(rating) - 1, 0) AS INTEGER) AS fragment, *
  FROM all_rows WHERE rating BETWEEN 0 AND 5
)
SELECT fragment, userid, movieid, rating FROM by_range
