WITH all_rows AS (
  SELECT NULL AS seq, userid, movieid, CAST(rating AS DOUBLE) AS rating FROM ratings
  UNION ALL SELECT seq, userid, movieid, rating FROM movierating
), numbered AS (
  SELECT row_number() OVER (ORDER BY seq NULLS FIRST, userid, movieid) - 1 AS position, *
  FROM all_rows
)
SELECT position, CAST(position % 5 AS INTEGER) AS fragment, userid, movieid, rating FROM numbered
