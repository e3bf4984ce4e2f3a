WITH dealt AS (
  SELECT CAST(position % 12 AS INTEGER) AS fragment, *
  FROM (SELECT row_number() OVER (ORDER BY seq) - 1 AS position, * FROM movierating)
)
SELECT position, fragment, seq, userid, movieid, rating FROM dealt
