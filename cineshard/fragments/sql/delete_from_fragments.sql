WITH survivors AS (
  SELECT * FROM movierating r
  WHERE NOT EXISTS (SELECT 1 FROM delete_requests d WHERE d.userid = r.userid)
    AND NOT EXISTS (SELECT 1 FROM delete_requests d WHERE d.movieid = r.movieid)
), by_range AS (
  SELECT CAST(greatest(ceil(rating) - 1, 0) AS INTEGER) AS fragment, *
  FROM survivors WHERE rating BETWEEN 0 AND 5
), dealt AS (
  SELECT CAST(position % 5 AS INTEGER) AS fragment, *
  FROM (SELECT row_number() OVER (ORDER BY seq) - 1 AS position, * FROM survivors)
)
SELECT 'range' AS layout, fragment, seq, userid, movieid, rating FROM by_range
UNION ALL
SELECT 'round_robin', fragment, seq, userid, movieid, rating FROM dealt
