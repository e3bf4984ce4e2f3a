WITH RECURSIVE centred AS (
  SELECT userid, movieid, rating - avg(rating) OVER () AS residual FROM ratings
), links(to_movie, source, target, residual) AS (
  SELECT true, userid, movieid, residual FROM centred
  UNION ALL SELECT false, movieid, userid, residual FROM centred
), offsets(step, id, shift) AS (
  -- Even steps hold the users' offsets and odd steps the movies'.
  SELECT DISTINCT 0, userid, CAST(0 AS DOUBLE) FROM ratings
  UNION ALL
  SELECT step + 1, target, sum(residual - shift) / (count(*) + 5)
  FROM offsets JOIN links ON source = id AND to_movie = (step % 2 = 0)
  WHERE step < 19 GROUP BY step, target
)
SELECT movieid, count(*) AS rating_count, avg(rating) AS average,
       (SELECT avg(rating) FROM ratings) + shift AS adjusted
FROM ratings JOIN offsets ON id = movieid AND step = 19
GROUP BY movieid, shift
