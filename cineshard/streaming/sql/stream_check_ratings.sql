WITH feed AS (
  SELECT DISTINCT *, round(TRY_CAST(CAST(rating AS VARCHAR) AS DECIMAL(38, 25)), 1) AS rounded
  FROM movierating
)
SELECT seq, CASE
  WHEN userid IS NULL OR movieid IS NULL OR rating IS NULL OR rated_at IS NULL THEN 'not_null'
  WHEN rounded IS NULL OR rounded NOT BETWEEN 0 AND 5 THEN 'domain'
  WHEN userid NOT IN (SELECT userid FROM users) THEN 'foreign_key'
  WHEN movieid NOT IN (SELECT movieid FROM movies) THEN 'foreign_key'
  WHEN (userid, movieid) IN (SELECT (userid, movieid) FROM ratings) THEN 'primary_key'
  ELSE 'passed' END AS verdict
FROM feed
