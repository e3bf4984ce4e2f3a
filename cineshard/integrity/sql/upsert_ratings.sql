WITH feed AS (
  SELECT userid, movieid, round(TRY_CAST(CAST(rating AS VARCHAR) AS DECIMAL(38, 25)), 1) AS rating,
         CAST(floor(epoch(rated_at)) AS BIGINT) AS ts, seq
  FROM movierating
  WHERE rated_at IS NOT NULL
    AND userid IN (SELECT userid FROM users) AND movieid IN (SELECT movieid FROM movies)
), contenders AS (
  SELECT * FROM feed WHERE rating BETWEEN 0 AND 5
  UNION ALL SELECT userid, movieid, rating, ts, NULL FROM ratings
)
SELECT userid, movieid, CAST(rating AS DECIMAL(2, 1)) AS rating, ts,
       CASE WHEN seq IS NULL THEN 'kept'
            WHEN bool_or(seq IS NULL) OVER (PARTITION BY userid, movieid) THEN 'updated'
            ELSE 'inserted' END AS outcome
FROM contenders
QUALIFY row_number() OVER (PARTITION BY userid, movieid ORDER BY ts DESC, seq DESC NULLS LAST) = 1
