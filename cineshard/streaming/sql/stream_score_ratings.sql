WITH means AS (
  SELECT movieid, avg(rating) AS mean FROM ratings GROUP BY movieid
), candidates AS (
  SELECT DISTINCT userid, movieid, mean
  FROM movierating JOIN means USING (movieid) ANTI JOIN ratings USING (userid, movieid)
), predictions AS (
  SELECT t.userid, t.movieid,
         sum((1 - abs(t.mean - h.mean) / 5) * h.rating)
         / nullif(sum(1 - abs(t.mean - h.mean) / 5), 0) AS prediction
  FROM candidates t JOIN (FROM ratings JOIN means USING (movieid)) h ON h.userid = t.userid
  GROUP BY ALL
)
SELECT seq, userid, movieid, prediction, round(prediction, 9) > 3.9 AS recommended
FROM movierating JOIN predictions USING (userid, movieid)
WHERE prediction IS NOT NULL
