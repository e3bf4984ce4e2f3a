WITH means AS (
  SELECT movieid, avg(rating) AS mean FROM ratings GROUP BY movieid
), predictions AS (
  SELECT t.movieid, h.userid, bool_or(h.movieid = t.movieid) AS seen,
         sum((1 - abs(t.mean - h.mean) / 5) * h.rating)
         / nullif(sum(1 - abs(t.mean - h.mean) / 5), 0) AS prediction
  FROM means t, (FROM ratings JOIN means USING (movieid)) h
  GROUP BY ALL
)
SELECT movieid, count(*) FILTER (NOT seen) AS candidate_users,
       count(*) FILTER (NOT seen AND round(prediction, 9) > 3.9) AS audience
FROM predictions GROUP BY movieid
