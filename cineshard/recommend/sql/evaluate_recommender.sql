WITH history AS (
  SELECT * FROM ratings WHERE ts < 1704067200
), tests AS (
  SELECT * FROM ratings WHERE ts >= 1704067200
), means AS (
  SELECT movieid, avg(rating) AS mean FROM history GROUP BY movieid
), predictions AS (
  SELECT t.userid, t.movieid, t.rating,
         sum((1 - abs(t.mean - h.mean) / 5) * h.rating)
         / nullif(sum(1 - abs(t.mean - h.mean) / 5), 0) AS prediction
  FROM (FROM tests LEFT JOIN means USING (movieid)) t
  LEFT JOIN (FROM history JOIN means USING (movieid)) h ON h.userid = t.userid
  GROUP BY ALL
)
SELECT count(*) AS test_count, count(prediction) AS predicted_count,
       sqrt(avg((prediction - rating) ** 2)) AS rmse, avg(abs(prediction - rating)) AS mae,
       count(*) FILTER (round(prediction, 9) > 3.9) AS recommended_count,
       count(*) FILTER (round(prediction, 9) > 3.9 AND rating > 3.9) AS hit_count
FROM predictions
