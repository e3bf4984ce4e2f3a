WITH members AS (
  SELECT DISTINCT movieid, name FROM hasagenre JOIN genres USING (genreid)
), months AS (
  SELECT name, CAST(date_trunc('month', make_timestamp(ts * 1000000)) AS DATE) AS month_start,
         count(*) AS rating_count, sum(rating) AS total
  FROM ratings JOIN members USING (movieid)
  WHERE ts BETWEEN 1 AND 4102444799
  GROUP BY ALL
)
SELECT name, month_start, rating_count, total / rating_count AS average,
       sum(total) OVER to_date / sum(rating_count) OVER to_date AS running_average
FROM months
WINDOW to_date AS (PARTITION BY name ORDER BY month_start)
