WITH members AS (
  SELECT DISTINCT movieid, name FROM hasagenre JOIN genres USING (genreid)
), pairs AS (
  SELECT DISTINCT a.name AS name_a, b.name AS name_b FROM genres a JOIN genres b ON a.name <> b.name
)
SELECT name_a, name_b,
       count(rating) FILTER (b.name IS NOT NULL) AS both_count,
       avg(rating) FILTER (b.name IS NOT NULL) AS both_average,
       count(rating) FILTER (b.name IS NULL) AS only_count,
       avg(rating) FILTER (b.name IS NULL) AS only_average
FROM pairs
LEFT JOIN members a ON a.name = name_a
LEFT JOIN members b ON b.name = name_b AND b.movieid = a.movieid
LEFT JOIN ratings r ON r.movieid = a.movieid
GROUP BY ALL
