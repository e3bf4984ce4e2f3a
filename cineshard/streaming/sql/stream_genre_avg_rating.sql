SELECT name, count(*) AS rating_count, avg(r.rating) AS rating
FROM movierating r
JOIN (SELECT DISTINCT * FROM hasagenre) USING (movieid) JOIN genres USING (genreid)
WHERE r.rating BETWEEN 0 AND 5
GROUP BY name
