SELECT name, avg(rating) AS rating
FROM ratings JOIN (SELECT DISTINCT * FROM hasagenre) USING (movieid) JOIN genres USING (genreid)
GROUP BY name
