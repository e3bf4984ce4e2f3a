WITH members AS (
  SELECT DISTINCT movieid, name FROM hasagenre JOIN genres USING (genreid)
), takings AS (
  SELECT name, movieid, sum(collection) AS amount
  FROM (SELECT DISTINCT * FROM boxoffice WHERE isfinite(collection)) JOIN members USING (movieid)
  GROUP BY ALL
), amounts AS (
  SELECT name, count(*) AS movie_count, sum(amount) AS collection FROM takings GROUP BY name
), opinions AS (
  SELECT name, count(rating) AS rating_count, avg(rating) AS average
  FROM takings LEFT JOIN ratings USING (movieid) GROUP BY name
)
SELECT * FROM amounts JOIN opinions USING (name)
