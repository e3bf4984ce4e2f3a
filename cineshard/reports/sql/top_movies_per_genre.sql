WITH members AS (
  SELECT DISTINCT movieid, name FROM hasagenre JOIN genres USING (genreid)
), rated AS (
  SELECT movieid, count(*) AS rating_count,
         CAST(sum(rating) * 10 AS BIGINT) / (10 * count(*)) AS average
  FROM ratings GROUP BY movieid HAVING count(*) >= 10
)
SELECT name, CAST(row_number() OVER best_first AS INTEGER) AS place,
       movieid, title, rating_count, average
FROM rated JOIN members USING (movieid) JOIN movies USING (movieid)
WINDOW best_first AS (PARTITION BY name ORDER BY average DESC, rating_count DESC, movieid)
QUALIFY place <= 10
