WITH members AS (
  SELECT DISTINCT movieid, name FROM hasagenre JOIN genres USING (genreid)
), subject AS (
  SELECT userid FROM ratings GROUP BY userid HAVING count(*) >= 4
  ORDER BY CAST(abs(sum(rating * 10 - 39)) AS BIGINT) / count(*), userid LIMIT 1
), own AS (
  SELECT movieid, rating FROM ratings JOIN subject USING (userid)
), means AS (
  SELECT movieid, avg(rating) AS mean FROM ratings GROUP BY movieid
), similarity AS (
  SELECT a.movieid AS m1, b.movieid AS m2, 1 - abs(a.mean - b.mean) / 5 AS s, own.rating, m.title
  FROM means a JOIN movies m ON m.movieid = a.movieid, means b JOIN own ON own.movieid = b.movieid
  WHERE a.movieid NOT IN (SELECT movieid FROM own)
), comedies AS (SELECT movieid FROM members WHERE name = 'Comedy'),
romances AS (SELECT movieid FROM members WHERE name = 'Romance'),
titles AS (
  SELECT count(*) AS n, avg(rating) AS mean FROM ratings JOIN movies USING (movieid) GROUP BY title
), figures(table_name, row_count, total) AS (
  SELECT 'query1', count(DISTINCT genreid), CAST(sum(1) AS DOUBLE) FROM hasagenre
  UNION ALL SELECT 'query2', count(*), sum(mean) FROM (
    SELECT avg(rating) AS mean
    FROM ratings JOIN (SELECT DISTINCT * FROM hasagenre) USING (movieid)
    JOIN genres USING (genreid) GROUP BY name
  )
  UNION ALL SELECT 'temp1', count(*), sum(n) FROM titles
  UNION ALL SELECT 'query3', count(*), sum(n) FROM titles WHERE n >= 10
  UNION ALL SELECT 'query4', count(*), NULL FROM comedies
  UNION ALL SELECT 'query5', count(*), sum(mean) FROM titles
  UNION ALL SELECT 'query6', 1, avg(rating) FROM ratings WHERE movieid IN (FROM comedies)
  UNION ALL SELECT 'query7', 1, avg(rating) FROM ratings
    WHERE movieid IN (FROM comedies INTERSECT FROM romances)
  UNION ALL SELECT 'query8', 1, avg(rating) FROM ratings
    WHERE movieid IN (FROM romances EXCEPT FROM comedies)
  UNION ALL SELECT 'query9', count(*), sum(rating) FROM own
  UNION ALL SELECT 'similarity', count(*), sum(s) FROM similarity
  UNION ALL SELECT 'recommendation', count(*), NULL FROM (
    SELECT m1 FROM similarity GROUP BY m1 HAVING round(sum(s * rating) / nullif(sum(s), 0), 9) > 3.9
  )
)
SELECT * FROM figures
