WITH subject AS (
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
)
SELECT * FROM similarity
