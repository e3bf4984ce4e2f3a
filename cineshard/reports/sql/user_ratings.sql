WITH subject AS (
  SELECT userid FROM ratings GROUP BY userid HAVING count(*) >= 4
  ORDER BY CAST(abs(sum(rating * 10 - 39)) AS BIGINT) / count(*), userid LIMIT 1
), own AS (
  SELECT movieid, rating FROM ratings JOIN subject USING (userid)
)
SELECT * FROM own
