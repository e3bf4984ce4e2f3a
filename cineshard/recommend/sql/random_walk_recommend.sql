WITH RECURSIVE subject AS (
  SELECT userid FROM ratings GROUP BY userid HAVING count(*) >= 4
  ORDER BY CAST(abs(sum(rating * 10 - 39)) AS BIGINT) / count(*), userid LIMIT 1
), own AS (
  SELECT movieid, rating FROM ratings JOIN subject USING (userid)
), edges(source, target) AS (
  SELECT unnest(['u' || userid, 'm' || movieid]), unnest(['m' || movieid, 'u' || userid])
  FROM ratings WHERE rating > 3.9
), moves AS (
  SELECT source, target, 0.85 / count(*) OVER (PARTITION BY source) AS share, 0.00 AS extra
  FROM edges
  UNION ALL SELECT 'u' || userid, 'u' || userid, 0, 0.15 FROM subject
), walk(step, node, mass) AS (
  SELECT 0, 'u' || userid, CAST(1 AS DOUBLE) FROM subject
  UNION ALL
  SELECT step + 1, target, sum(mass * share + extra)
  FROM walk JOIN moves ON source = node WHERE step < 10 GROUP BY step, target
)
SELECT CAST(node[2:] AS BIGINT) AS movieid, mass AS score
FROM walk
WHERE step = 10 AND mass > 0 AND node LIKE 'm%' AND node NOT IN (SELECT 'm' || movieid FROM own)
