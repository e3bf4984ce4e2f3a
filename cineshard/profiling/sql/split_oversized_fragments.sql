WITH RECURSIVE amounts AS (
  SELECT collection AS v FROM boxoffice WHERE isfinite(collection)
), tree(lower, upper, depth, closed) AS (
  SELECT lo + (hi - lo) * i / 5, if(i = 4, hi, lo + (hi - lo) * (i + 1) / 5), 0, i = 0
  FROM (SELECT min(v) AS lo, max(v) AS hi, unnest(range(5)) AS i FROM amounts) WHERE lo IS NOT NULL
  UNION ALL
  SELECT unnest([lower, (lower + upper) / 2]), unnest([(lower + upper) / 2, upper]),
         depth + 1, unnest([closed, false])
  FROM (
    SELECT lower, upper, depth, closed
    FROM tree JOIN amounts ON v <= upper AND (v > lower OR closed)
    WHERE depth < 40
    GROUP BY ALL HAVING 20 * count(*) > (SELECT count(*) FROM amounts) AND min(v) < max(v)
  )
), leaves AS (
  SELECT lower, upper, depth, count(v) AS row_count, closed
  FROM (SELECT *, row_number() OVER () AS node FROM tree)
  LEFT JOIN amounts ON v <= upper AND (v > lower OR closed)
  GROUP BY node, lower, upper, depth, closed
  HAVING depth = 40 OR 20 * count(v) <= (SELECT count(*) FROM amounts) OR min(v) = max(v)
)
SELECT CAST(row_number() OVER (ORDER BY closed DESC, lower, upper) - 1 AS INTEGER) AS fragment,
       lower, upper, depth, row_count
FROM leaves
