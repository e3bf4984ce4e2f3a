WITH all_keys AS (
  SELECT movieid AS id FROM movierating UNION SELECT movieid FROM boxoffice
), homes AS (
  SELECT id, CAST(min(i) AS INTEGER) AS fragment
  FROM (SELECT id, CAST(min(id) OVER () AS HUGEINT) AS lo, max(id) OVER () AS hi FROM all_keys)
  JOIN range(5) t(i) ON 5 * (id - lo) <= (i + 1) * (hi - lo)
  GROUP BY id
), per_key AS (
  SELECT id, fragment,
         (SELECT count(*) FROM movierating WHERE movieid = id) AS l,
         (SELECT count(*) FROM boxoffice WHERE movieid = id) AS r
  FROM homes
)
SELECT fragment, CAST(coalesce(sum(l), 0) AS BIGINT) AS left_rows,
       CAST(coalesce(sum(r), 0) AS BIGINT) AS right_rows,
       CAST(coalesce(sum(l * r), 0) AS BIGINT) AS joined_rows,
       first(id ORDER BY l * r DESC, id) FILTER (l * r > 0) AS top_key,
       nullif(max(l * r), 0) AS top_key_rows
FROM (SELECT CAST(unnest(range(5)) AS INTEGER) AS fragment) LEFT JOIN per_key USING (fragment)
GROUP BY fragment
