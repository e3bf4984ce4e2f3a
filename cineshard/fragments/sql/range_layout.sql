WITH intervals AS (
  SELECT fragments, CAST(i AS INTEGER) AS fragment,
         5 * i / fragments AS lower, 5 * (i + 1) / fragments AS upper
  FROM (SELECT fragments, unnest(range(fragments)) AS i FROM (VALUES (5), (3)) t(fragments))
)
SELECT fragments, fragment, lower, upper, count(rating) AS row_count
FROM intervals LEFT JOIN movierating
  ON rating <= upper AND (rating > lower OR fragment = 0 AND rating = 0)
GROUP BY ALL
