WITH taken AS (
  SELECT *, row_number() OVER (ORDER BY collection) AS place, count(*) OVER () AS n
  FROM boxoffice WHERE isfinite(collection)
), cuts AS (
  SELECT collection AS cut FROM taken JOIN range(1, 5) t(i) ON place = (i * n + 4) // 5
)
SELECT (SELECT CAST(count(*) AS INTEGER) FROM cuts WHERE cut < collection) AS fragment,
       movieid, market, collection
FROM taken
