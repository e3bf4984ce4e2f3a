WITH extents(subject, min_key, max_key) AS (
  SELECT 'rating', min(rating), max(rating) FROM movierating WHERE isfinite(rating)
  UNION ALL
  SELECT 'collection', min(collection), max(collection) FROM boxoffice WHERE isfinite(collection)
  UNION ALL
  SELECT 'movieid', min(movieid), max(movieid)
  FROM (SELECT movieid FROM movierating UNION ALL SELECT movieid FROM boxoffice)
)
SELECT *, (max_key - min_key) / 5 AS width FROM extents
