WITH contents(step, succeeded, row_count, total) AS (
  SELECT 'create', true, count(*), sum(rating) FROM ratings WHERE ts < 1704067200
  UNION ALL SELECT 'append', true, count(*), sum(rating) FROM ratings
  UNION ALL SELECT 'create_again', false, count(*), sum(rating) FROM ratings
  UNION ALL SELECT 'replace', true, count(*), sum(rating) FROM ratings WHERE rating > 3.9
)
SELECT step, succeeded, row_count, CAST(coalesce(total, 0) AS DOUBLE) AS rating_sum FROM contents
