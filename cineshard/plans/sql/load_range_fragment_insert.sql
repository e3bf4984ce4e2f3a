WITH parsed AS (
  SELECT line_id, file_name, good,
         CAST(CASE WHEN good THEN regexp_extract(line, '\d+') END AS BIGINT) AS userid,
         CAST(CASE WHEN good THEN split_part(line, '::', 2) END AS BIGINT) AS movieid,
         CAST(CASE WHEN good THEN split_part(line, '::', 3) END AS DOUBLE) AS rating
  FROM (
    SELECT *,
      regexp_full_match(line, '[\s\v]*\d{1,18}::\d{1,18}::-?\d+(\.\d+)?::\d+[\s\v]*') AS good
    FROM rating_lines
  )
), all_rows AS (
  SELECT false AS inserted, line_id AS turn, rating FROM parsed WHERE good
  UNION ALL SELECT true, seq, rating FROM movierating
), by_range AS (
  SELECT CAST(greatest(ceil(rating) - 1, 0) AS INTEGER) AS fragment, *
  FROM all_rows WHERE rating BETWEEN 0 AND 5
)
SELECT fragment, CAST(fragment AS DOUBLE) AS lower, CAST(fragment + 1 AS DOUBLE) AS upper,
       count(*) FILTER (NOT inserted) AS loaded_rows, count(*) FILTER (inserted) AS inserted_rows,
       coalesce(sum(rating), 0) AS rating_sum
FROM (SELECT CAST(unnest(range(5)) AS INTEGER) AS fragment) LEFT JOIN by_range USING (fragment)
GROUP BY fragment
