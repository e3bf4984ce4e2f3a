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
), numbered AS (
  SELECT *, row_number() OVER (PARTITION BY file_name ORDER BY line_id) AS number FROM parsed
)
SELECT file_name, count(*) AS line_count, count(*) FILTER (NOT good) AS bad_lines,
       min(number) FILTER (NOT good) AS first_bad_line,
       if(bool_and(good), count(*), 0) AS loaded_rows,
       if(bool_and(good), sum(rating), NULL) AS rating_sum
FROM numbered GROUP BY file_name
