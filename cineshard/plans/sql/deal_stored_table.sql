WITH loaded AS (
  SELECT (dense_rank() OVER (ORDER BY file_name) - 1) % 2 AS load_number, * FROM rating_lines
), good AS (
  SELECT row_number() OVER (ORDER BY load_number, file_name, line_id) - 1 AS position, line
  FROM loaded
  WHERE regexp_full_match(line, '[\s\v]*\d{1,18}::\d{1,18}::-?\d+(\.\d+)?::\d+[\s\v]*')
)
SELECT position, CAST(position % 5 AS INTEGER) AS fragment,
       CAST(regexp_extract(line, '\d+') AS BIGINT) AS userid,
       CAST(split_part(line, '::', 2) AS BIGINT) AS movieid,
       CAST(split_part(line, '::', 3) AS DOUBLE) AS rating
FROM good
