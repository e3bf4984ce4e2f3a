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
), latest AS (
  SELECT userid, movieid, arg_max(rating, line_id) AS file_rating
  FROM parsed WHERE good GROUP BY ALL
)
SELECT userid, movieid,
       CASE WHEN rating IS NULL THEN 'files_only' WHEN file_rating IS NULL THEN 'table_only'
            ELSE 'differs' END AS status,
       file_rating, rating AS stored_rating
FROM latest FULL JOIN ratings USING (userid, movieid)
WHERE file_rating IS DISTINCT FROM CAST(rating AS DOUBLE)
