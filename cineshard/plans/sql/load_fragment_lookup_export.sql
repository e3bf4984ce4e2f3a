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
), by_range AS (
  SELECT CAST(greatest(ceil(rating) - 1, 0) AS INTEGER) AS fragment, *
  FROM parsed WHERE rating BETWEEN 0 AND 5
), dealt AS (
  SELECT CAST(position % 5 AS INTEGER) AS fragment, *
  FROM (SELECT row_number() OVER (ORDER BY line_id) - 1 AS position, * FROM parsed WHERE good)
), labelled AS (
  SELECT 'RangeRatingsPart' || fragment AS fragment_name, userid, movieid, rating FROM by_range
  UNION ALL
  SELECT 'RoundRobinRatingsPart' || fragment, userid, movieid, rating FROM dealt
)
SELECT output_name, concat(fragment_name, ',', userid, ',', movieid, ',', rating) AS line
FROM labelled
JOIN (VALUES ('RangeQueryOut.txt', 1.5, 3.5), ('PointQueryOut.txt', 4.5, 4.5))
  t(output_name, lo, hi) ON rating BETWEEN lo AND hi
