WITH all_rows(table_name, userid, movieid, tagid, genreid) AS (
  SELECT 'users', userid, NULL, NULL, NULL FROM users
  UNION ALL SELECT 'movies', NULL, movieid, NULL, NULL FROM movies
  UNION ALL SELECT 'taginfo', NULL, NULL, tagid, NULL FROM taginfo
  UNION ALL SELECT 'genres', NULL, NULL, NULL, genreid FROM genres
  UNION ALL SELECT 'ratings', userid, movieid, NULL, NULL FROM ratings
  UNION ALL SELECT 'tags', userid, movieid, tagid, NULL FROM tags
  UNION ALL SELECT 'hasagenre', NULL, movieid, NULL, genreid FROM hasagenre
)
SELECT table_name, count(*) AS row_count,
       count(*) FILTER (
         userid IN (SELECT userid FROM delete_requests)
         OR movieid IN (SELECT movieid FROM delete_requests)
         OR tagid IN (SELECT tagid FROM delete_requests)
         OR genreid IN (SELECT genreid FROM delete_requests)
       ) AS deleted_rows
FROM all_rows GROUP BY table_name
