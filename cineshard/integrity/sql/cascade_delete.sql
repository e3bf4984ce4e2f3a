WITH all_rows(table_name, userid, movieid, tagid, genreid) AS (
  SELECT 'users', userid, NULL, NULL, NULL FROM users
  UNION ALL SELECT 'movies', NULL, movieid, NULL, NULL FROM movies
  UNION ALL SELECT 'taginfo', NULL, NULL, tagid, NULL FROM taginfo
  UNION ALL SELECT 'genres', NULL, NULL, NULL, genreid FROM genres
  UNION ALL SELECT 'ratings', userid, movieid, NULL, NULL FROM ratings
  UNION ALL SELECT 'tags', userid, movieid, tagid, NULL FROM tags
  UNION ALL SELECT 'hasagenre', NULL, movieid, NULL, genreid FROM hasagenre
)
SELECT * FROM all_rows r
WHERE NOT EXISTS (SELECT 1 FROM delete_requests d WHERE d.userid = r.userid)
  AND NOT EXISTS (SELECT 1 FROM delete_requests d WHERE d.movieid = r.movieid)
  AND NOT EXISTS (SELECT 1 FROM delete_requests d WHERE d.tagid = r.tagid)
  AND NOT EXISTS (SELECT 1 FROM delete_requests d WHERE d.genreid = r.genreid)
