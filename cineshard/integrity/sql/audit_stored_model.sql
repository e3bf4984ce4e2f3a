WITH all_rows(table_name, key, incomplete, label, rating, orphans) AS (
  SELECT 'users', [userid], userid IS NULL OR name IS NULL, name, NULL, 0 FROM users
  UNION ALL SELECT 'movies', [movieid], movieid IS NULL OR title IS NULL, title, NULL, 0 FROM movies
  UNION ALL SELECT 'genres', [genreid], genreid IS NULL OR name IS NULL, name, NULL, 0 FROM genres
  UNION ALL
  SELECT 'taginfo', [tagid], tagid IS NULL OR content IS NULL, content, NULL, 0 FROM taginfo
  UNION ALL
  SELECT 'ratings', [userid, movieid], list_count([userid, movieid, rating, ts]) < 4, NULL, rating,
         if(userid NOT IN (SELECT userid FROM users WHERE userid IS NOT NULL), 1, 0)
         + if(movieid NOT IN (SELECT movieid FROM movies WHERE movieid IS NOT NULL), 1, 0)
  FROM ratings
  UNION ALL
  SELECT 'tags', [userid, movieid, tagid], list_count([userid, movieid, tagid, ts]) < 4, NULL, NULL,
         if(userid NOT IN (SELECT userid FROM users WHERE userid IS NOT NULL), 1, 0)
         + if(movieid NOT IN (SELECT movieid FROM movies WHERE movieid IS NOT NULL), 1, 0)
         + if(tagid NOT IN (SELECT tagid FROM taginfo WHERE tagid IS NOT NULL), 1, 0)
  FROM tags
  UNION ALL
  SELECT 'hasagenre', [movieid, genreid], movieid IS NULL OR genreid IS NULL, NULL, NULL,
         if(movieid NOT IN (SELECT movieid FROM movies WHERE movieid IS NOT NULL), 1, 0)
         + if(genreid NOT IN (SELECT genreid FROM genres WHERE genreid IS NOT NULL), 1, 0)
  FROM hasagenre
)
SELECT table_name, count(*) AS row_count, count(*) FILTER (incomplete) AS null_rows,
       count(*) FILTER (length(label) > 255) AS too_long_rows,
       count(*) FILTER (rating NOT BETWEEN 0 AND 5) AS off_scale_rows,
       count(*) - count(DISTINCT key) AS repeated_rows, CAST(sum(orphans) AS BIGINT) AS orphan_ids
FROM all_rows GROUP BY table_name
