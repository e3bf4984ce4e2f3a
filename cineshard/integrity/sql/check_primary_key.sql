WITH required(table_name, column_name) AS (
  SELECT table_name, unnest(names) FROM (VALUES
    ('users', ['userid', 'name']), ('movies', ['movieid', 'title']),
    ('taginfo', ['tagid', 'content']), ('genres', ['genreid', 'name']),
    ('ratings', ['userid', 'movieid', 'rating', 'ts']),
    ('tags', ['userid', 'movieid', 'tagid', 'ts']), ('hasagenre', ['movieid', 'genreid'])
  ) t(table_name, names)
), cells AS (
  SELECT row_id, table_name, column_name, raw_value
  FROM staged_rows UNPIVOT INCLUDE NULLS (
    raw_value FOR column_name IN (userid, movieid, tagid, genreid, name, title, content, rating, ts)
  ) JOIN required USING (table_name, column_name)
), ids AS (
  SELECT row_id, table_name, column_name,
         list_position(['userid', 'movieid', 'tagid', 'genreid'], column_name) AS place,
         if(regexp_full_match(raw_value, ' *[+-]?\d+ *'), TRY_CAST(raw_value AS BIGINT), NULL) AS id
  FROM cells WHERE column_name LIKE '%id'
), staged_keys AS (
  SELECT row_id, table_name, string_agg(id, ',' ORDER BY place) AS key_text
  FROM ids GROUP BY ALL HAVING count(id) = count(*)
), stored_keys(table_name, key_text) AS (
  SELECT 'users', concat(userid) FROM users
  UNION ALL SELECT 'movies', concat(movieid) FROM movies
  UNION ALL SELECT 'taginfo', concat(tagid) FROM taginfo
  UNION ALL SELECT 'genres', concat(genreid) FROM genres
  UNION ALL SELECT 'ratings', concat_ws(',', userid, movieid) FROM ratings
  UNION ALL SELECT 'tags', concat_ws(',', userid, movieid, tagid) FROM tags
  UNION ALL SELECT 'hasagenre', concat_ws(',', movieid, genreid) FROM hasagenre
)
SELECT table_name, key_text, count(*) - count(row_id) AS stored_count,
       count(row_id) AS staged_count, min(row_id) AS first_row_id
FROM (SELECT * FROM staged_keys UNION ALL BY NAME SELECT * FROM stored_keys)
GROUP BY ALL HAVING count(*) > 1
