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
), problems AS (
  SELECT *, CASE
    WHEN raw_value IS NULL THEN NULL
    WHEN column_name IN ('name', 'title', 'content')
      THEN if(length(raw_value) > 255, 'too_long', NULL)
    WHEN column_name = 'rating' THEN CASE
      WHEN NOT regexp_full_match(raw_value, ' *[+-]?\d+(\.\d+)? *') THEN 'not_a_number'
      WHEN coalesce(abs(rounded) > 9.9, true) THEN 'overflow' END
    WHEN NOT regexp_full_match(raw_value, ' *[+-]?\d+ *') THEN 'not_a_number'
    WHEN TRY_CAST(raw_value AS BIGINT) IS NULL THEN 'overflow' END AS problem
  FROM (
    SELECT *, regexp_extract(raw_value, '[+-]?\d+(\.\d\d?)?') AS hundredths,
           round(TRY_CAST(hundredths AS DECIMAL(20, 2)), 1) AS rounded
    FROM cells
  )
), faults AS (
  SELECT row_id, CASE
    WHEN count(problem) > 0 THEN 'type'
    WHEN count(raw_value) < count(*) THEN 'not_null'
    WHEN bool_or(column_name = 'rating' AND rounded NOT BETWEEN 0 AND 5) THEN 'domain' END AS fault
  FROM problems GROUP BY row_id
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
), new_keys AS (
  SELECT min(row_id) AS row_id
  FROM staged_keys JOIN faults USING (row_id) ANTI JOIN stored_keys USING (table_name, key_text)
  WHERE fault IS NULL GROUP BY table_name, key_text
), relevant AS (
  SELECT * FROM ids
  WHERE table_name IN ('ratings', 'tags', 'hasagenre') OR row_id IN (SELECT row_id FROM new_keys)
), parents(column_name, id) AS (
  SELECT 'userid', userid FROM users
  UNION ALL SELECT 'movieid', movieid FROM movies
  UNION ALL SELECT 'tagid', tagid FROM taginfo
  UNION ALL SELECT 'genreid', genreid FROM genres
  UNION ALL
  SELECT column_name, id FROM relevant WHERE table_name IN ('users', 'movies', 'taginfo', 'genres')
), orphans AS (
  SELECT row_id, column_name, table_name, id AS missing_id
  FROM relevant ANTI JOIN parents USING (column_name, id)
  WHERE table_name IN ('ratings', 'tags', 'hasagenre') AND id IS NOT NULL
)
SELECT s.row_id, s.table_name, CASE
  WHEN f.row_id IS NULL THEN 'unknown_table'
  WHEN fault IS NOT NULL THEN fault
  WHEN s.row_id IN (SELECT row_id FROM orphans) THEN 'foreign_key'
  WHEN s.row_id IN (SELECT row_id FROM new_keys) THEN 'accepted'
  ELSE 'primary_key' END AS verdict
FROM staged_rows s LEFT JOIN faults f ON f.row_id = s.row_id
