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
), parents(column_name, id) AS (
  SELECT 'userid', userid FROM users
  UNION ALL SELECT 'movieid', movieid FROM movies
  UNION ALL SELECT 'tagid', tagid FROM taginfo
  UNION ALL SELECT 'genreid', genreid FROM genres
  UNION ALL
  SELECT column_name, id FROM ids WHERE table_name IN ('users', 'movies', 'taginfo', 'genres')
), orphans AS (
  SELECT row_id, column_name, table_name, id AS missing_id
  FROM ids ANTI JOIN parents USING (column_name, id)
  WHERE table_name IN ('ratings', 'tags', 'hasagenre') AND id IS NOT NULL
)
SELECT * FROM orphans
