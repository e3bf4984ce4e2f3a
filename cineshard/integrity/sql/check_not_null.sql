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
)
SELECT row_id, column_name, table_name FROM cells WHERE raw_value IS NULL
