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
)
SELECT row_id, column_name, table_name, raw_value, problem FROM problems WHERE problem IS NOT NULL
