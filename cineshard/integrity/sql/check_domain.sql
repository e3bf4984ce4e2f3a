WITH readable AS (
  SELECT row_id,
    round(TRY_CAST(regexp_extract(rating, '[+-]?\d+(\.\d\d?)?') AS DECIMAL(20, 2)), 1) AS rounded
  FROM staged_rows
  WHERE table_name = 'ratings' AND regexp_full_match(rating, ' *[+-]?\d+(\.\d+)? *')
)
SELECT row_id, CAST(rounded AS DECIMAL(2, 1)) AS rating
FROM readable WHERE rounded NOT BETWEEN 0 AND 5 AND abs(rounded) <= 9.9
