SELECT fragments, row_count, CAST(row_count % fragments AS INTEGER) AS next_fragment
FROM (SELECT unnest([5, 3]) AS fragments, count(*) AS row_count FROM movierating)
