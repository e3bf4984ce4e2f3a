SELECT column_name, key_value, count(*) AS estimated_rows
FROM movierating UNPIVOT (key_value FOR column_name IN (movieid, userid))
GROUP BY ALL HAVING 100 * count(*) >= (SELECT count(*) FROM movierating)
