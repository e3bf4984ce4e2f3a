WITH members AS (
  SELECT DISTINCT movieid, name FROM hasagenre JOIN genres USING (genreid)
), votes AS (
  SELECT movieid, content, count(DISTINCT userid) AS n
  FROM tags JOIN taginfo USING (tagid) GROUP BY ALL
)
SELECT movieid, title, coalesce(names, []) AS genre_names, coalesce(n, 0) AS rating_count,
       average, coalesce(contents[1:3], []) AS top_tags
FROM movies
LEFT JOIN (
  SELECT movieid, list(name ORDER BY name) AS names FROM members GROUP BY ALL
) USING (movieid)
LEFT JOIN (
  SELECT movieid, count(*) AS n, avg(rating) AS average FROM ratings GROUP BY ALL
) USING (movieid)
LEFT JOIN (
  SELECT movieid, list(content ORDER BY n DESC, content) AS contents FROM votes GROUP BY ALL
) USING (movieid)
