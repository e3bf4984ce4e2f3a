WITH members AS (
  SELECT DISTINCT movieid, name FROM hasagenre JOIN genres USING (genreid)
)
SELECT movieid, title FROM movies JOIN members USING (movieid) WHERE name = 'Comedy'
