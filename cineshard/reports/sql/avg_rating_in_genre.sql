WITH members AS (
  SELECT DISTINCT movieid, name FROM hasagenre JOIN genres USING (genreid)
)
SELECT avg(rating) AS average FROM ratings JOIN members USING (movieid) WHERE name = 'Comedy'
