WITH members AS (
  SELECT DISTINCT movieid, name FROM hasagenre JOIN genres USING (genreid)
)
SELECT avg(rating) AS average FROM ratings
SEMI JOIN (SELECT movieid FROM members WHERE name = 'Romance') USING (movieid)
ANTI JOIN (SELECT movieid FROM members WHERE name = 'Comedy') USING (movieid)
