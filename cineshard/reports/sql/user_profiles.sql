WITH members AS (
  SELECT DISTINCT movieid, name FROM hasagenre JOIN genres USING (genreid)
), favourites AS (
  SELECT userid, name AS top_genre, avg(rating) AS top_genre_average
  FROM ratings JOIN members USING (movieid) GROUP BY userid, name
  QUALIFY row_number() OVER (PARTITION BY userid ORDER BY count(*) DESC, name) = 1
), rated AS (
  SELECT userid, count(*) AS n, avg(rating) AS average FROM ratings GROUP BY userid
), tagged AS (
  SELECT userid, count(*) AS n FROM tags GROUP BY userid
)
SELECT userid, coalesce(rated.n, 0) AS rating_count, coalesce(tagged.n, 0) AS tag_count,
       average, top_genre, top_genre_average
FROM users
LEFT JOIN rated USING (userid) LEFT JOIN tagged USING (userid) LEFT JOIN favourites USING (userid)
