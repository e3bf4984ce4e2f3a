WITH norms AS (
  SELECT movieid, sqrt(sum(rating * rating)) AS norm FROM ratings GROUP BY movieid HAVING norm > 0
), pairs AS (
  SELECT a.movieid, b.movieid AS neighbour, count(*) AS common_users,
         sum(a.rating * b.rating) AS dot
  FROM ratings a JOIN ratings b ON a.userid = b.userid AND a.movieid <> b.movieid
  GROUP BY ALL HAVING count(*) >= 3
), scored AS (
  SELECT p.movieid, neighbour, common_users, dot / (a.norm * b.norm) AS similarity
  FROM pairs p JOIN norms a ON a.movieid = p.movieid JOIN norms b ON b.movieid = p.neighbour
)
SELECT movieid, CAST(row_number() OVER nearest_first AS INTEGER) AS place,
       neighbour, common_users, similarity
FROM scored
WINDOW nearest_first AS (PARTITION BY movieid ORDER BY round(similarity, 9) DESC, neighbour)
QUALIFY place <= 10
