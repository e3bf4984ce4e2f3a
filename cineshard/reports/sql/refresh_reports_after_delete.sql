WITH marked AS (
  SELECT title, rating,
         NOT EXISTS (SELECT 1 FROM delete_requests d WHERE d.userid = r.userid)
         AND NOT EXISTS (SELECT 1 FROM delete_requests d WHERE d.movieid = r.movieid) AS stays
  FROM ratings r JOIN movies USING (movieid)
)
SELECT title, count(*) AS old_count, avg(rating) AS old_average,
       count(*) FILTER (stays) AS new_count, avg(rating) FILTER (stays) AS new_average,
       old_count >= 10 AND new_count < 10 AS left_frequent
FROM marked GROUP BY title HAVING new_count < old_count
