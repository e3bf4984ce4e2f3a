SELECT title, avg(rating) AS average FROM ratings JOIN movies USING (movieid) GROUP BY title
