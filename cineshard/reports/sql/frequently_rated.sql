SELECT title, count(*) AS countofratings
FROM ratings JOIN movies USING (movieid)
GROUP BY title HAVING count(*) >= 10
