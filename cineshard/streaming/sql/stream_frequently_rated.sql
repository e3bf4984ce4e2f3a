WITH pairs AS (
  SELECT DISTINCT userid, movieid
  FROM movierating WHERE userid IS NOT NULL AND rating BETWEEN 0 AND 5
)
SELECT title, count(*) AS countofratings
FROM pairs JOIN movies USING (movieid)
GROUP BY title HAVING count(*) >= 10
