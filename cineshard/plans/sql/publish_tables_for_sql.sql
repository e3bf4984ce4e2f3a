SELECT edition, title, count(*) AS countofratings, avg(rating) AS average
FROM (
  SELECT 1 AS edition, * FROM ratings WHERE ts < 1704067200
  UNION ALL
  SELECT 2, * FROM ratings
) JOIN movies USING (movieid)
GROUP BY edition, title HAVING count(*) >= 10
