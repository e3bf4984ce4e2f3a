SELECT 'range' AS layout, * FROM movierating WHERE rating BETWEEN 0 AND 5
UNION ALL
SELECT 'round_robin', * FROM movierating
