SELECT userid, movieid, rating, rated_at, seq
FROM movierating
WHERE userid IS NOT NULL AND movieid IS NOT NULL AND rated_at IS NOT NULL AND rating BETWEEN 0 AND 5
QUALIFY row_number() OVER (PARTITION BY userid, movieid ORDER BY rated_at DESC, seq DESC) = 1
