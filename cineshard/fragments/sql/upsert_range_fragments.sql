WITH changes AS (
  SELECT userid, movieid, arg_max(rating, seq) AS changed FROM movierating
  WHERE userid IS NOT NULL AND movieid IS NOT NULL AND rating BETWEEN 0 AND 5
  GROUP BY ALL
), merged AS (
  SELECT userid, movieid, coalesce(changed, CAST(r.rating AS DOUBLE)) AS rating, r.rating AS earlier
  FROM ratings r FULL JOIN changes USING (userid, movieid)
)
SELECT userid, movieid, rating, CAST(greatest(ceil(rating) - 1, 0) AS INTEGER) AS fragment,
       CAST(if(earlier = 0, 0, ceil(earlier) - 1) AS INTEGER) AS old_fragment
FROM merged
