WITH raters AS (
  SELECT userid, movieid, count(*) OVER (PARTITION BY movieid) AS n FROM ratings QUALIFY n >= 10
)
SELECT a.movieid AS movieid_a, b.movieid AS movieid_b, count(*) AS common_users,
       count(*) / (a.n + b.n - count(*)) AS overlap
FROM raters a JOIN raters b ON a.userid = b.userid AND a.movieid < b.movieid
GROUP BY a.movieid, b.movieid, a.n, b.n HAVING overlap >= 0.5
