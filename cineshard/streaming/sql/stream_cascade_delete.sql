WITH survivors AS (
  SELECT * FROM movierating r
  WHERE NOT EXISTS (SELECT 1 FROM delete_requests d WHERE d.userid = r.userid)
    AND NOT EXISTS (SELECT 1 FROM delete_requests d WHERE d.movieid = r.movieid)
)
SELECT seq, userid, movieid, rating FROM survivors
