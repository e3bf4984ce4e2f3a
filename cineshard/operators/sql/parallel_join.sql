SELECT r.*, b.movieid AS movieid1, b.market AS market1, b.collection AS collection1
FROM movierating r JOIN boxoffice b ON r.movieid = b.movieid
