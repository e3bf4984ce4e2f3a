SELECT content, count(*) AS use_count, count(DISTINCT movieid) AS movie_count,
       count(rating) AS rated_count, avg(rating) AS average
FROM (SELECT DISTINCT userid, movieid, content FROM tags JOIN taginfo USING (tagid))
LEFT JOIN ratings USING (userid, movieid)
GROUP BY content
