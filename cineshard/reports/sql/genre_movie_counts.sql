SELECT name, count(*) AS moviecount
FROM hasagenre JOIN genres USING (genreid)
GROUP BY genreid, name
