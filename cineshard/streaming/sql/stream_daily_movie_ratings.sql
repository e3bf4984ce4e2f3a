SELECT movieid, CAST(make_timestamp(epoch_us(rated_at)) AS DATE) AS rated_on,
       count(*) AS rating_count, avg(rating) AS average
FROM (SELECT DISTINCT * FROM movierating)
WHERE movieid IS NOT NULL AND rating BETWEEN 0 AND 5
  AND epoch_us(received_at) - epoch_us(rated_at) <= 168 * 3600000000
GROUP BY ALL
