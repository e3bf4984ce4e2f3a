-- For fragments within the target size, which have one file. Beyond it a row's file is open.
WITH dealt AS (
  SELECT row_number() OVER (ORDER BY date_trunc('month', make_timestamp(epoch_us(received_at))), seq)
         - 1 AS position, *
  FROM movierating
)
SELECT 'range' AS layout, CAST(greatest(ceil(rating) - 1, 0) AS INTEGER) AS fragment,
       0 AS file_number, seq, userid, movieid, rating
FROM movierating WHERE rating BETWEEN 0 AND 5
UNION ALL
SELECT 'round_robin', CAST(position % 5 AS INTEGER), 0, seq, userid, movieid, rating FROM dealt
