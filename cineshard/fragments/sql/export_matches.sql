WITH by_range AS (
  SELECT CAST(greatest(ceil(rating) - 1, 0) AS INTEGER) AS fragment, *
  FROM movierating WHERE rating BETWEEN 0 AND 5
), dealt AS (
  SELECT CAST(position % 5 AS INTEGER) AS fragment, *
  FROM (SELECT row_number() OVER (ORDER BY seq) - 1 AS position, * FROM movierating)
), labelled AS (
  SELECT 'RangeRatingsPart' || fragment AS fragment_name, userid, movieid, rating FROM by_range
  UNION ALL
  SELECT 'RoundRobinRatingsPart' || fragment, userid, movieid, rating FROM dealt
)
SELECT concat(fragment_name, ',', userid, ',', movieid, ',', rating) AS line
FROM labelled WHERE rating BETWEEN 1 AND 4
