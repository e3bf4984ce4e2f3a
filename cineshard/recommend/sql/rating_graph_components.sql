WITH RECURSIVE links AS (
  SELECT DISTINCT a.movieid AS source, b.movieid AS target
  FROM ratings a JOIN ratings b USING (userid)
), labels(movieid, component) USING KEY (movieid) AS (
  SELECT DISTINCT movieid, movieid FROM ratings
  UNION ALL
  SELECT target, min(news.component)
  FROM labels news
  JOIN links ON source = news.movieid
  JOIN recurring.labels known ON known.movieid = target AND news.component < known.component
  GROUP BY target
), sizes AS (
  SELECT component, count(DISTINCT movieid) AS movie_count, count(DISTINCT userid) AS user_count
  FROM ratings JOIN labels USING (movieid) GROUP BY component
)
SELECT movieid, component, movie_count, user_count FROM labels JOIN sizes USING (component)
