-- Mean numeric review rating beside the listed rating, per listing row of a reviewed movie.
SELECT m.movie_id, r.avg_review_rating, m.rating AS listed_rating
FROM clean_movies m
JOIN (SELECT movie_id, avg(CASE WHEN regexp_matches(trim(rating), '^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)$') THEN TRY_CAST(trim(rating) AS DOUBLE) END) AS avg_review_rating FROM clean_reviews GROUP BY movie_id) r
  ON m.movie_id = r.movie_id
