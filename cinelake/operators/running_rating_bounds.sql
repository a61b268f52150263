-- Per clean review: the movie's lowest rating text and the review's own rating text.
SELECT movie_id,
       CASE WHEN rating IS NOT NULL THEN min(rating) OVER (PARTITION BY movie_id) END AS worst_rating,
       rating AS best_rating
FROM clean_reviews
