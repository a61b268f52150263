-- Lowest and highest numeric rating per movie.
SELECT movie_id, min(r) AS worst_rating, max(r) AS best_rating
FROM (SELECT movie_id, CASE WHEN regexp_matches(trim(rating), '^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)$') THEN TRY_CAST(trim(rating) AS DOUBLE) END AS r FROM clean_reviews WHERE movie_id IS NOT NULL)
GROUP BY movie_id
