-- Per movie: mean numeric rating and count of reviews with a movie id.
SELECT movie_id, avg(CASE WHEN regexp_matches(trim(rating), '^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)$') THEN TRY_CAST(trim(rating) AS DOUBLE) END) AS avg_rating, count(movie_id) AS comment_count
FROM clean_reviews GROUP BY movie_id
