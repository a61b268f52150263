-- Per movie: clean reviews and the mean 0/1 spoiler flag.
SELECT movie_id, count(*) AS review_count, avg(is_spoiler) AS spoiler_share
FROM clean_reviews WHERE movie_id IS NOT NULL GROUP BY movie_id
