-- Per genre: clean reviews of its movies (once per distinct genre of the movie) and their spoiler share.
WITH genres AS (SELECT DISTINCT movie_id, genre FROM (SELECT movie_id, unnest(genre) AS genre FROM clean_movies))
SELECT g.genre, count(*) AS review_count, avg(r.is_spoiler) AS spoiler_share
FROM clean_reviews r JOIN genres g ON r.movie_id = g.movie_id
GROUP BY g.genre
