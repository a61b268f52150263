-- Per genre: movies with both ratings and the mean gap between review mean and listed rating.
WITH means AS (SELECT movie_id, avg(CASE WHEN regexp_matches(trim(rating), '^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)$') THEN TRY_CAST(trim(rating) AS DOUBLE) END) AS avg_review_rating FROM clean_reviews GROUP BY movie_id),
     gaps AS (
         SELECT m.movie_id, max(r.avg_review_rating - m.rating) AS gap
         FROM clean_movies m JOIN means r ON m.movie_id = r.movie_id
         WHERE r.avg_review_rating IS NOT NULL AND m.rating IS NOT NULL
         GROUP BY m.movie_id
     ),
     genres AS (SELECT DISTINCT movie_id, genre FROM (SELECT movie_id, unnest(genre) AS genre FROM clean_movies))
SELECT g.genre, count(*) AS movie_count, avg(p.gap) AS mean_gap
FROM gaps p JOIN genres g ON p.movie_id = g.movie_id
GROUP BY g.genre
