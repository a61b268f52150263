-- Movie ids of clean reviews that no listing has, with their review counts.
SELECT movie_id, count(*) AS review_count FROM clean_reviews r
WHERE movie_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM movie_details m WHERE m.movie_id = r.movie_id)
GROUP BY movie_id
