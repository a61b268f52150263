-- Listed movie ids that no clean review names.
SELECT DISTINCT movie_id FROM movie_details m
WHERE NOT EXISTS (SELECT 1 FROM clean_reviews r WHERE r.movie_id = m.movie_id)
