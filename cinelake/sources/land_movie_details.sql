-- Landed movie listings equal the source rows.
SELECT * FROM movie_details
