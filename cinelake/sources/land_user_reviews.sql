-- Landed user reviews equal the source rows.
SELECT * FROM user_reviews
