-- One row per distinct raw review with its number of copies.
SELECT review_date, movie_id, user_id, is_spoiler, review_text, rating, review_summary, count(*) AS copies
FROM user_reviews
GROUP BY review_date, movie_id, user_id, is_spoiler, review_text, rating, review_summary
