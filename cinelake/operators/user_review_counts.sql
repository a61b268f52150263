-- Clean reviews per non-null user.
SELECT user_id, count(*) AS review_count FROM clean_reviews WHERE user_id IS NOT NULL GROUP BY user_id
