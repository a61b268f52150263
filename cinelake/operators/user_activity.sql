-- One row per clean review with its user's clean review count (0 without a user).
SELECT user_id, count(user_id) OVER (PARTITION BY user_id) AS user_count FROM clean_reviews
