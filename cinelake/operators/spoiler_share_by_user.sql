-- Per reviewer: clean reviews and the mean 0/1 spoiler flag.
SELECT user_id, count(*) AS review_count, avg(is_spoiler) AS spoiler_share
FROM clean_reviews WHERE user_id IS NOT NULL GROUP BY user_id
