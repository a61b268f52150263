-- Reviews with at most two null columns, spoiler flag as 0/1.
SELECT review_date, movie_id, user_id,
       CASE WHEN is_spoiler THEN 1 ELSE 0 END AS is_spoiler,
       review_text, rating, review_summary
FROM user_reviews
WHERE (CASE WHEN review_date IS NULL THEN 1 ELSE 0 END) + (CASE WHEN movie_id IS NULL THEN 1 ELSE 0 END)
    + (CASE WHEN user_id IS NULL THEN 1 ELSE 0 END) + (CASE WHEN is_spoiler IS NULL THEN 1 ELSE 0 END)
    + (CASE WHEN review_text IS NULL THEN 1 ELSE 0 END) + (CASE WHEN rating IS NULL THEN 1 ELSE 0 END)
    + (CASE WHEN review_summary IS NULL THEN 1 ELSE 0 END) <= 2
