-- Reviews with three or more null columns, unchanged, with their null count.
SELECT * FROM (
    SELECT review_date, movie_id, user_id, is_spoiler, review_text, rating, review_summary,
           CAST((CASE WHEN review_date IS NULL THEN 1 ELSE 0 END) + (CASE WHEN movie_id IS NULL THEN 1 ELSE 0 END)
              + (CASE WHEN user_id IS NULL THEN 1 ELSE 0 END) + (CASE WHEN is_spoiler IS NULL THEN 1 ELSE 0 END)
              + (CASE WHEN review_text IS NULL THEN 1 ELSE 0 END) + (CASE WHEN rating IS NULL THEN 1 ELSE 0 END)
              + (CASE WHEN review_summary IS NULL THEN 1 ELSE 0 END) AS INTEGER) AS null_count
    FROM user_reviews
) WHERE null_count > 2
