-- Critic reviews per month of a valid 'yyyy-MM-dd' review date and review type.
SELECT CASE WHEN regexp_matches(review_date, '^[0-9]{4}-[0-9]{2}-[0-9]{2}$') AND TRY_CAST(review_date AS DATE) IS NOT NULL
            THEN substr(review_date, 1, 7) END AS month,
       review_type, count(*) AS review_count
FROM critic_reviews GROUP BY 1, 2
