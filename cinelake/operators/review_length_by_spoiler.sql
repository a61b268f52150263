-- Exact length percentiles of review texts per spoiler flag.
SELECT is_spoiler, count(*) AS review_count,
       quantile_disc(length(review_text), 0.10) AS p10_length, quantile_disc(length(review_text), 0.25) AS p25_length,
       quantile_disc(length(review_text), 0.50) AS p50_length, quantile_disc(length(review_text), 0.75) AS p75_length,
       quantile_disc(length(review_text), 0.90) AS p90_length, quantile_disc(length(review_text), 0.99) AS p99_length
FROM user_reviews WHERE is_spoiler IS NOT NULL AND review_text <> '' GROUP BY is_spoiler
