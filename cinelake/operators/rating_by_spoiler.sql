-- Mean numeric review rating per spoiler flag.
SELECT is_spoiler, avg(CASE WHEN regexp_matches(trim(rating), '^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)$') THEN TRY_CAST(trim(rating) AS DOUBLE) END) AS avg_rating FROM clean_reviews GROUP BY is_spoiler
