-- Per movie and whole star value 1..10: clean reviews giving it.
SELECT movie_id, CAST(r AS INTEGER) AS stars, count(*) AS review_count
FROM (SELECT movie_id, CASE WHEN regexp_matches(trim(rating), '^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)$') THEN TRY_CAST(trim(rating) AS DOUBLE) END AS r FROM clean_reviews)
WHERE movie_id IS NOT NULL AND r >= 1 AND r <= 10 AND r = floor(r)
GROUP BY movie_id, CAST(r AS INTEGER)
