-- As rating_by_runtime, also reading '<H>h', '<M>min' and text padded with spaces.
SELECT duration_group, avg(rating) AS avg_rating
FROM (
    SELECT m + ((-m) % 15 + 15) % 15 AS duration_group, rating
    FROM (
        SELECT CASE WHEN regexp_matches(t, '^([0-9]+)h ([0-9]+)min$')
                    THEN CAST(regexp_extract(t, '^([0-9]+)h ([0-9]+)min$', 1) AS BIGINT) * 60
                       + CAST(regexp_extract(t, '^([0-9]+)h ([0-9]+)min$', 2) AS BIGINT)
                    WHEN regexp_matches(t, '^([0-9]+)h$') THEN CAST(regexp_extract(t, '^([0-9]+)h$', 1) AS BIGINT) * 60
                    WHEN regexp_matches(t, '^([0-9]+)min$') THEN CAST(regexp_extract(t, '^([0-9]+)min$', 1) AS BIGINT)
               END AS m,
               rating
        FROM (SELECT trim(duration) AS t, rating FROM clean_movies)
    )
)
GROUP BY duration_group
HAVING duration_group IS NOT NULL AND avg(rating) IS NOT NULL
