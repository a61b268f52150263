-- Mean listed rating per runtime bucket of 15 minutes, runtimes written exactly '<H>h <M>min'.
SELECT duration_group, avg(rating) AS avg_rating
FROM (
    SELECT m + ((-m) % 15 + 15) % 15 AS duration_group, rating
    FROM (
        SELECT CASE WHEN regexp_matches(duration, '^([0-9]+)h ([0-9]+)min$')
                    THEN CAST(regexp_extract(duration, '^([0-9]+)h ([0-9]+)min$', 1) AS BIGINT) * 60
                       + CAST(regexp_extract(duration, '^([0-9]+)h ([0-9]+)min$', 2) AS BIGINT) END AS m,
               rating
        FROM clean_movies
    )
)
GROUP BY duration_group
HAVING duration_group IS NOT NULL AND avg(rating) IS NOT NULL
