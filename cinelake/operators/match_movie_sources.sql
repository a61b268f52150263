WITH listings AS (SELECT DISTINCT ON (movie_id) * FROM movie_details),
films AS (
    SELECT 'listing' AS source, movie_id AS id, row_number() OVER () AS n, plot_summary AS description,
        CASE WHEN regexp_full_match(release_date, '[0-9]{4}(-[0-9]{1,2}(-[0-9]{1,2})?)?') THEN
            CASE WHEN length(release_date) = 4 THEN release_date::INT
                 ELSE year(try_cast(release_date || CASE WHEN length(release_date) < 8 THEN '-1' ELSE '' END AS DATE)) END END AS year,
        CASE WHEN regexp_full_match(trim(duration), '[0-9]+h( [0-9]+min)?|[0-9]+min') THEN
            coalesce(nullif(regexp_extract(duration, '([0-9]+)h', 1), '')::INT, 0) * 60
            + coalesce(nullif(regexp_extract(duration, '([0-9]+)min', 1), '')::INT, 0) END AS minutes
    FROM listings
    UNION ALL
    SELECT 'catalog', rotten_tomatoes_link, row_number() OVER (), movie_info,
        CASE WHEN regexp_full_match(original_release_date, '[0-9]{4}(-[0-9]{1,2}(-[0-9]{1,2})?)?') THEN
            CASE WHEN length(original_release_date) = 4 THEN original_release_date::INT
                 ELSE year(try_cast(original_release_date || CASE WHEN length(original_release_date) < 8 THEN '-1' ELSE '' END AS DATE)) END END,
        CASE WHEN regexp_full_match(runtime, '[0-9]+') THEN runtime::INT END
    FROM movie_catalog
),
words AS (
    SELECT source, id, n, year, minutes,
        unnest(list_distinct(regexp_extract_all(lower(description), '[\p{L}\p{M}]+'))) AS word
    FROM films
),
weights AS (SELECT word, ln((SELECT count(*) FROM films) / count(*)) AS weight FROM words GROUP BY word),
totals AS (SELECT source, id, n, year, minutes, sum(weight) AS total FROM words JOIN weights USING (word) GROUP BY ALL),
shared AS (
    SELECT a.n AS a, b.n AS b, sum(weight) AS weight
    FROM words a JOIN words b USING (word) JOIN weights USING (word)
    WHERE a.source = 'listing' AND b.source = 'catalog' AND a.year = b.year AND abs(a.minutes - b.minutes) <= 5
    GROUP BY ALL
),
pairs AS (
    SELECT x.id AS movie_id, y.id AS link, max(round(weight / (x.total + y.total - weight), 6)) AS similarity
    FROM shared JOIN totals x ON x.source = 'listing' AND x.n = a JOIN totals y ON y.source = 'catalog' AND y.n = b
    WHERE round(weight / (x.total + y.total - weight), 6) > 0
    GROUP BY ALL
)
SELECT movie_id, link AS rotten_tomatoes_link, similarity
FROM pairs
QUALIFY row_number() OVER (PARTITION BY movie_id ORDER BY similarity DESC, link) = 1
    AND row_number() OVER (PARTITION BY link ORDER BY similarity DESC, movie_id) = 1
