-- Per year of review and genre: reviews, their share of the year, and the genre's rank.
WITH parts AS (
    SELECT movie_id, regexp_extract(review_date, '^([0-9]{1,2}) (January|February|March|April|May|June|July|August|September|October|November|December) ([0-9]{4})$', 1) AS d,
           list_position(['January', 'February', 'March', 'April', 'May', 'June', 'July', 'August', 'September', 'October', 'November', 'December'],
                         regexp_extract(review_date, '^([0-9]{1,2}) (January|February|March|April|May|June|July|August|September|October|November|December) ([0-9]{4})$', 2)) AS m,
           regexp_extract(review_date, '^([0-9]{1,2}) (January|February|March|April|May|June|July|August|September|October|November|December) ([0-9]{4})$', 3) AS y
    FROM clean_reviews
),
dated AS (
    SELECT movie_id, CASE WHEN m IS NOT NULL AND TRY_CAST(y || '-' || lpad(CAST(m AS VARCHAR), 2, '0') || '-' || lpad(d, 2, '0') AS DATE) IS NOT NULL
                          THEN CAST(y AS INTEGER) END AS year
    FROM parts
),
genres AS (SELECT DISTINCT movie_id, genre FROM (SELECT movie_id, unnest(genre) AS genre FROM clean_movies) WHERE genre IS NOT NULL),
totals AS (SELECT year, count(*) AS total FROM dated WHERE movie_id IN (SELECT movie_id FROM genres) GROUP BY year),
counts AS (SELECT year, genre, count(*) AS review_count FROM dated JOIN genres USING (movie_id) GROUP BY year, genre)
SELECT c.year, c.genre, c.review_count, c.review_count / t.total AS review_share,
       rank() OVER (PARTITION BY c.year ORDER BY c.review_count DESC) AS popularity_rank
FROM counts c JOIN totals t ON c.year IS NOT DISTINCT FROM t.year
