-- Per publisher: dated reviews of movies with a known release, and how long after it they appeared.
WITH releases AS (
    SELECT rotten_tomatoes_link, min(TRY_CAST(original_release_date AS DATE)) AS released FROM movie_catalog
    WHERE regexp_matches(original_release_date, '^[0-9]{4}-[0-9]{2}-[0-9]{2}$') GROUP BY rotten_tomatoes_link
),
timed AS (
    SELECT publisher_name, date_diff('day', released, TRY_CAST(review_date AS DATE)) AS days
    FROM critic_reviews JOIN releases USING (rotten_tomatoes_link)
    WHERE regexp_matches(review_date, '^[0-9]{4}-[0-9]{2}-[0-9]{2}$')
)
SELECT publisher_name, count(*) AS dated_reviews, count(*) FILTER (days < 0) / count(*) AS before_release_share,
       count(*) FILTER (days BETWEEN 0 AND 29) / count(*) AS first_month_share, CAST(quantile_disc(days, 0.5) AS INTEGER) AS median_days
FROM timed WHERE days IS NOT NULL GROUP BY publisher_name
