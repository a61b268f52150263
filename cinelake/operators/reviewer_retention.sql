-- Per year of reviewers' first dated review: how many wrote again each number of years later, and their share.
WITH parts AS (
    SELECT user_id, regexp_extract(review_date, '^([0-9]{1,2}) (January|February|March|April|May|June|July|August|September|October|November|December) ([0-9]{4})$', 1) AS d,
           list_position(['January', 'February', 'March', 'April', 'May', 'June', 'July', 'August', 'September', 'October', 'November', 'December'],
                         regexp_extract(review_date, '^([0-9]{1,2}) (January|February|March|April|May|June|July|August|September|October|November|December) ([0-9]{4})$', 2)) AS m,
           regexp_extract(review_date, '^([0-9]{1,2}) (January|February|March|April|May|June|July|August|September|October|November|December) ([0-9]{4})$', 3) AS y
    FROM clean_reviews WHERE user_id IS NOT NULL
),
active AS (
    SELECT DISTINCT user_id, CAST(y AS INTEGER) AS year FROM parts
    WHERE m IS NOT NULL AND TRY_CAST(y || '-' || lpad(CAST(m AS VARCHAR), 2, '0') || '-' || lpad(d, 2, '0') AS DATE) IS NOT NULL
),
firsts AS (SELECT user_id, min(year) AS first_year FROM active GROUP BY user_id),
sizes AS (SELECT first_year, count(*) AS started FROM firsts GROUP BY first_year)
SELECT first_year, year - first_year AS years_later, count(*) AS reviewers, count(*) / any_value(started) AS retained_share
FROM active JOIN firsts USING (user_id) JOIN sizes USING (first_year) GROUP BY first_year, year
