-- Clean reviews and mean numeric rating per month of a '<d> <Month> <yyyy>' review date.
WITH parts AS (
    SELECT regexp_extract(review_date, '^([0-9]{1,2}) (January|February|March|April|May|June|July|August|September|October|November|December) ([0-9]{4})$', 1) AS d,
           list_position(['January', 'February', 'March', 'April', 'May', 'June', 'July', 'August', 'September', 'October', 'November', 'December'],
                         regexp_extract(review_date, '^([0-9]{1,2}) (January|February|March|April|May|June|July|August|September|October|November|December) ([0-9]{4})$', 2)) AS m,
           regexp_extract(review_date, '^([0-9]{1,2}) (January|February|March|April|May|June|July|August|September|October|November|December) ([0-9]{4})$', 3) AS y,
           CASE WHEN regexp_matches(trim(rating), '^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)$') THEN TRY_CAST(trim(rating) AS DOUBLE) END AS r
    FROM clean_reviews
)
SELECT CASE WHEN m IS NOT NULL AND TRY_CAST(y || '-' || lpad(CAST(m AS VARCHAR), 2, '0') || '-' || lpad(d, 2, '0') AS DATE) IS NOT NULL
            THEN y || '-' || lpad(CAST(m AS VARCHAR), 2, '0') END AS month,
       count(*) AS review_count, avg(r) AS avg_rating
FROM parts GROUP BY 1
