-- Per genre and release year: listing pairs and their mean listed rating.
SELECT genre, year, count(*) AS movie_count, avg(rating) AS avg_rating
FROM (SELECT unnest(genre) AS genre, CASE WHEN regexp_matches(release_date, '^[0-9]{4}(-[0-9]{1,2}(-[0-9]{1,2})?)?$') THEN CAST(year(TRY_CAST(CASE len(string_split(release_date, '-')) WHEN 1 THEN release_date || '-01-01' WHEN 2 THEN release_date || '-01' ELSE release_date END AS DATE)) AS INTEGER) END AS year, rating FROM clean_movies)
GROUP BY genre, year
