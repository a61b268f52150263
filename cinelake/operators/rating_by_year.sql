-- Mean listed rating per release year (yyyy, yyyy-M[M] or yyyy-M[M]-d[d]; else NULL).
SELECT year, avg(rating) AS avg_rating
FROM (SELECT CASE WHEN regexp_matches(release_date, '^[0-9]{4}(-[0-9]{1,2}(-[0-9]{1,2})?)?$') THEN CAST(year(TRY_CAST(CASE len(string_split(release_date, '-')) WHEN 1 THEN release_date || '-01-01' WHEN 2 THEN release_date || '-01' ELSE release_date END AS DATE)) AS INTEGER) END AS year, rating FROM clean_movies)
GROUP BY year
