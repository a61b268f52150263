-- Movie listings with the listed rating as a double when it is a decimal number.
SELECT movie_id, plot_summary, duration, genre,
       CASE WHEN regexp_matches(trim(rating), '^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)$')
            THEN TRY_CAST(trim(rating) AS DOUBLE) END AS rating,
       release_date, plot_synopsis
FROM movie_details
