-- Per reviewer: movies rated, those that others rated too, and the mean distance from the others' mean there.
WITH rated AS (
    SELECT user_id, movie_id, CASE WHEN regexp_matches(trim(rating), '^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)$') THEN TRY_CAST(trim(rating) AS DOUBLE) END AS stars
    FROM clean_reviews WHERE user_id IS NOT NULL AND movie_id IS NOT NULL
),
own AS (SELECT user_id, movie_id, avg(stars) AS own_mean FROM rated WHERE stars IS NOT NULL GROUP BY ALL),
compared AS (
    SELECT o.user_id, o.movie_id, o.own_mean - avg(r.stars) AS distance
    FROM own o LEFT JOIN rated r ON r.movie_id = o.movie_id AND r.user_id <> o.user_id
    GROUP BY o.user_id, o.movie_id, o.own_mean
)
SELECT user_id, count(*) AS rated_movies, count(distance) AS compared_movies, round(avg(distance), 6) AS mean_offset
FROM compared GROUP BY user_id
