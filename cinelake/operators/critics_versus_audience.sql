SELECT m.movie_id, m.rotten_tomatoes_link, user_ratings, liked_share, critic_verdicts, fresh_share,
    fresh_share - liked_share AS gap
FROM movie_matches AS m
JOIN (
    SELECT movie_id, count(*) AS user_ratings, avg((trim(rating)::DOUBLE >= 7)::INT) AS liked_share
    FROM clean_reviews
    WHERE regexp_full_match(trim(rating), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)')
    GROUP BY movie_id
) AS viewers USING (movie_id)
JOIN (
    SELECT rotten_tomatoes_link, count(*) AS critic_verdicts, avg((review_type = 'Fresh')::INT) AS fresh_share
    FROM critic_reviews
    WHERE review_type IN ('Fresh', 'Rotten')
    GROUP BY rotten_tomatoes_link
) AS critics USING (rotten_tomatoes_link)
