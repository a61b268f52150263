WITH reviewed AS (SELECT DISTINCT user_id, movie_id FROM clean_reviews WHERE user_id IS NOT NULL AND movie_id IS NOT NULL),
reviewers AS (SELECT movie_id AS other_movie_id, count(*) AS other_reviewers FROM reviewed GROUP BY movie_id),
pairs AS (
    SELECT a.movie_id, b.movie_id AS other_movie_id, count(*) AS shared_reviewers
    FROM reviewed AS a JOIN reviewed AS b ON a.user_id = b.user_id AND a.movie_id != b.movie_id
    GROUP BY ALL
)
SELECT movie_id, row_number() OVER (PARTITION BY movie_id ORDER BY shared_reviewers DESC, other_reviewers, other_movie_id) AS rank,
    other_movie_id, shared_reviewers, other_reviewers
FROM pairs JOIN reviewers USING (other_movie_id)
QUALIFY rank <= 10
