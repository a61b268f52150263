-- The ten most reviewed movies, ties broken by movie id.
SELECT rank, movie_id, review_count FROM (
    SELECT CAST(row_number() OVER (ORDER BY review_count DESC, movie_id) AS INTEGER) AS rank, movie_id, review_count
    FROM (SELECT movie_id, count(*) AS review_count FROM clean_reviews WHERE movie_id IS NOT NULL GROUP BY movie_id)
) WHERE rank <= 10
