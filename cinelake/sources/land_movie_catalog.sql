-- Landed catalog rows equal the source, with empty text read back as NULL.
SELECT NULLIF(rotten_tomatoes_link, '') AS rotten_tomatoes_link, NULLIF(movie_title, '') AS movie_title,
       NULLIF(movie_info, '') AS movie_info, NULLIF(critics_consensus, '') AS critics_consensus,
       NULLIF(content_rating, '') AS content_rating, NULLIF(genres, '') AS genres, NULLIF(directors, '') AS directors,
       NULLIF(original_release_date, '') AS original_release_date,
       NULLIF(streaming_release_date, '') AS streaming_release_date, NULLIF(runtime, '') AS runtime,
       NULLIF(production_company, '') AS production_company
FROM movie_catalog
