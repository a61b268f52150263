-- The catalog as it is.
SELECT * FROM movie_catalog
