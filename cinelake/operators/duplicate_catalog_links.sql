-- Catalog links listed more than once.
SELECT rotten_tomatoes_link, count(*) AS listing_count FROM movie_catalog GROUP BY rotten_tomatoes_link HAVING count(*) >= 2
