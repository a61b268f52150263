-- Links of critic reviews that the catalog lacks, with their review counts.
SELECT rotten_tomatoes_link, count(*) AS review_count FROM critic_reviews r
WHERE NOT EXISTS (SELECT 1 FROM movie_catalog m WHERE m.rotten_tomatoes_link = r.rotten_tomatoes_link)
GROUP BY rotten_tomatoes_link
