-- Critic reviews per link, once per catalog row listing the link.
SELECT c.review_count, c.rotten_tomatoes_link, m.movie_title
FROM (SELECT rotten_tomatoes_link, count(*) AS review_count FROM critic_reviews GROUP BY rotten_tomatoes_link) c
JOIN movie_catalog m ON m.rotten_tomatoes_link = c.rotten_tomatoes_link
