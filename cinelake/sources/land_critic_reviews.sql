-- Landed critic reviews equal the source, with empty text read back as NULL.
SELECT NULLIF(rotten_tomatoes_link, '') AS rotten_tomatoes_link, NULLIF(critic_name, '') AS critic_name,
       NULLIF(top_critic, '') AS top_critic, NULLIF(publisher_name, '') AS publisher_name,
       NULLIF(review_type, '') AS review_type, NULLIF(review_score, '') AS review_score,
       NULLIF(review_date, '') AS review_date, NULLIF(review_content, '') AS review_content
FROM critic_reviews
