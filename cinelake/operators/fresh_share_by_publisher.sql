-- Per publisher: Fresh and Rotten reviews and the Fresh share.
SELECT publisher_name, fresh_reviews, rotten_reviews,
       CASE WHEN fresh_reviews + rotten_reviews > 0 THEN fresh_reviews / (fresh_reviews + rotten_reviews) END AS fresh_share
FROM (SELECT publisher_name, count(*) FILTER (WHERE review_type = 'Fresh') AS fresh_reviews,
             count(*) FILTER (WHERE review_type = 'Rotten') AS rotten_reviews
      FROM critic_reviews GROUP BY publisher_name)
