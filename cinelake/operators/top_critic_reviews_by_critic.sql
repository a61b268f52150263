-- Top-critic reviews with a numeric score, per critic.
SELECT critic_name, count(*) AS top_critic_reviews FROM critic_reviews
WHERE top_critic = 'True' AND regexp_matches(trim(review_score), '^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)$')
GROUP BY critic_name
