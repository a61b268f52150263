-- Top-critic reviews per publisher.
SELECT publisher_name, count(*) AS top_critic_reviews FROM critic_reviews WHERE top_critic = 'True' GROUP BY publisher_name
