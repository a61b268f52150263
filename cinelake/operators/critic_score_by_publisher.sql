-- Per publisher: reviews scored as a fraction (0..1) or a letter grade, and their mean score.
SELECT publisher_name, count(score) AS scored_reviews, avg(score) AS mean_score
FROM (
    SELECT publisher_name,
           CASE WHEN list_position(['F', 'D-', 'D', 'D+', 'C-', 'C', 'C+', 'B-', 'B', 'B+', 'A-', 'A', 'A+'], trim(review_score)) > 0
                THEN (list_position(['F', 'D-', 'D', 'D+', 'C-', 'C', 'C+', 'B-', 'B', 'B+', 'A-', 'A', 'A+'], trim(review_score)) - 1) / 12.0
                WHEN regexp_matches(trim(review_score), '^([0-9]+([.][0-9]+)?)/([0-9]+([.][0-9]+)?)$')
                     AND CAST(regexp_extract(trim(review_score), '^([0-9]+([.][0-9]+)?)/([0-9]+([.][0-9]+)?)$', 3) AS DOUBLE) > 0
                     AND CAST(regexp_extract(trim(review_score), '^([0-9]+([.][0-9]+)?)/([0-9]+([.][0-9]+)?)$', 1) AS DOUBLE)
                         <= CAST(regexp_extract(trim(review_score), '^([0-9]+([.][0-9]+)?)/([0-9]+([.][0-9]+)?)$', 3) AS DOUBLE)
                THEN CAST(regexp_extract(trim(review_score), '^([0-9]+([.][0-9]+)?)/([0-9]+([.][0-9]+)?)$', 1) AS DOUBLE)
                   / CAST(regexp_extract(trim(review_score), '^([0-9]+([.][0-9]+)?)/([0-9]+([.][0-9]+)?)$', 3) AS DOUBLE)
           END AS score
    FROM critic_reviews
)
GROUP BY publisher_name
