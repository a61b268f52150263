-- Per critic: verdicts, those that other critics' majority can judge, and those it shares.
WITH verdicts AS (
    SELECT critic_name, rotten_tomatoes_link AS link, min(review_type) AS verdict
    FROM critic_reviews WHERE critic_name IS NOT NULL AND review_type IN ('Fresh', 'Rotten')
    GROUP BY ALL HAVING count(DISTINCT review_type) = 1
),
judged AS (
    SELECT v.critic_name, v.link, count(*) FILTER (o.verdict = v.verdict) AS same, count(*) FILTER (o.verdict <> v.verdict) AS different
    FROM verdicts v LEFT JOIN verdicts o ON o.link = v.link AND o.critic_name <> v.critic_name
    GROUP BY v.critic_name, v.link
)
SELECT critic_name, count(*) AS verdicts, count(*) FILTER (same <> different) AS judged_verdicts,
       count(*) FILTER (same > different) AS agreed_verdicts,
       count(*) FILTER (same > different) / nullif(count(*) FILTER (same <> different), 0) AS agreement_share
FROM judged GROUP BY critic_name
