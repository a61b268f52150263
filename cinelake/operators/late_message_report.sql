-- Per topic partition: messages, late messages and largest lateness in seconds.
SELECT partition, count(*) AS messages, count(lateness) AS late_messages,
       coalesce(max(lateness), 0.0) AS max_lateness_seconds
FROM (
    SELECT partition, CASE WHEN t < earlier THEN earlier - t END AS lateness
    FROM (
        SELECT partition, epoch_us(timestamp) / 1000000.0 AS t,
               max(epoch_us(timestamp) / 1000000.0) OVER (PARTITION BY partition ORDER BY "offset"
                                                          ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS earlier
        FROM critic_messages
    )
)
GROUP BY partition
