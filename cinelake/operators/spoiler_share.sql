-- Mean 0/1 spoiler flag over all clean reviews.
SELECT avg(is_spoiler) AS spoiler_share FROM clean_reviews
