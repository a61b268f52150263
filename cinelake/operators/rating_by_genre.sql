-- Mean listed rating per genre entry.
SELECT genre, avg(rating) AS avg_rating
FROM (SELECT unnest(genre) AS genre, rating FROM clean_movies)
GROUP BY genre
