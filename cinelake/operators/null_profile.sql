-- Per table and column: rows, null values and zero-length text or bytes.
SELECT 'user_reviews' AS table_name, 'review_date' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE "review_date" IS NULL) AS null_count, count(*) FILTER (WHERE length("review_date") = 0) AS empty_count FROM user_reviews
UNION ALL
SELECT 'user_reviews' AS table_name, 'movie_id' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE "movie_id" IS NULL) AS null_count, count(*) FILTER (WHERE length("movie_id") = 0) AS empty_count FROM user_reviews
UNION ALL
SELECT 'user_reviews' AS table_name, 'user_id' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE "user_id" IS NULL) AS null_count, count(*) FILTER (WHERE length("user_id") = 0) AS empty_count FROM user_reviews
UNION ALL
SELECT 'user_reviews' AS table_name, 'is_spoiler' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE "is_spoiler" IS NULL) AS null_count, CAST(0 AS BIGINT) AS empty_count FROM user_reviews
UNION ALL
SELECT 'user_reviews' AS table_name, 'review_text' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE "review_text" IS NULL) AS null_count, count(*) FILTER (WHERE length("review_text") = 0) AS empty_count FROM user_reviews
UNION ALL
SELECT 'user_reviews' AS table_name, 'rating' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE "rating" IS NULL) AS null_count, count(*) FILTER (WHERE length("rating") = 0) AS empty_count FROM user_reviews
UNION ALL
SELECT 'user_reviews' AS table_name, 'review_summary' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE "review_summary" IS NULL) AS null_count, count(*) FILTER (WHERE length("review_summary") = 0) AS empty_count FROM user_reviews
UNION ALL
SELECT 'movie_details' AS table_name, 'movie_id' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE "movie_id" IS NULL) AS null_count, count(*) FILTER (WHERE length("movie_id") = 0) AS empty_count FROM movie_details
UNION ALL
SELECT 'movie_details' AS table_name, 'plot_summary' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE "plot_summary" IS NULL) AS null_count, count(*) FILTER (WHERE length("plot_summary") = 0) AS empty_count FROM movie_details
UNION ALL
SELECT 'movie_details' AS table_name, 'duration' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE "duration" IS NULL) AS null_count, count(*) FILTER (WHERE length("duration") = 0) AS empty_count FROM movie_details
UNION ALL
SELECT 'movie_details' AS table_name, 'genre' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE "genre" IS NULL) AS null_count, CAST(0 AS BIGINT) AS empty_count FROM movie_details
UNION ALL
SELECT 'movie_details' AS table_name, 'rating' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE "rating" IS NULL) AS null_count, count(*) FILTER (WHERE length("rating") = 0) AS empty_count FROM movie_details
UNION ALL
SELECT 'movie_details' AS table_name, 'release_date' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE "release_date" IS NULL) AS null_count, count(*) FILTER (WHERE length("release_date") = 0) AS empty_count FROM movie_details
UNION ALL
SELECT 'movie_details' AS table_name, 'plot_synopsis' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE "plot_synopsis" IS NULL) AS null_count, count(*) FILTER (WHERE length("plot_synopsis") = 0) AS empty_count FROM movie_details
UNION ALL
SELECT 'movie_catalog' AS table_name, 'rotten_tomatoes_link' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE "rotten_tomatoes_link" IS NULL) AS null_count, count(*) FILTER (WHERE length("rotten_tomatoes_link") = 0) AS empty_count FROM movie_catalog
UNION ALL
SELECT 'movie_catalog' AS table_name, 'movie_title' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE "movie_title" IS NULL) AS null_count, count(*) FILTER (WHERE length("movie_title") = 0) AS empty_count FROM movie_catalog
UNION ALL
SELECT 'movie_catalog' AS table_name, 'movie_info' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE "movie_info" IS NULL) AS null_count, count(*) FILTER (WHERE length("movie_info") = 0) AS empty_count FROM movie_catalog
UNION ALL
SELECT 'movie_catalog' AS table_name, 'critics_consensus' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE "critics_consensus" IS NULL) AS null_count, count(*) FILTER (WHERE length("critics_consensus") = 0) AS empty_count FROM movie_catalog
UNION ALL
SELECT 'movie_catalog' AS table_name, 'content_rating' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE "content_rating" IS NULL) AS null_count, count(*) FILTER (WHERE length("content_rating") = 0) AS empty_count FROM movie_catalog
UNION ALL
SELECT 'movie_catalog' AS table_name, 'genres' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE "genres" IS NULL) AS null_count, count(*) FILTER (WHERE length("genres") = 0) AS empty_count FROM movie_catalog
UNION ALL
SELECT 'movie_catalog' AS table_name, 'directors' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE "directors" IS NULL) AS null_count, count(*) FILTER (WHERE length("directors") = 0) AS empty_count FROM movie_catalog
UNION ALL
SELECT 'movie_catalog' AS table_name, 'original_release_date' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE "original_release_date" IS NULL) AS null_count, count(*) FILTER (WHERE length("original_release_date") = 0) AS empty_count FROM movie_catalog
UNION ALL
SELECT 'movie_catalog' AS table_name, 'streaming_release_date' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE "streaming_release_date" IS NULL) AS null_count, count(*) FILTER (WHERE length("streaming_release_date") = 0) AS empty_count FROM movie_catalog
UNION ALL
SELECT 'movie_catalog' AS table_name, 'runtime' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE "runtime" IS NULL) AS null_count, count(*) FILTER (WHERE length("runtime") = 0) AS empty_count FROM movie_catalog
UNION ALL
SELECT 'movie_catalog' AS table_name, 'production_company' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE "production_company" IS NULL) AS null_count, count(*) FILTER (WHERE length("production_company") = 0) AS empty_count FROM movie_catalog
UNION ALL
SELECT 'critic_reviews' AS table_name, 'rotten_tomatoes_link' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE "rotten_tomatoes_link" IS NULL) AS null_count, count(*) FILTER (WHERE length("rotten_tomatoes_link") = 0) AS empty_count FROM critic_reviews
UNION ALL
SELECT 'critic_reviews' AS table_name, 'critic_name' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE "critic_name" IS NULL) AS null_count, count(*) FILTER (WHERE length("critic_name") = 0) AS empty_count FROM critic_reviews
UNION ALL
SELECT 'critic_reviews' AS table_name, 'top_critic' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE "top_critic" IS NULL) AS null_count, count(*) FILTER (WHERE length("top_critic") = 0) AS empty_count FROM critic_reviews
UNION ALL
SELECT 'critic_reviews' AS table_name, 'publisher_name' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE "publisher_name" IS NULL) AS null_count, count(*) FILTER (WHERE length("publisher_name") = 0) AS empty_count FROM critic_reviews
UNION ALL
SELECT 'critic_reviews' AS table_name, 'review_type' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE "review_type" IS NULL) AS null_count, count(*) FILTER (WHERE length("review_type") = 0) AS empty_count FROM critic_reviews
UNION ALL
SELECT 'critic_reviews' AS table_name, 'review_score' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE "review_score" IS NULL) AS null_count, count(*) FILTER (WHERE length("review_score") = 0) AS empty_count FROM critic_reviews
UNION ALL
SELECT 'critic_reviews' AS table_name, 'review_date' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE "review_date" IS NULL) AS null_count, count(*) FILTER (WHERE length("review_date") = 0) AS empty_count FROM critic_reviews
UNION ALL
SELECT 'critic_reviews' AS table_name, 'review_content' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE "review_content" IS NULL) AS null_count, count(*) FILTER (WHERE length("review_content") = 0) AS empty_count FROM critic_reviews
UNION ALL
SELECT 'critic_messages' AS table_name, 'key' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE "key" IS NULL) AS null_count, count(*) FILTER (WHERE octet_length("key") = 0) AS empty_count FROM critic_messages
UNION ALL
SELECT 'critic_messages' AS table_name, 'value' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE "value" IS NULL) AS null_count, count(*) FILTER (WHERE octet_length("value") = 0) AS empty_count FROM critic_messages
UNION ALL
SELECT 'critic_messages' AS table_name, 'topic' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE "topic" IS NULL) AS null_count, count(*) FILTER (WHERE length("topic") = 0) AS empty_count FROM critic_messages
UNION ALL
SELECT 'critic_messages' AS table_name, 'partition' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE "partition" IS NULL) AS null_count, CAST(0 AS BIGINT) AS empty_count FROM critic_messages
UNION ALL
SELECT 'critic_messages' AS table_name, 'offset' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE "offset" IS NULL) AS null_count, CAST(0 AS BIGINT) AS empty_count FROM critic_messages
UNION ALL
SELECT 'critic_messages' AS table_name, 'timestamp' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE "timestamp" IS NULL) AS null_count, CAST(0 AS BIGINT) AS empty_count FROM critic_messages
UNION ALL
SELECT 'critic_messages' AS table_name, 'timestampType' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE "timestampType" IS NULL) AS null_count, CAST(0 AS BIGINT) AS empty_count FROM critic_messages
