"""Declared schemas of the lake's source tables.

Sources are read under these schemas instead of inferring them, so a scan never runs an
extra inference job and every zone keeps the same column types.
"""

from pyspark.sql import types as T


def _strings(*names: str) -> list[T.StructField]:
    return [T.StructField(name, T.StringType(), True) for name in names]


USER_REVIEWS = T.StructType(
    [
        T.StructField("review_date", T.StringType(), True),
        T.StructField("movie_id", T.StringType(), True),
        T.StructField("user_id", T.StringType(), True),
        T.StructField("is_spoiler", T.BooleanType(), True),
        T.StructField("review_text", T.StringType(), True),
        T.StructField("rating", T.StringType(), True),
        T.StructField("review_summary", T.StringType(), True),
    ]
)

MOVIE_DETAILS = T.StructType(
    [
        T.StructField("movie_id", T.StringType(), True),
        T.StructField("plot_summary", T.StringType(), True),
        T.StructField("duration", T.StringType(), True),
        T.StructField("genre", T.ArrayType(T.StringType(), True), True),
        T.StructField("rating", T.StringType(), True),
        T.StructField("release_date", T.StringType(), True),
        T.StructField("plot_synopsis", T.StringType(), True),
    ]
)

MOVIE_CATALOG = T.StructType(
    _strings(
        "rotten_tomatoes_link",
        "movie_title",
        "movie_info",
        "critics_consensus",
        "content_rating",
        "genres",
        "directors",
        "original_release_date",
        "streaming_release_date",
        "runtime",
        "production_company",
    )
)

# The eight fields of a critic review, in the order the feed publishes them.
CRITIC_FIELDS = [
    "rotten_tomatoes_link",
    "critic_name",
    "top_critic",
    "publisher_name",
    "review_type",
    "review_score",
    "review_date",
    "review_content",
]

CRITIC_REVIEWS = T.StructType(_strings(*CRITIC_FIELDS))

# A feed record as a message-topic consumer receives it.
CRITIC_MESSAGES = T.StructType(
    [
        T.StructField("key", T.BinaryType(), True),
        T.StructField("value", T.BinaryType(), True),
        T.StructField("topic", T.StringType(), True),
        T.StructField("partition", T.IntegerType(), True),
        T.StructField("offset", T.LongType(), True),
        T.StructField("timestamp", T.TimestampType(), True),
        T.StructField("timestampType", T.IntegerType(), True),
    ]
)

TABLES = {
    "user_reviews": USER_REVIEWS,
    "movie_details": MOVIE_DETAILS,
    "movie_catalog": MOVIE_CATALOG,
    "critic_reviews": CRITIC_REVIEWS,
    "critic_messages": CRITIC_MESSAGES,
}
