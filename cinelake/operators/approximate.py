"""Approximate distinct counts and rating quantiles.

Both aggregates keep a small sketch per group (a HyperLogLog register set, a quantile
summary) that merges across tasks, so no group's values are ever gathered in one
place, however many rows a group holds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinelake.operators.reviews import genre_ratings

# Distinct-count sketches have 2^14 registers at most (relative standard deviation 0.8%); groups
# of few values keep just those.
SKETCH_BITS = 14

# Quantile summaries keep rank error under 1 / QUANTILE_ACCURACY of each group's size.
QUANTILE_ACCURACY = 10_000


def approx_distinct_reviewers_by_movie(clean_reviews: DataFrame) -> DataFrame:
    """Estimated distinct reviewers per movie."""
    return (
        clean_reviews.where(F.col("movie_id").isNotNull())
        .groupBy("movie_id")
        .agg(F.hll_sketch_estimate(F.hll_sketch_agg("user_id", SKETCH_BITS)).alias("reviewers"))
    )


def approx_distinct_critics_by_publisher(critic_reviews: DataFrame) -> DataFrame:
    """Estimated distinct critics per publisher (a NULL publisher is one group)."""
    return critic_reviews.groupBy("publisher_name").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("critic_name", SKETCH_BITS)).alias("critics")
    )


def approx_rating_quantiles_by_genre(clean_movies: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Per genre: rated listings, and approximate median and 90th percentile of their ratings."""
    quantiles = F.percentile_approx("rating", [0.5, 0.9], accuracy)
    return (
        genre_ratings(clean_movies)
        .groupBy("genre")
        .agg(F.count("rating").alias("rated"), quantiles.alias("q"))
        .select(
            "genre",
            "rated",
            F.col("q")[0].alias("median_rating"),
            F.col("q")[1].alias("p90_rating"),
        )
    )
