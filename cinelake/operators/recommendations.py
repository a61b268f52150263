"""Recommendations by shared audience: the movies that a movie's reviewers also reviewed."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Movies of one reviewer that a task pairs with that reviewer's others.
MOVIES_PER_BLOCK = 100


def shared_reviewers(reviewed: DataFrame) -> DataFrame:
    """Pairs of movies (``movie_id`` before ``other_movie_id``) and how many reviewers they share, from distinct
    rows of user and movie. Further columns describe the movie; each pair has them for both movies.

    A reviewer of many movies is dealt over several tasks: the movies go into blocks, and each block meets all
    of that reviewer's movies. A few reviews make many pairs, so the blocks are spread over all shuffle partitions;
    adaptive execution would merge these by the size of the reviews. Counts are summed within tasks before
    pairs are shuffled.
    """
    movie = [name for name in reviewed.columns if name != "user_id"]
    other = [f"other_{name}" for name in movie]
    blocks = F.ceil(F.count(F.lit(1)) / MOVIES_PER_BLOCK)
    widths = reviewed.groupBy("user_id").agg(blocks.alias("blocks")).where("blocks > 1")
    wide = reviewed.join(widths, "user_id", "left").withColumn("blocks", F.coalesce("blocks", F.lit(1)))
    one = wide.select("user_id", *movie, F.pmod(F.xxhash64("movie_id"), "blocks").alias("block"))
    others = wide.select("user_id", *[F.col(name).alias(f"other_{name}") for name in movie],
                         F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)).alias("block"))
    partitions = int(reviewed.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    one, others = (side.repartition(partitions, "user_id", "block") for side in (one, others))
    return (one.join(others, ["user_id", "block"]).where("movie_id < other_movie_id")
            .groupBy(*movie, *other).agg(F.count(F.lit(1)).alias("shared_reviewers")))


def co_reviewed_movies(clean_reviews: DataFrame, k: int = 10) -> DataFrame:
    """For each movie the ``k`` others that most of its reviewers also reviewed, ranked from 1.

    A reviewer counts once per movie. Among equally shared movies those with fewer reviewers come first,
    then the smaller id.
    """
    reviewed = clean_reviews.select("user_id", "movie_id").where("user_id is not null and movie_id is not null").distinct()
    reviewers = reviewed.groupBy("movie_id").agg(F.count(F.lit(1)).alias("reviewers"))
    # Joined to the reviews, since their pairs are many times more.
    pairs = shared_reviewers(reviewed.join(reviewers, "movie_id", "left"))
    both = pairs.select("shared_reviewers", F.stack(
        F.lit(2), "movie_id", "other_movie_id", "other_reviewers", "other_movie_id", "movie_id", "reviewers",
    ).alias("movie_id", "other_movie_id", "other_reviewers"))
    order = Window.partitionBy("movie_id").orderBy(F.desc("shared_reviewers"), "other_reviewers", "other_movie_id")
    return both.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select(
        "movie_id", "rank", "other_movie_id", "shared_reviewers", "other_reviewers")
