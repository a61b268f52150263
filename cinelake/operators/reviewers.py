"""What reviewers are like: how generously they rate, and whether they come back."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cinelake.functions import review_month
from cinelake.operators.reviews import review_rating

OFFSET_DECIMALS = 6


def reviewer_leniency(clean_reviews: DataFrame) -> DataFrame:
    """Per reviewer, how many stars more (or less, below 0) they give than the others who rated the same movies.

    A reviewer's mean rating of a movie is set against the mean of everyone else's ratings of it, and
    ``mean_offset`` averages that over the movies that others rated too; it is NULL without any. The others'
    mean is the movie's sums less the reviewer's own, so reviewers are never paired with each other.
    """
    pairs = (
        clean_reviews.select("user_id", "movie_id", review_rating(clean_reviews).alias("rating"))
        .dropna()
        .groupBy("user_id", "movie_id")
        .agg(F.count(F.lit(1)).alias("own"), F.sum("rating").alias("own_stars"))
    )
    movies = pairs.groupBy("movie_id").agg(F.sum("own").alias("all"), F.sum("own_stars").alias("all_stars"))
    others = F.try_divide(F.col("all_stars") - F.col("own_stars"), F.col("all") - F.col("own"))
    offset = F.col("own_stars") / F.col("own") - others
    return (
        pairs.join(movies, "movie_id")
        .groupBy("user_id")
        .agg(F.count(F.lit(1)).alias("rated_movies"), F.count(offset).alias("compared_movies"),
             F.round(F.avg(offset), OFFSET_DECIMALS).alias("mean_offset"))
    )


def reviewer_retention(clean_reviews: DataFrame) -> DataFrame:
    """Per year in which reviewers wrote their first review, how many of them wrote again each number of years later.

    Year 0 holds all of them. Reviews without a user or a valid date don't count. A reviewer's reviews are
    reduced to their years before anything else, so a very active one weighs no more than others.
    """
    year = F.substring(review_month(F.col("review_date")), 1, 4).cast("int")
    years = clean_reviews.select("user_id", year.alias("year")).dropna().groupBy("user_id").agg(F.collect_set("year").alias("years"))
    active = years.select(F.array_min("years").alias("first_year"), F.explode("years").alias("year"))
    counts = active.groupBy("first_year", (F.col("year") - F.col("first_year")).alias("years_later")).agg(
        F.count(F.lit(1)).alias("reviewers"))
    started = F.max(F.when(F.col("years_later") == 0, F.col("reviewers"))).over(Window.partitionBy("first_year"))
    return counts.select("first_year", "years_later", "reviewers", (F.col("reviewers") / started).alias("retained_share"))
