"""The nine batch reports over clean user reviews and clean movie listings, and their variants.

Reports that the dashboard shows with one row per review (``user_activity`` and
``running_rating_bounds``) are computed on grouped counts and then expanded, instead of a
window over each user or movie: a window holds a whole key in one task, and one movie or
reviewer may own a large share of all reviews.

Reports on movies, ratings and spoilers take plain reviews or those of :func:`count_ratings`.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cinelake.functions import (
    decimal_number,
    duration_group,
    release_year,
    runtime_minutes,
    runtime_minutes_any_form,
)
from cinelake.operators.expand import expand_counts

# In counted ratings, how many reviews a row stands for.
COPIES = "_copies"


def review_rating(reviews: DataFrame) -> Column:
    """A review's rating as a number; text that is not a decimal number counts as NULL."""
    return decimal_number(F.col("rating"))


def count_ratings(clean_reviews: DataFrame) -> DataFrame:
    """One row per movie, rating text and spoiler flag, with the number of such reviews in ``_copies``.

    Several reports can share these rows, so that the reviews are read once for all of them.
    """
    return clean_reviews.groupBy("movie_id", "rating", "is_spoiler").agg(F.count(F.lit(1)).alias(COPIES))


def _count(reviews: DataFrame, value: Column) -> Column:
    """How many reviews have a ``value``."""
    if COPIES not in reviews.columns:
        return F.count(value)
    return F.sum(F.when(value.isNotNull(), F.col(COPIES)).otherwise(0))


def _mean(reviews: DataFrame, value: Column) -> Column:
    """Mean ``value`` of the reviews that have one."""
    if COPIES not in reviews.columns:
        return F.avg(value)
    return F.try_divide(F.sum(value * F.col(COPIES)), _count(reviews, value))


def spoiler_share(clean_reviews: DataFrame) -> DataFrame:
    """Share of clean reviews flagged as spoilers: one row, a fraction, NULL with no reviews."""
    return clean_reviews.agg(_mean(clean_reviews, F.col("is_spoiler")).alias("spoiler_share"))


def rating_by_spoiler(clean_reviews: DataFrame) -> DataFrame:
    """Mean numeric review rating for spoiler (1) and non-spoiler (0) reviews."""
    return clean_reviews.groupBy("is_spoiler").agg(_mean(clean_reviews, review_rating(clean_reviews)).alias("avg_rating"))


def user_activity(clean_reviews: DataFrame, ordered: bool = True) -> DataFrame:
    """One row per clean review: its user and that user's number of clean reviews.

    Reviews without a user get a count of 0. With ``ordered``, presented by count, highest
    first; the sort key ends in the copy number, so even a hot user's rows spread evenly
    over the range partitions of the sort.
    """
    counted = clean_reviews.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("_rows"), F.count("user_id").alias("user_count")
    )
    expanded = expand_counts(counted, "_rows")
    if ordered:
        expanded = expanded.orderBy(F.desc("user_count"), "user_id", "_chunk", "_copy")
    return expanded.select("user_id", "user_count")


def user_review_counts(clean_reviews: DataFrame) -> DataFrame:
    """Number of clean reviews per user, one row per user; reviews without a user are left out."""
    return (
        clean_reviews.where(F.col("user_id").isNotNull())
        .groupBy("user_id")
        .agg(F.count(F.lit(1)).alias("review_count"))
    )


def running_rating_bounds(clean_reviews: DataFrame, ordered: bool = True) -> DataFrame:
    """Per clean review: the movie's lowest rating and the review's own, compared as text.

    Ratings keep their text type, so '10' sorts before '2'. A review without a rating gets
    NULL for both. Reviews without a movie form one group. With ``ordered``, presented by
    own rating, highest first.
    """
    per_rating = clean_reviews.groupBy("movie_id", "rating").agg(_count(clean_reviews, F.lit(1)).alias("_rows"))
    lowest = F.min("rating").over(Window.partitionBy("movie_id"))
    bounds = per_rating.select(
        "movie_id",
        F.when(F.col("rating").isNotNull(), lowest).alias("worst_rating"),
        F.col("rating").alias("best_rating"),
        "_rows",
    )
    expanded = expand_counts(bounds, "_rows")
    if ordered:
        expanded = expanded.orderBy(F.desc("best_rating"), "movie_id", "_chunk", "_copy")
    return expanded.select("movie_id", "worst_rating", "best_rating")


def rating_extremes(clean_reviews: DataFrame) -> DataFrame:
    """Lowest and highest numeric review rating per movie, one row per movie."""
    rating = review_rating(clean_reviews)
    return (
        clean_reviews.where(F.col("movie_id").isNotNull())
        .groupBy("movie_id")
        .agg(F.min(rating).alias("worst_rating"), F.max(rating).alias("best_rating"))
    )


def rating_by_year(clean_movies: DataFrame, ordered: bool = True) -> DataFrame:
    """Mean listed rating per release year, ascending; unreadable dates form the NULL year."""
    result = clean_movies.groupBy(release_year(F.col("release_date")).alias("year")).agg(
        F.avg("rating").alias("avg_rating")
    )
    return result.orderBy("year") if ordered else result


def movie_review_stats(clean_reviews: DataFrame, ordered: bool = True) -> DataFrame:
    """Review count and mean numeric rating per movie, most reviewed first.

    The count covers reviews with a movie, rated or not, so the NULL-movie group counts 0.
    """
    result = clean_reviews.groupBy("movie_id").agg(
        _mean(clean_reviews, review_rating(clean_reviews)).alias("avg_rating"),
        _count(clean_reviews, F.col("movie_id")).alias("comment_count"),
    )
    return result.orderBy(F.desc("comment_count")) if ordered else result


def _rating_by_runtime(clean_movies: DataFrame, minutes: Column, ordered: bool) -> DataFrame:
    result = (
        clean_movies.groupBy(duration_group(minutes).alias("duration_group"))
        .agg(F.avg("rating").alias("avg_rating"))
        .dropna(how="any")
    )
    return result.orderBy(F.desc("duration_group")) if ordered else result


def rating_by_runtime(clean_movies: DataFrame, ordered: bool = True) -> DataFrame:
    """Mean listed rating per runtime rounded up to 15 minutes, longest first.

    Only runtimes written exactly '<H>h <M>min' count; groups or means that are NULL are
    dropped.
    """
    return _rating_by_runtime(clean_movies, runtime_minutes(F.col("duration")), ordered)


def rating_by_runtime_all_forms(clean_movies: DataFrame, ordered: bool = True) -> DataFrame:
    """As :func:`rating_by_runtime`, also reading '<H>h' and '<M>min' and padded text."""
    return _rating_by_runtime(clean_movies, runtime_minutes_any_form(F.col("duration")), ordered)


def genre_ratings(clean_movies: DataFrame) -> DataFrame:
    """One (genre, rating) pair per element of each listing's genre list."""
    return clean_movies.select(F.explode("genre").alias("genre"), "rating")


def rating_by_genre(clean_movies: DataFrame) -> DataFrame:
    """Mean listed rating per genre; a movie counts once per genre entry in its list."""
    return genre_ratings(clean_movies).groupBy("genre").agg(F.avg("rating").alias("avg_rating"))


def review_vs_listed_rating(clean_reviews: DataFrame, clean_movies: DataFrame) -> DataFrame:
    """Mean user-review rating beside the listed rating, for movies both reviewed and listed.

    Reviews are averaged per movie before the join, so the join sees one row per movie on
    the review side; a movie listed twice gives two rows.
    """
    means = clean_reviews.groupBy("movie_id").agg(
        _mean(clean_reviews, review_rating(clean_reviews)).alias("avg_review_rating")
    )
    listed = clean_movies.select("movie_id", F.col("rating").alias("listed_rating"))
    return listed.join(means, "movie_id", "inner").select("movie_id", "avg_review_rating", "listed_rating")
