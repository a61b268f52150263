"""Cleaning rules that turn raw tables into the transformation zone."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cinelake.functions import decimal_number, null_count

# Reviews with more nulls than this, over all their columns, are set aside.
MAX_NULLS = 2


def _row_nulls(reviews: DataFrame) -> Column:
    return null_count([F.col(f"`{name}`") for name in reviews.columns])


def clean_user_reviews(reviews: DataFrame, max_nulls: int = MAX_NULLS) -> DataFrame:
    """Keep reviews with at most ``max_nulls`` null columns and make ``is_spoiler`` 0/1.

    Nulls are counted before the flag is converted; a NULL flag becomes 0. Repeated rows
    stay, and every other value passes through unchanged.
    """
    return reviews.where(_row_nulls(reviews) <= max_nulls).withColumn(
        "is_spoiler", F.when(F.col("is_spoiler"), 1).otherwise(0)
    )


def rejected_user_reviews(reviews: DataFrame, max_nulls: int = MAX_NULLS) -> DataFrame:
    """The reviews cleaning sets aside, unchanged, with how many null columns each has."""
    nulls = _row_nulls(reviews)
    return reviews.where(nulls > max_nulls).withColumn("null_count", nulls)


def clean_movie_details(movies: DataFrame) -> DataFrame:
    """Make the listed rating a double (NULL unless it is a decimal number); keep every row."""
    return movies.withColumn("rating", decimal_number(F.col("rating")))


def promote_movie_catalog(catalog: DataFrame) -> DataFrame:
    """The catalog enters the transformation zone as it is."""
    return catalog
