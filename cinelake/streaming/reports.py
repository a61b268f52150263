"""The live reports: aggregations over decoded feed messages and the shapes of their snapshots.

The aggregations are the batch operators themselves, applied to a stream; only the
sliding-window counts are stream-specific. Late records count in full, because no report
here sets a watermark, except :func:`fresh_window_counts_watermarked`, which trades late
records for bounded state.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cinelake.operators.critics import (
    review_counts_by_link,
    top_critic_reviews_by_critic,
    top_critic_reviews_by_publisher,
    with_titles,
)

# Sliding windows of one minute, starting every 30 seconds from the epoch.
WINDOW_LENGTH = "1 minute"
WINDOW_SLIDE = "30 seconds"

# How many windows or groups the window reports keep.
WINDOW_LIMIT = 10

# How long the watermarked window report waits for late records before closing a window.
DEFAULT_LATENESS_SECONDS = 6 * 3600
DEFAULT_LATENESS = f"{DEFAULT_LATENESS_SECONDS} seconds"

WINDOW_JSON_OPTIONS = {"timeZone": "UTC", "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSXXX"}


def sliding_window() -> Column:
    return F.window("timestamp", WINDOW_LENGTH, WINDOW_SLIDE)


publisher_counts = top_critic_reviews_by_publisher
critic_counts = top_critic_reviews_by_critic
link_counts = review_counts_by_link


def window_type_counts(decoded: DataFrame, name: str = "review_count") -> DataFrame:
    """Records per sliding window and review type (NULL and '' types are groups of their own)."""
    return decoded.groupBy(sliding_window().alias("window"), "review_type").agg(F.count(F.lit(1)).alias(name))


def fresh_window_counts(decoded: DataFrame) -> DataFrame:
    """Fresh records per sliding window."""
    return (
        decoded.where(F.col("review_type") == "Fresh")
        .groupBy(sliding_window().alias("window"))
        .agg(F.count(F.lit(1)).alias("review_count"))
    )


def fresh_window_counts_watermarked(decoded: DataFrame, lateness: str = DEFAULT_LATENESS) -> DataFrame:
    """Fresh records per sliding window, with windows closed ``lateness`` after the newest record.

    State for closed windows is dropped, so it stays bounded on an endless feed; a record
    arriving after its windows closed is not counted.
    """
    return fresh_window_counts(decoded.withWatermark("timestamp", lateness))


def dashboard_fresh_windows(snapshot: DataFrame, k: int = WINDOW_LIMIT) -> DataFrame:
    """The dashboard's window table: groups ordered by type (descending) then window start
    (newest first), cut to ``k``, and only then restricted to Fresh.

    Types that sort after 'Fresh' take the slots first, so the table empties once ``k``
    such windows exist. Shown here as the dashboard has always shown it.
    """
    cut = snapshot.orderBy(F.desc_nulls_last("review_type"), F.desc("window.start")).limit(k)
    return cut.where(F.col("review_type") == "Fresh").select(
        F.to_json("window", WINDOW_JSON_OPTIONS).alias("window"), "review_type", "count"
    )


def latest_windows(snapshot: DataFrame, k: int = WINDOW_LIMIT) -> DataFrame:
    """The ``k`` newest windows of a per-window count, as start, end and count."""
    return window_bounds(snapshot.orderBy(F.desc("window.start")).limit(k))


def window_bounds(counts: DataFrame) -> DataFrame:
    """Replace the window struct by ``window_start`` and ``window_end`` columns."""
    rest = [c for c in counts.columns if c != "window"]
    return counts.select(
        F.col("window.start").alias("window_start"), F.col("window.end").alias("window_end"), *rest
    )


def titled(catalog: DataFrame) -> Callable[[DataFrame], DataFrame]:
    """A snapshot shape that attaches catalog titles to per-link counts."""

    def shape(snapshot: DataFrame) -> DataFrame:
        return with_titles(snapshot, catalog)

    return shape
