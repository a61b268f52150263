"""Each live job, run over the whole feed table as a stream, ends at its batch answer."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from cinelake import jobs
from cinelake.operators import critics, messages
from cinelake.streaming import landing
from cinelake.streaming import reports as live
from tests.conftest import assert_same_rows


def batch_answers(spark, folder):
    table = spark.read.parquet(f"{folder}/critic_messages.parquet")
    catalog = spark.read.parquet(f"{folder}/movie_catalog.parquet")
    decoded = messages.decode_messages(table)
    windows = live.window_type_counts(decoded)
    return {
        "stream_top_reviews_by_publisher": critics.top_critic_reviews_by_publisher(decoded),
        "stream_top_reviews_by_publisher_upserted": critics.top_critic_reviews_by_publisher(decoded),
        "stream_snapshot_latest": critics.top_critic_reviews_by_publisher(decoded),
        "stream_top_reviews_by_critic": critics.top_critic_reviews_by_critic(decoded),
        "stream_reviews_by_title": critics.critic_review_count_by_title(decoded, catalog),
        "stream_review_type_windows": live.window_bounds(windows).select(
            "window_start", "window_end", "review_type", "review_count"
        ),
        "stream_latest_fresh_windows": live.latest_windows(live.fresh_window_counts(decoded)),
        "stream_fresh_windows": live.dashboard_fresh_windows(live.window_type_counts(decoded, name="count")),
        "stream_fresh_windows_watermarked": live.window_bounds(live.fresh_window_counts(decoded)),
        "stream_land_critic_messages": table.select(*landing.RAW_FEED_COLUMNS),
        "stream_distinct_messages": messages.decode_messages(table.dropDuplicates(["value", "timestamp"])),
    }


STREAM_JOBS = [
    "stream_top_reviews_by_publisher", "stream_top_reviews_by_publisher_upserted", "stream_snapshot_latest",
    "stream_top_reviews_by_critic", "stream_reviews_by_title", "stream_review_type_windows",
    "stream_latest_fresh_windows", "stream_fresh_windows", "stream_fresh_windows_watermarked",
    "stream_land_critic_messages", "stream_distinct_messages",
]


@pytest.mark.parametrize("name", STREAM_JOBS)
def test_stream_job_ends_at_batch_answer(spark, odd, name):
    got = getattr(jobs, name)(spark, odd)
    expected = batch_answers(spark, odd)[name]
    assert got.columns == expected.columns
    assert_same_rows(got.collect(), expected.collect())


def test_snapshot_history_ends_at_batch_answer(spark, odd):
    history = jobs.stream_snapshot_history(spark, odd)
    last = history.agg(F.max("batch_id")).first()[0]
    expected = batch_answers(spark, odd)["stream_top_reviews_by_publisher"]
    assert_same_rows(history.where(F.col("batch_id") == last).drop("batch_id").collect(), expected.collect())
