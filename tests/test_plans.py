"""Physical plans: no Python in the hot path, no unbounded single-task step, and filters and
column choices reaching the Parquet scan."""

from __future__ import annotations

import pytest

from cinelake import jobs
from cinelake.session import SHUFFLE_BYTES_PER_PARTITION, shuffle_partitions_for

PYTHON_NODES = ["BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF"]

# Jobs whose plans are inspected without running them.
BATCH_JOBS = [
    "clean_user_reviews", "clean_movie_details", "spoiler_share", "rating_by_spoiler", "user_activity",
    "user_review_counts", "running_rating_bounds", "rating_extremes", "rating_by_year", "movie_review_stats",
    "rating_by_runtime", "rating_by_runtime_all_forms", "rating_by_genre", "review_vs_listed_rating",
    "spoiler_share_by_movie", "spoiler_share_by_user", "spoiler_share_by_genre", "rating_by_genre_and_year",
    "rating_histogram_by_movie", "review_count_by_month", "reviews_of_unknown_movies", "movies_without_reviews",
    "dedupe_user_reviews", "review_vs_listed_gap_by_genre", "top_critic_reviews_by_publisher",
    "top_critic_reviews_by_critic", "critic_review_count_by_title", "fresh_share_by_title",
    "fresh_share_by_publisher", "uncatalogued_critic_reviews", "duplicate_catalog_links", "critic_reviews_by_month",
    "null_profile", "decode_critic_messages", "late_message_report", "approx_distinct_reviewers_by_movie",
    "approx_distinct_critics_by_publisher", "approx_rating_quantiles_by_genre",
]


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def single_task_inputs(plan: str) -> list[str]:
    """The operator under each exchange to a single partition."""
    lines = plan.splitlines()
    return [lines[i + 1] for i, line in enumerate(lines) if "Exchange SinglePartition" in line]


@pytest.mark.parametrize("name", BATCH_JOBS)
def test_plan_stays_in_the_jvm_and_parallel(spark, sf001, name):
    plan = plan_text(getattr(jobs, name)(spark, sf001))
    assert not any(node in plan for node in PYTHON_NODES), plan
    # Only partial aggregates (one row per task) may be gathered into one task.
    assert all("partial_" in below for below in single_task_inputs(plan)), plan


def test_top_k_moves_only_k_rows_to_one_task(spark, sf001):
    plan = plan_text(jobs.top_reviewed_movies(spark, sf001))
    assert "TakeOrderedAndProject" in plan


def test_filters_and_columns_reach_the_scan(spark, sf001):
    plan = plan_text(jobs.top_critic_reviews_by_publisher(spark, sf001))
    assert "ReadSchema: struct<top_critic:string,publisher_name:string>" in plan
    assert "EqualTo(top_critic,True)" in plan


def test_reviews_are_aggregated_before_the_listing_join(spark, sf001):
    plan = plan_text(jobs.review_vs_listed_rating(spark, sf001))
    assert plan.index("Join") < plan.index("HashAggregate")
    assert "partial_avg" in plan


def test_shuffle_partitions_follow_data_size():
    assert shuffle_partitions_for(10 << 20, 8) == 16
    assert shuffle_partitions_for(1000 * SHUFFLE_BYTES_PER_PARTITION, 8) == 1000


def test_pairs_of_movies_are_spread_and_joined_to_nothing(spark, sf001):
    """They are many times more than the reviews: merged partitions or a join of the pairs would fill a task's memory."""
    plan = plan_text(jobs.co_reviewed_movies(spark, sf001))
    assert "Join" not in plan[:plan.index("HashAggregate")]
    assert plan.count("REPARTITION_BY_NUM") == 2
