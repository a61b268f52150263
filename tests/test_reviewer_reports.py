"""How generously reviewers rate, whether they come back, and how soon publishers review.

All reviewers, movies and publishers are made up for the tests."""

from __future__ import annotations

import pytest

from cinelake.operators import critics, reviewers


def test_leniency_leaves_out_own_ratings(spark):
    rows = [("ann", "m1", "8"), ("ann", "m1", " 10 "), ("bob", "m1", "5"), ("cleo", "m1", "7"), ("ann", "m2", "3"), ("bob", "m3", "n/a"),
            ("dora", "m3", "4"), (None, "m1", "1"), ("bob", None, "1")]
    got = reviewers.reviewer_leniency(spark.createDataFrame(rows, "user_id string, movie_id string, rating string"))
    assert {row.user_id: tuple(row)[1:] for row in got.collect()} == {
        "ann": (2, 1, 3.0), "bob": (1, 1, pytest.approx(5 - 25 / 3, abs=1e-6)), "cleo": (1, 1, pytest.approx(7 - 23 / 3, abs=1e-6)),
        "dora": (1, 0, None)}


def test_retention_counts_each_reviewer_once_a_year(spark):
    rows = [("ann", "3 May 2001"), ("ann", "4 May 2001"), ("ann", "1 June 2003"), ("bob", "9 July 2001"), ("cleo", "1 May 2003"),
            ("dora", "31 February 2003"), ("dora", None), (None, "3 May 2001")]
    got = reviewers.reviewer_retention(spark.createDataFrame(rows, "user_id string, review_date string"))
    assert {tuple(row) for row in got.collect()} == {(2001, 0, 2, 1.0), (2001, 2, 1, 0.5), (2003, 0, 1, 1.0)}


def test_timing_takes_the_first_release(spark):
    catalog = spark.createDataFrame([("m/1", "2020-01-10"), ("m/1", "2021-01-10"), ("m/2", None), ("m/3", "2020-02-30")],
                                    "rotten_tomatoes_link string, original_release_date string")
    dates = ["2020-01-09", "2020-01-10", "2020-02-08", "2020-02-09", "2020-13-01", None]
    rows = [("m/1", "Daily", date) for date in dates] + [("m/1", None, "2020-01-12")] * 2
    rows += [(link, "Weekly", "2020-01-10") for link in ("m/2", "m/3", "m/4")]
    reviews = spark.createDataFrame(rows, "rotten_tomatoes_link string, publisher_name string, review_date string")
    got = critics.review_timing_by_publisher(reviews, catalog)
    assert {tuple(row) for row in got.collect()} == {("Daily", 4, 0.25, 0.5, 0), (None, 2, 0.0, 1.0, 2)}


@pytest.mark.parametrize("report", [reviewers.reviewer_leniency, reviewers.reviewer_retention])
def test_no_reviews_give_no_rows(spark, report):
    assert report(spark.createDataFrame([], "user_id string, movie_id string, rating string, review_date string")).count() == 0
