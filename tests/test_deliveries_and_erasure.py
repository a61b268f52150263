"""Reviews that arrive in deliveries, and reviewers erased from a lake.

All reviews and reviewers are made up for the tests."""

from __future__ import annotations

import uuid
from itertools import permutations

import pytest
from pyspark.sql import functions as F

from cinelake.operators.cleaning import clean_user_reviews, rejected_user_reviews
from cinelake.operators.reviews import movie_review_stats
from cinelake.plans import erasure, zones
from cinelake.plans.deliveries import ReviewDeliveries
from cinelake.schemas import USER_REVIEWS
from cinelake.sources.files import write_json_lines
from cinelake.sources.report_tables import CatalogReportStore
from cinelake.sources.tables import read_table
from tests.conftest import assert_same_rows


def review(movie, user, rating, **values):
    row = {"review_date": "1 May 2020", "movie_id": movie, "user_id": user, "is_spoiler": False, "review_text": "Fine.",
           "rating": rating, "review_summary": "ok"} | values
    return tuple(row[field.name] for field in USER_REVIEWS)


REVIEWS = [
    review("m1", "u1", "7"), review("m1", "u1", "7"), review("m1", "u3", " 8.5 "), review("m2", "u13", "7/10"),
    review("m2", None, None), review(None, "u3", "4"), review("m3", "u3", None, review_text=None, review_date=None),
    review("m3", "u2", "1", is_spoiler=None), review(None, None, None, review_text=None),
]


@pytest.mark.parametrize("order", list(permutations([0, 1, 2])))
def test_deliveries_add_up_in_any_order(spark, scratch, order):
    table = spark.createDataFrame(REVIEWS, USER_REVIEWS)
    parts = [spark.createDataFrame(REVIEWS[i::3], USER_REVIEWS) for i in range(3)]
    for number in order:
        assert ReviewDeliveries(spark, scratch).take_in(number, parts[number])
    again = ReviewDeliveries(spark, scratch)
    assert not again.take_in(order[0], table)
    expected = movie_review_stats(clean_user_reviews(table)).select("movie_id", "avg_rating", "comment_count")
    assert_same_rows(again.movie_report().collect(), expected.collect())
    assert_same_rows(again.clean_reviews().collect(), clean_user_reviews(table).collect())
    assert_same_rows(again.rejected_reviews().collect(), rejected_user_reviews(table).collect())


def test_a_delivery_that_failed_counts_once(spark, scratch, monkeypatch):
    parts = [spark.createDataFrame(REVIEWS[:3], USER_REVIEWS), spark.createDataFrame(REVIEWS[3:], USER_REVIEWS)]
    lake = ReviewDeliveries(spark, scratch)
    lake.take_in(0, parts[0])
    monkeypatch.setattr("cinelake.plans.deliveries.review_rating", lambda reviews: 1 / 0)
    with pytest.raises(ZeroDivisionError):
        lake.take_in(1, parts[1])
    monkeypatch.undo()
    assert lake.clean_reviews().count() == 3
    assert lake.take_in(1, parts[1])
    assert lake.clean_reviews().count() + lake.rejected_reviews().count() == len(REVIEWS)


def make_lake(spark, root, rows, movies):
    write_json_lines(rows, f"{root}/in/reviews")
    write_json_lines(movies, f"{root}/in/movies")
    landed = zones.land_raw_zone(spark, {"user_reviews": f"{root}/in/reviews", "movie_details": f"{root}/in/movies"}, f"{root}/raw")
    zones.build_transformation_zone(spark, {name: dataset.data for name, dataset in landed.items()},
                                    f"{root}/transformation", f"{root}/quarantine")
    store = CatalogReportStore(spark, f"erasure_{uuid.uuid4().hex[:12]}", f"{root}/reports")
    return store, zones.curated_batch_reports(spark, f"{root}/transformation", store)


def contents(spark, root):
    return {folder: erasure._files(spark, folder)[0](f"{root}/{folder}").collect() for folder in erasure.REVIEW_FOLDERS}


def test_erased_reviewers_leave_no_trace(spark, sf001, tmp_path_factory, monkeypatch):
    movies = read_table(spark, sf001, "movie_details")
    named = spark.createDataFrame(REVIEWS, USER_REVIEWS).withColumn("movie_id", F.regexp_replace("movie_id", "m", "tt9"))
    rows = read_table(spark, sf001, "user_reviews").unionAll(named)
    listed = F.coalesce(F.col("user_id").endswith("3"), F.lit(False))
    with_them, without = (str(tmp_path_factory.mktemp(name)) for name in ("with", "without"))
    store, _ = make_lake(spark, with_them, rows, movies)
    _, expected = make_lake(spark, without, rows.where(~listed), movies)
    requests = rows.where(listed).select("user_id").unionAll(spark.createDataFrame([("nobody",), (None,)], "user_id string"))

    # The first run stops while it replaces the clean reviews; the second finishes it.
    replace, calls = erasure._replace, []

    def stops(*args):
        calls.append(args)
        if len(calls) == 2:
            spark.createDataFrame([], clean_user_reviews(rows).schema).write.mode("overwrite").parquet(f"{with_them}/{args[2]}")
            raise RuntimeError("stopped")
        replace(*args)

    monkeypatch.setattr(erasure, "_replace", stops)
    with pytest.raises(RuntimeError, match="stopped"):
        erasure.erase_reviewers(spark, requests, with_them, store)
    monkeypatch.undo()
    erased = {row.user_id: tuple(row)[1:] for row in erasure.erase_reviewers(spark, requests, with_them, store).collect()}
    assert erased["u3"] == (0, 0, 1) and erased["nobody"] == (0, 0, 0) and None not in erased
    assert all(sum(counts) == 0 for counts in map(tuple, erasure.erase_reviewers(spark, requests, with_them, store).drop("user_id").collect()))
    left, wanted = contents(spark, with_them), contents(spark, without)
    for folder in erasure.REVIEW_FOLDERS:
        assert_same_rows(left[folder], wanted[folder])
    for table, dataset in expected.items():
        assert_same_rows(store.read(table).collect(), dataset.data.collect())


def test_erasure_reports_what_each_zone_lost(spark, sf001, scratch):
    store, _ = make_lake(spark, scratch, spark.createDataFrame(REVIEWS, USER_REVIEWS), read_table(spark, sf001, "movie_details"))
    requests = spark.createDataFrame([("u3",), ("u1",), ("u1",)], "user_id string")
    assert sorted(map(tuple, erasure.erase_reviewers(spark, requests, scratch, store).collect())) == [("u1", 2, 2, 0), ("u3", 3, 2, 1)]
    assert len(contents(spark, scratch)["raw/user_reviews"]) == len(REVIEWS) - 5


def test_erased_reviewers_leave_deliveries(spark, scratch):
    table = lambda rows: spark.createDataFrame(rows, USER_REVIEWS)
    lake = ReviewDeliveries(spark, scratch)
    for number in range(3):
        lake.take_in(number, table(REVIEWS[number::3]))
    requests = spark.createDataFrame([("u3",), (None,)], "user_id string")
    for _ in range(2):
        erasure.erase_from_deliveries(spark, requests, scratch)
        left = table([row for row in REVIEWS if row[2] != "u3"])
        assert_same_rows(lake.clean_reviews().collect(), clean_user_reviews(left).collect())
        assert_same_rows(lake.rejected_reviews().collect(), rejected_user_reviews(left).collect())
        expected = movie_review_stats(clean_user_reviews(left)).select("movie_id", "avg_rating", "comment_count")
        assert_same_rows(lake.movie_report().collect(), expected.collect())
    erasure.erase_from_deliveries(spark, requests, scratch + "/no-lake")
