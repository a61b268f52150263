"""Reports on small hand-built tables whose answers are worked out by hand."""

from __future__ import annotations

from pyspark.sql import functions as F

from cinelake.functions import parsing
from cinelake.operators import cleaning, review_insights, reviews
from cinelake.operators.expand import expand_counts
from cinelake.schemas import MOVIE_DETAILS, USER_REVIEWS
from tests.conftest import assert_same_rows


def user_reviews(spark, rows):
    """Rows of (movie_id, user_id, rating, is_spoiler); the other columns are filled in."""
    full = [("9 May 2003", m, u, s, "text", r, "summary") for m, u, r, s in rows]
    return spark.createDataFrame(full, USER_REVIEWS)


def movies(spark, rows):
    """Rows of (movie_id, duration, genre, rating, release_date)."""
    full = [(m, "plot", d, g, r, y, "") for m, d, g, r, y in rows]
    return cleaning.clean_movie_details(spark.createDataFrame(full, MOVIE_DETAILS))


def test_cleaning_counts_nulls_before_converting_the_flag(spark):
    rows = [
        ("d", "tt1", "u1", True, "t", None, None),
        ("d", "tt1", None, None, "t", None, "s"),
        ("", "", "", False, "", "", ""),
        ("d", "tt2", "u2", None, "t", "5", "s"),
    ]
    raw = spark.createDataFrame(rows, USER_REVIEWS)
    clean = cleaning.clean_user_reviews(raw)
    assert [r.is_spoiler for r in clean.orderBy("movie_id").collect()] == [0, 1, 0]
    rejected = cleaning.rejected_user_reviews(raw).collect()
    assert [(r.user_id, r.null_count) for r in rejected] == [(None, 3)]
    assert clean.count() + len(rejected) == raw.count()


def test_spoiler_share_is_a_fraction_and_null_without_reviews(spark):
    clean = cleaning.clean_user_reviews(
        user_reviews(spark, [("tt1", "a", "1", True), ("tt1", "a", "1", False), ("tt1", "a", "1", None), ("tt1", "a", "1", True)])
    )
    assert reviews.spoiler_share(clean).collect()[0].spoiler_share == 0.5
    empty = clean.where(F.lit(False))
    assert reviews.spoiler_share(empty).collect()[0].spoiler_share is None


def test_user_activity_repeats_each_user_per_review(spark):
    clean = cleaning.clean_user_reviews(
        user_reviews(spark, [("tt1", "a", "1", True), ("tt2", "a", "2", True), ("tt1", "b", "3", False), ("tt1", None, "4", False)])
    )
    rows = reviews.user_activity(clean).collect()
    assert_same_rows(rows, [("a", 2), ("a", 2), ("b", 1), (None, 0)])
    assert [r.user_count for r in rows] == sorted([r.user_count for r in rows], reverse=True)
    assert_same_rows(reviews.user_review_counts(clean).collect(), [("a", 2), ("b", 1)])


def test_running_bounds_compare_ratings_as_text(spark):
    clean = cleaning.clean_user_reviews(
        user_reviews(spark, [("tt1", "a", "2", True), ("tt1", "b", "9", True), ("tt1", "c", "10", True), ("tt1", "d", None, True)])
    )
    rows = reviews.running_rating_bounds(clean).collect()
    assert [tuple(r)[1:] for r in rows] == [("10", "9"), ("10", "2"), ("10", "10"), (None, None)]
    assert_same_rows(reviews.rating_extremes(clean).collect(), [("tt1", 2.0, 10.0)])


def test_movie_review_stats_counts_unrated_reviews(spark):
    clean = cleaning.clean_user_reviews(
        user_reviews(spark, [("tt1", "a", "8", True), ("tt1", "b", " 6 ", True), ("tt1", "c", "7/10", True), ("tt1", "d", None, True)])
    )
    assert_same_rows(reviews.movie_review_stats(clean).collect(), [("tt1", 7.0, 4)])


def test_reports_are_the_same_on_counted_ratings(spark):
    rows = [("m1", "7", 1), ("m1", "7", 1), ("m1", "7", 0), ("m1", "10", 0), ("m1", None, 1), ("m2", "n/a", 0), ("m2", "n/a", 0),
            ("m3", "8.5", 0), ("m3", " 8.5 ", 0), ("", "3", 1), (None, "2", 1), (None, "2", 1), (None, None, 0)]
    listed = spark.createDataFrame([("m1", 7.5), ("m1", 7.5), ("m2", None), (None, 1.0)], "movie_id string, rating double")
    table = spark.createDataFrame(rows, "movie_id string, rating string, is_spoiler int")
    for plain in (table, table.where("false"), table.where("rating is null")):
        counted = reviews.count_ratings(plain)
        for report in (reviews.spoiler_share, reviews.rating_by_spoiler, reviews.running_rating_bounds, reviews.movie_review_stats,
                       lambda ratings: reviews.review_vs_listed_rating(ratings, listed)):
            assert report(counted).dtypes == report(plain).dtypes
            assert_same_rows(report(counted).collect(), report(plain).collect())


def test_release_years(spark):
    dates = ["2003-05-09", "2003-05", "2003", "2003-5-9", "9 May 2003", "unknown", "", None, " 2003", "2003-13-01"]
    df = spark.createDataFrame([(d,) for d in dates], "d string")
    years = [r.y for r in df.select(parsing.release_year(F.col("d")).alias("y")).collect()]
    assert years == [2003, 2003, 2003, 2003, None, None, None, None, None, None]


def test_runtime_buckets_strict_and_all_forms(spark):
    listed = movies(
        spark,
        [
            ("tt1", "1h 30min", None, "8", "2003"),
            ("tt2", "1h 31min", None, "6", "2003"),
            ("tt3", "2h", None, "5", "2003"),
            ("tt4", "45min", None, "4", "2003"),
            ("tt5", "", None, "3", "2003"),
            ("tt6", " 1h 30min ", None, "2", "2003"),
            ("tt7", "1h 0min", None, None, "2003"),
        ],
    )
    assert reviews.rating_by_runtime(listed).collect() == [(105, 6.0), (90, 8.0)]
    assert_same_rows(
        reviews.rating_by_runtime_all_forms(listed).collect(), [(90, 5.0), (105, 6.0), (120, 5.0), (45, 4.0)]
    )


def test_genres_count_once_per_entry(spark):
    listed = movies(
        spark,
        [("tt1", "", ["A", "B"], "8", "2003"), ("tt2", "", ["A"], "6", "2003"), ("tt3", "", [], "5", "2003"),
         ("tt4", "", None, "4", "2003")],
    )
    assert_same_rows(reviews.rating_by_genre(listed).collect(), [("A", 7.0), ("B", 8.0)])


def test_review_vs_listed_keeps_movies_on_both_sides(spark):
    listed = movies(spark, [("tt1", "", None, "7.5", "2003"), ("tt1", "", None, "7.5", "2003"), ("tt2", "", None, "6", "2003")])
    clean = cleaning.clean_user_reviews(user_reviews(spark, [("tt1", "a", "8", True), ("tt3", "b", "2", True)]))
    assert_same_rows(reviews.review_vs_listed_rating(clean, listed).collect(), [("tt1", 8.0, 7.5), ("tt1", 8.0, 7.5)])


def test_spoiler_share_by_genre_counts_each_distinct_genre(spark):
    listed = movies(spark, [("tt1", "", ["A", "B", "A"], "7", "2003"), ("tt1", "", ["A", "B", "A"], "7", "2003")])
    clean = cleaning.clean_user_reviews(
        user_reviews(spark, [("tt1", "a", "8", True), ("tt1", "b", "8", False), ("tt9", "c", "8", True)])
    )
    assert_same_rows(review_insights.spoiler_share_by_genre(clean, listed).collect(), [("A", 2, 0.5), ("B", 2, 0.5)])


def test_top_reviewed_movies_break_ties_by_id(spark):
    rows = [("tt2", "a", "1", True)] * 3 + [("tt1", "a", "1", True)] * 3 + [("tt3", "a", "1", True)]
    clean = cleaning.clean_user_reviews(user_reviews(spark, rows))
    assert review_insights.top_reviewed_movies(clean, k=2).collect() == [(1, "tt1", 3), (2, "tt2", 3)]


def test_review_months(spark):
    dates = ["9 May 2003", "31 December 1999", "31 February 2003", "9 may 2003", "09 May 2003", "9  May 2003", None]
    df = spark.createDataFrame([(d,) for d in dates], "d string")
    months = [r.m for r in df.select(parsing.review_month(F.col("d")).alias("m")).collect()]
    assert months == ["2003-05", "1999-12", None, None, "2003-05", None, None]


def test_numbers_and_whole_parts(spark):
    texts = ["4", "3.5", "-2.9", "3/5", "B+", "", " 7 ", ".5", "+8", None, "1e3"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = df.select(parsing.decimal_number(F.col("t")).alias("n"), parsing.whole_number_part(F.col("t")).alias("w")).collect()
    assert [r.w for r in got] == [4, 3, -2, None, None, None, 7, 0, 8, None, None]
    assert [r.n for r in got] == [4.0, 3.5, -2.9, None, None, None, 7.0, 0.5, 8.0, None, None]


def test_expand_counts_spreads_large_groups_over_chunks(spark):
    counted = spark.createDataFrame([("a", 7), ("b", 1), (None, 3)], "k string, n long")
    expanded = expand_counts(counted, "n", chunk_rows=2)
    assert_same_rows(expanded.select("k").collect(), [("a",)] * 7 + [("b",)] + [(None,)] * 3)
    assert expanded.where(F.col("k") == "a").select("_chunk").distinct().count() == 4


def test_expand_counts_spreads_a_hot_group_over_tasks(spark):
    counted = spark.createDataFrame([("hot", 400), ("cold", 3)], "k string, n long")
    expanded = expand_counts(counted, "n", chunk_rows=40)
    per_task = expanded.groupBy(F.spark_partition_id().alias("task")).count().collect()
    assert sum(r["count"] for r in per_task) == 403
    assert max(r["count"] for r in per_task) <= 403 // 2


def test_dedupe_counts_copies_with_nulls_equal(spark):
    rows = [("d", "tt1", None, True, "t", "5", "s")] * 3 + [("d", "tt1", None, True, "t ", "5", "s")]
    raw = spark.createDataFrame(rows, USER_REVIEWS)
    assert_same_rows(
        review_insights.dedupe_user_reviews(raw).collect(),
        [("d", "tt1", None, True, "t", "5", "s", 3), ("d", "tt1", None, True, "t ", "5", "s", 1)],
    )


def test_critic_scores_on_one_scale(spark):
    texts = ["3/5", " 7/10 ", "3.5/4", "A+", "F", "B+", "4", "6/5", "1/0", "b+", "", None]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r.s for r in df.select(parsing.critic_score_fraction(F.col("t")).alias("s")).collect()]
    assert got[:6] == [0.6, 0.7, 0.875, 1.0, 0.0, 9 / 12]
    assert got[6:] == [None] * 6
