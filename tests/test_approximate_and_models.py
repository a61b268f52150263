"""Approximate aggregates stay inside their error bounds; classifiers rank held-out reviews well."""

from __future__ import annotations

import math

from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cinelake import jobs
from cinelake.operators import approximate, cleaning, quality
from cinelake.sources.tables import read_table


def assert_distinct_estimates(estimated, exact):
    errors = []
    for key, truth in exact.items():
        guess = estimated[key]
        if truth < 20:
            assert abs(guess - truth) <= 1, (key, guess, truth)
        else:
            assert abs(guess - truth) <= 0.05 * truth, (key, guess, truth)
        if truth:
            errors.append(abs(guess - truth) / truth)
    assert sum(errors) / len(errors) <= 0.02


def test_distinct_reviewers_within_error(spark, sf001):
    clean = cleaning.clean_user_reviews(read_table(spark, sf001, "user_reviews")).where(F.col("movie_id").isNotNull())
    exact = {r[0]: r[1] for r in clean.groupBy("movie_id").agg(F.countDistinct("user_id")).collect()}
    estimated = {r[0]: r[1] for r in approximate.approx_distinct_reviewers_by_movie(clean).collect()}
    assert set(estimated) == set(exact)
    assert_distinct_estimates(estimated, exact)


def test_distinct_critics_within_error(spark, odd):
    reviews = read_table(spark, odd, "critic_reviews")
    exact = {r[0]: r[1] for r in reviews.groupBy("publisher_name").agg(F.countDistinct("critic_name")).collect()}
    estimated = {r[0]: r[1] for r in approximate.approx_distinct_critics_by_publisher(reviews).collect()}
    assert set(estimated) == set(exact)
    assert_distinct_estimates(estimated, exact)


def test_rating_quantiles_within_rank_error(spark, odd):
    movies = cleaning.clean_movie_details(read_table(spark, odd, "movie_details"))
    pairs = movies.select(F.explode("genre").alias("genre"), "rating").collect()
    by_genre = {}
    for genre, rating in pairs:
        by_genre.setdefault(genre, [])
        if rating is not None:
            by_genre[genre].append(rating)
    result = approximate.approx_rating_quantiles_by_genre(movies).collect()
    assert {r.genre for r in result} == set(by_genre)
    for row in result:
        values = sorted(by_genre[row.genre])
        assert row.rated == len(values)
        if not values:
            assert row.median_rating is None and row.p90_rating is None
            continue
        slack = math.ceil(0.01 * len(values))
        for q, got in ((0.5, row.median_rating), (0.9, row.p90_rating)):
            target = math.ceil(q * len(values))
            ranks = [i + 1 for i, v in enumerate(values) if v == got]
            assert ranks and min(abs(r - target) for r in ranks) <= slack, (row.genre, q, got)


def auc(df, score, label):
    evaluator = BinaryClassificationEvaluator(rawPredictionCol=score, labelCol=label, metricName="areaUnderROC")
    return evaluator.evaluate(df.withColumn(label, F.col(label).cast("double")))


def test_spoiler_classifier_ranks_held_out_reviews(spark, sf001):
    scored = jobs.spoiler_classifier(spark, sf001)
    assert scored.where(~F.col("user_id").endswith("7")).count() == 0
    assert scored.where((F.col("spoiler_probability") < 0) | (F.col("spoiler_probability") > 1)).count() == 0
    assert auc(scored, "spoiler_probability", "is_spoiler") >= 0.70


def test_review_type_classifier_ranks_held_out_reviews(spark, sf001):
    scored = jobs.review_type_classifier(spark, sf001).withColumn("fresh", F.col("review_type") == "Fresh")
    assert scored.where(F.col("review_date") < "2025-01-01").count() == 0
    assert auc(scored, "fresh_probability", "fresh") >= 0.75


def test_null_profile_counts_empty_text_and_bytes_only(spark):
    schema = T.StructType(
        [T.StructField("s", T.StringType()), T.StructField("b", T.BinaryType()), T.StructField("a", T.ArrayType(T.StringType())),
         T.StructField("n", T.LongType())]
    )
    df = spark.createDataFrame([("", b"", [], None), (" ", None, None, 1), (None, b"x", [""], 2)], schema)
    got = {r.column_name: tuple(r)[2:] for r in quality.null_profile({"t": df}).collect()}
    assert got == {"s": (3, 1, 1), "b": (3, 1, 1), "a": (3, 1, 0), "n": (3, 1, 0)}


def test_saved_spoiler_model_scores_unflagged_reviews(spark, odd):
    scored = jobs.spoiler_scores_for_unflagged_reviews(spark, odd)
    reviews = read_table(spark, odd, "user_reviews")
    unflagged = reviews.where(F.col("is_spoiler").isNull() & (F.length("review_text") > 0))
    assert scored.count() == unflagged.count() > 0
    assert scored.where(F.col("spoiler_probability").between(0, 1)).count() == scored.count()
