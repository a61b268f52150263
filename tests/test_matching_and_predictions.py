"""Films matched between sources, shared audiences, shifting verdicts and predictions.

All films, reviews and people are made up for the tests."""

from __future__ import annotations

import math
import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from cinelake import jobs
from cinelake.operators import critics, matching, predictors, recommendations
from cinelake.schemas import CRITIC_REVIEWS, MOVIE_CATALOG, MOVIE_DETAILS
from cinelake.sources.tables import read_table
from tests.conftest import data_root


def table(spark, schema, rows):
    return spark.createDataFrame([tuple(row.get(field.name) for field in schema) for row in rows], schema)


def listing(movie, plot, duration="1h 40min", year="1999-01-02"):
    return {"movie_id": movie, "plot_summary": plot, "duration": duration, "release_date": year}


def entry(link, info, runtime="100", year="1999-12-31"):
    return {"rotten_tomatoes_link": link, "movie_title": link, "movie_info": info, "runtime": runtime,
            "original_release_date": year, "content_rating": "PG"}


def test_films_match_within_year_and_runtime(spark):
    listings = [listing("t1", "A heist in Rome"), listing("t1", "A heist in Rome"), listing("t2", "Two sisters at sea", "95min"),
                listing("t3", "Robots, alone", "2h"), listing("t4", "Only here"), listing("t5", None), listing("t6", "Same words"),
                listing("t7", "Same words"), listing("t8", "Snow and wolves", year="May 1999")]
    catalog = [entry("m/heist", "Rome: A HEIST!"), entry("m/heist", "nothing alike"), entry("m/sea", "sisters at sea"),
               entry("m/robots", "Robots alone", "114"), entry("m/old", "Robots alone", "120", "1998"), entry("m/b", "same words"),
               entry("m/a", "same words"), entry("m/empty", ""), entry("m/snow", "Snow and wolves"), entry("m/odd", "Only here", "100 min")]
    got = matching.match_movie_sources(table(spark, MOVIE_DETAILS, listings), table(spark, MOVIE_CATALOG, catalog))
    pairs = {row.movie_id: (row.rotten_tomatoes_link, row.similarity) for row in got.collect()}
    assert {movie: link for movie, (link, _) in pairs.items()} == {"t1": "m/heist", "t2": "m/sea", "t6": "m/a"}
    assert pairs["t6"][1] == 1.0 and 0.5 < pairs["t1"][1] < 1


def test_audience_gap_counts_only_matched_films(spark):
    matches = spark.createDataFrame([("t1", "m/1", 0.5), ("t2", "m/2", 0.5), ("t3", "m/3", 0.5)],
                                    "movie_id string, rotten_tomatoes_link string, similarity double")
    reviews = spark.createDataFrame([("t1", "8"), ("t1", " 7 "), ("t1", "6.9"), ("t1", "9/10"), ("t2", None), ("t3", "1"), ("t4", "1")],
                                    "movie_id string, rating string")
    verdicts = spark.createDataFrame([("m/1", "Fresh"), ("m/1", "Fresh"), ("m/1", "Rotten"), ("m/1", "fresh"), ("m/2", "Fresh"), ("m/3", None)],
                                     "rotten_tomatoes_link string, review_type string")
    [row] = matching.critics_versus_audience(matches, reviews, verdicts).collect()
    assert tuple(row)[:3] == ("t1", "m/1", 3) and row.critic_verdicts == 3
    assert row.liked_share == row.fresh_share == pytest.approx(2 / 3) and row.gap == pytest.approx(0)


def test_reviewers_of_many_movies_count_in_full(spark, monkeypatch):
    monkeypatch.setattr(recommendations, "MOVIES_PER_BLOCK", 7)
    pick = random.Random(3)
    rows = [("everyone", f"m{i:02}") for i in range(40)] + [(f"u{i % 30}", f"m{pick.randrange(40):02}") for i in range(300)]
    rows += [rows[0], (None, "m01"), ("u1", None)]
    audience = defaultdict(set)
    for user, movie in rows:
        if user and movie:
            audience[movie].add(user)
    shared = {(a, b): len(audience[a] & audience[b]) for a in audience for b in audience if a != b}
    got = recommendations.co_reviewed_movies(spark.createDataFrame(rows, "user_id string, movie_id string"), k=5).collect()
    for movie in audience:
        best = sorted((-shared[movie, other], len(audience[other]), other) for other in audience if other != movie)[:5]
        own = sorted((row.rank, row.other_movie_id, row.shared_reviewers, row.other_reviewers) for row in got if row.movie_id == movie)
        assert own == [(rank, other, -count, size) for rank, (count, size, other) in enumerate(best, 1)]


def reviewed(spark, rows):
    return table(spark, CRITIC_REVIEWS, [{"rotten_tomatoes_link": link, "review_type": kind, "top_critic": "True"} for link, kind in rows])


def test_verdict_shift(spark):
    live = reviewed(spark, [("m/1", "Fresh")] * 9 + [("m/1", "Rotten"), ("m/1", "?"), ("m/2", "Fresh"), ("m/3", "Fresh"), ("", "Fresh"), (None, "Fresh"), ("m/5", None)])
    history = reviewed(spark, [("m/1", "Rotten")] * 6 + [("m/1", "Fresh")] * 4 + [("m/3", "Fresh"), ("m/4", "Rotten"), ("m/2", "rotten")])
    got = {row[0]: tuple(row)[1:] for row in critics.verdict_shift(live, history).collect()}
    z = 0.5 / math.sqrt(0.65 * 0.35 * 0.2)
    assert got == {"m/1": (10, 0.9, 10, 0.4, pytest.approx(z)), "m/2": (1, 1.0, 0, None, None), "m/3": (1, 1.0, 1, 1.0, None)}


@pytest.mark.parametrize("tables", ["sf001", "odd"])
def test_live_verdicts_count_each_message_once(spark, request, tables):
    folder = request.getfixturevalue(tables)
    seen = Counter(row[0] for row in jobs.stream_distinct_messages(spark, folder).where(
        "review_type in ('Fresh', 'Rotten') and rotten_tomatoes_link != ''").select("rotten_tomatoes_link").collect())
    got = {row.rotten_tomatoes_link: row.live_verdicts for row in jobs.stream_verdict_shift(spark, folder).collect()}
    assert got == seen


def test_ratings_are_predicted_from_movie_and_reviewer(spark, scratch):
    rows = [("good", f"u{i}", "1 May 2001", "9") for i in range(60)] + [("bad", f"u{i}", None, "3") for i in range(60)]
    rows += [(f"x{i}", "fan", "1 May 2024", "10") for i in range(60)]
    later = [("good", "u1", "2 May 2025", "1"), ("bad", "new", "3 May 2026", "1"), ("listed", "new", "4 May 2025", "1"),
             ("unknown", "fan", "5 May 2025", "1"), ("unknown", "new", "6 May 2025", "1"), ("unknown", "new", "6 May 2025", "1"), ("good", "u1", "7 May 2025", "?")]
    reviews = spark.createDataFrame(rows + later, "movie_id string, user_id string, review_date string, rating string")
    movies = spark.createDataFrame([("good", 9.0), ("bad", 3.0), ("listed", 8.9), ("none", None)], "movie_id string, rating double")
    got = {(row.movie_id, row.user_id): row.predicted_rating for row in predictors.rating_predictor(reviews, movies, scratch).collect()}
    assert len(got) == 5 and got["good", "u1"] > got["unknown", "new"] > got["bad", "new"] and got["listed", "new"] > 8
    assert got["unknown", "fan"] > got["unknown", "new"] == pytest.approx(22 / 3)
    again = predictors.predict_ratings(reviews.select("movie_id", "user_id"), scratch)
    assert again.where("predicted_rating between 1 and 10").count() == reviews.count()


def test_later_reviews_are_predicted_better_than_by_the_mean(spark):
    folder = f"{data_root()}/sf0.1"
    rated = predictors.rated_reviews(jobs.clean_user_reviews(spark, folder))
    mean = rated.where(~predictors.written_from(F.col("review_date"), "2025")).agg(F.avg("rating")).first()[0]
    predicted = jobs.rating_predictor(spark, folder)
    error, plain = predicted.agg(F.avg((F.col("rating") - F.col("predicted_rating")) ** 2), F.avg((F.col("rating") - mean) ** 2)).first()
    assert math.sqrt(error / plain) < 0.95


def test_reception_follows_traits(spark, sf001, scratch):
    catalog = read_table(spark, sf001, "movie_catalog")
    drama = F.coalesce(F.col("genres").contains("Drama"), F.lit(False))
    kinds = catalog.groupBy("rotten_tomatoes_link").agg(F.max(drama).alias("drama"))
    verdict = F.when(F.col("drama"), "Rotten").otherwise("Fresh")
    verdicts = read_table(spark, sf001, "critic_reviews").join(kinds, "rotten_tomatoes_link").withColumn("review_type", verdict)
    predicted = predictors.reception_predictor(catalog, verdicts, scratch)
    new = catalog.groupBy("rotten_tomatoes_link").agg(F.min("original_release_date").alias("first")).where("first >= '2015-01-01'")
    assert predicted.count() == new.count()
    shares = dict(predicted.join(kinds, "rotten_tomatoes_link").groupBy("drama").agg(F.avg("predicted_fresh_share")).collect())
    assert 0 <= shares[True] < 0.5 < shares[False] <= 1
    unseen = predictors.reception_predictor(catalog, verdicts.limit(0), scratch)
    assert unseen.count() == new.count() and unseen.where("predicted_fresh_share between 0.49 and 0.51").count() == new.count()
