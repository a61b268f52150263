"""Named jobs over a folder of lake tables.

Every job takes a session and the folder holding the tables (``<folder>/<table>.parquet``)
and returns a DataFrame. Jobs that write (zones, report tables, stream checkpoints) do so
in a new folder under the cluster's shared checkpoint folder, and return what they wrote,
read back.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinelake.operators import (
    approximate,
    classifiers,
    cleaning,
    critics,
    matching,
    messages,
    predictors,
    quality,
    recommendations,
    review_insights,
    reviewers,
    reviews,
)
from cinelake.plans import zones
from cinelake.session import work_folder
from cinelake.sources.feed import publish_message_files, read_message_table
from cinelake.sources.report_tables import CatalogReportStore
from cinelake.sources.tables import read_table, table_path
from cinelake.streaming import landing
from cinelake.streaming import reports as live
from cinelake.streaming.live import catch_up, live_table_totals, start_live_reports
from cinelake.streaming.sinks import Shape, SnapshotSink, UpsertLog, run_snapshot_report, run_upsert_report


def _clean_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.clean_user_reviews(read_table(spark, data_dir, "user_reviews"))


def _clean_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.clean_movie_details(read_table(spark, data_dir, "movie_details"))


def report_store(spark: SparkSession, folder: str) -> CatalogReportStore:
    """A fresh catalog database for one run's report tables, stored under ``folder``."""
    return CatalogReportStore(spark, f"reports_{uuid.uuid4().hex[:12]}", f"{folder}/reports")


# Cleaning and the transformation zone.


def clean_user_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reviews with at most two null columns, with the spoiler flag as 0/1."""
    return _clean_reviews(spark, data_dir)


def rejected_user_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reviews cleaning drops, written to a quarantine folder beside the clean zone."""
    target = f"{work_folder(spark, 'quarantine')}/reviews"
    rejected = cleaning.rejected_user_reviews(read_table(spark, data_dir, "user_reviews"))
    rejected.write.mode("overwrite").parquet(target)
    return spark.read.parquet(target)


def clean_movie_details(spark: SparkSession, data_dir: str) -> DataFrame:
    """Movie listings with the listed rating as a double."""
    return _clean_movies(spark, data_dir)


def promote_movie_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """The catalog, copied unchanged into the transformation zone and read back."""
    target = f"{work_folder(spark, 'transformation')}/catalog"
    catalog = cleaning.promote_movie_catalog(read_table(spark, data_dir, "movie_catalog"))
    catalog.write.mode("overwrite").parquet(target)
    return spark.read.parquet(target)


def build_transformation_zone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the raw reviews, movies and catalog into a transformation zone; rows per dataset."""
    folder = work_folder(spark, "lake")
    raw = {name: read_table(spark, data_dir, name) for name in ("user_reviews", "movie_details", "movie_catalog")}
    written = zones.build_transformation_zone(spark, raw, f"{folder}/transformation", f"{folder}/quarantine")
    return zones.row_counts(spark, written)


def curated_batch_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the clean zone, then replace the nine report tables from it; rows per table."""
    folder = work_folder(spark, "lake")
    raw = {name: read_table(spark, data_dir, name) for name in ("user_reviews", "movie_details", "movie_catalog")}
    zones.build_transformation_zone(spark, raw, f"{folder}/transformation", f"{folder}/quarantine")
    stored = zones.curated_batch_reports(spark, f"{folder}/transformation", report_store(spark, folder))
    return zones.row_counts(spark, stored, "report_table")


def replace_report_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the genre report to its SQL table twice, replacing it; read the table back."""
    store = report_store(spark, work_folder(spark, "reports"))
    report = reviews.rating_by_genre(_clean_movies(spark, data_dir))
    store.replace("average_ratings", report)
    store.replace("average_ratings", report)
    return store.read("average_ratings")


# The nine dashboard reports and their variants.


def spoiler_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of clean reviews flagged as spoilers, as one fraction."""
    return reviews.spoiler_share(_clean_reviews(spark, data_dir))


def rating_by_spoiler(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean numeric review rating of spoiler and of non-spoiler reviews."""
    return reviews.rating_by_spoiler(_clean_reviews(spark, data_dir))


def user_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each clean review's user with that user's review count, most active first."""
    return reviews.user_activity(_clean_reviews(spark, data_dir))


def user_review_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean reviews per user, one row per user."""
    return reviews.user_review_counts(_clean_reviews(spark, data_dir))


def running_rating_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per clean review, the movie's lowest rating text and the review's own."""
    return reviews.running_rating_bounds(_clean_reviews(spark, data_dir))


def rating_extremes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lowest and highest numeric review rating per movie."""
    return reviews.rating_extremes(_clean_reviews(spark, data_dir))


def rating_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean listed rating per release year, ascending."""
    return reviews.rating_by_year(_clean_movies(spark, data_dir))


def movie_review_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Review count and mean review rating per movie, most reviewed first."""
    return reviews.movie_review_stats(_clean_reviews(spark, data_dir))


def rating_by_runtime(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean listed rating per 15-minute runtime bucket, runtimes written '<H>h <M>min'."""
    return reviews.rating_by_runtime(_clean_movies(spark, data_dir))


def rating_by_runtime_all_forms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean listed rating per 15-minute runtime bucket, any runtime form."""
    return reviews.rating_by_runtime_all_forms(_clean_movies(spark, data_dir))


def rating_by_genre(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean listed rating per genre."""
    return reviews.rating_by_genre(_clean_movies(spark, data_dir))


def review_vs_listed_rating(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean user-review rating beside each listing's rating."""
    return reviews.review_vs_listed_rating(_clean_reviews(spark, data_dir), _clean_movies(spark, data_dir))


# Further review reports.


def spoiler_share_by_movie(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean reviews and spoiler share per movie."""
    return review_insights.spoiler_share_by_movie(_clean_reviews(spark, data_dir))


def spoiler_share_by_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean reviews and spoiler share per reviewer."""
    return review_insights.spoiler_share_by_user(_clean_reviews(spark, data_dir))


def spoiler_share_by_genre(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean reviews of a genre's movies and their spoiler share."""
    return review_insights.spoiler_share_by_genre(_clean_reviews(spark, data_dir), _clean_movies(spark, data_dir))


def genre_popularity_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per year of review, each genre's reviews, their share of the year and the genre's rank."""
    return review_insights.genre_popularity_by_year(_clean_reviews(spark, data_dir), _clean_movies(spark, data_dir))


def review_length_by_spoiler(spark: SparkSession, data_dir: str) -> DataFrame:
    """Length percentiles of the texts of spoiler and of non-spoiler reviews."""
    return review_insights.review_length_by_spoiler(read_table(spark, data_dir, "user_reviews"))


def rating_by_genre_and_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Listing pairs and mean listed rating per genre and release year."""
    return review_insights.rating_by_genre_and_year(_clean_movies(spark, data_dir))


def top_reviewed_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten most reviewed movies, ranked, ties broken by movie id."""
    return review_insights.top_reviewed_movies(_clean_reviews(spark, data_dir))


def rating_histogram_by_movie(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per movie, clean reviews giving each whole star value 1 to 10."""
    return review_insights.rating_histogram_by_movie(_clean_reviews(spark, data_dir))


def review_count_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean reviews and mean rating per month of the review date."""
    return review_insights.review_count_by_month(_clean_reviews(spark, data_dir))


def reviews_of_unknown_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Movie ids reviews name but the listings lack, with review counts."""
    return review_insights.reviews_of_unknown_movies(
        _clean_reviews(spark, data_dir), read_table(spark, data_dir, "movie_details")
    )


def movies_without_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Listed movies no clean review names."""
    return review_insights.movies_without_reviews(
        _clean_reviews(spark, data_dir), read_table(spark, data_dir, "movie_details")
    )


def dedupe_user_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct raw reviews with how many copies each had."""
    return review_insights.dedupe_user_reviews(read_table(spark, data_dir, "user_reviews"))


def review_vs_listed_gap_by_genre(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per genre, the mean gap between users' and the listed rating."""
    return review_insights.review_vs_listed_gap_by_genre(
        _clean_reviews(spark, data_dir), _clean_movies(spark, data_dir)
    )


def co_reviewed_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each movie the ten others that most of its reviewers also reviewed."""
    return recommendations.co_reviewed_movies(_clean_reviews(spark, data_dir))


def reviewer_leniency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per reviewer, the stars they give above or below the others who rated the same movies."""
    return reviewers.reviewer_leniency(_clean_reviews(spark, data_dir))


def reviewer_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per year of reviewers' first review, how many write again in later years."""
    return reviewers.reviewer_retention(_clean_reviews(spark, data_dir))


# Films that both the listings and the critic catalog hold.


def match_movie_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Listings and catalog links that are the same film, in table movie_matches for other jobs to join through."""
    store = report_store(spark, work_folder(spark, "matches"))
    store.replace("movie_matches", matching.match_movie_sources(
        read_table(spark, data_dir, "movie_details"), read_table(spark, data_dir, "movie_catalog")))
    return store.read("movie_matches")


def critics_versus_audience(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per film in both sources, the share of viewers who liked it beside the critics' Fresh share."""
    return matching.critics_versus_audience(match_movie_sources(spark, data_dir), _clean_reviews(spark, data_dir),
                                            read_table(spark, data_dir, "critic_reviews"))


# Approximate aggregates and classifiers.


def approx_distinct_reviewers_by_movie(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct reviewers per movie (HyperLogLog++)."""
    return approximate.approx_distinct_reviewers_by_movie(_clean_reviews(spark, data_dir))


def approx_distinct_critics_by_publisher(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct critics per publisher (HyperLogLog++)."""
    return approximate.approx_distinct_critics_by_publisher(read_table(spark, data_dir, "critic_reviews"))


def approx_rating_quantiles_by_genre(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rated listings and approximate median and 90th percentile rating per genre."""
    return approximate.approx_rating_quantiles_by_genre(_clean_movies(spark, data_dir))


def spoiler_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the spoiler model on reviews not held out, save it, and score the held-out ones."""
    model_path = f"{work_folder(spark, 'models')}/spoiler"
    return classifiers.spoiler_classifier(read_table(spark, data_dir, "user_reviews"), model_path)


def spoiler_scores_for_unflagged_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save the spoiler model, load it back, and score the reviews left unflagged."""
    model_path = f"{work_folder(spark, 'models')}/spoiler"
    reviews_table = read_table(spark, data_dir, "user_reviews")
    classifiers.spoiler_classifier(reviews_table, model_path)
    return classifiers.score_unflagged_reviews(classifiers.load_classifier(model_path), reviews_table)


def review_type_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the Fresh/Rotten model on older critic reviews, save it, and score newer ones."""
    model_path = f"{work_folder(spark, 'models')}/review_type"
    return classifiers.review_type_classifier(read_table(spark, data_dir, "critic_reviews"), model_path)


def rating_predictor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Learn how movies and reviewers are rated and rate, save that, and predict later reviews' stars."""
    return predictors.rating_predictor(_clean_reviews(spark, data_dir), _clean_movies(spark, data_dir),
                                       f"{work_folder(spark, 'models')}/ratings")


def reception_predictor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Learn how critics received earlier movies, save the model, and predict new movies' Fresh shares."""
    return predictors.reception_predictor(read_table(spark, data_dir, "movie_catalog"), read_table(spark, data_dir, "critic_reviews"),
                                          f"{work_folder(spark, 'models')}/reception")


# Critic-review history.


def top_critic_reviews_by_publisher(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top-critic reviews per publisher over the critic-review history."""
    return critics.top_critic_reviews_by_publisher(read_table(spark, data_dir, "critic_reviews"))


def top_critic_reviews_by_critic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scored top-critic reviews per critic over the critic-review history."""
    return critics.top_critic_reviews_by_critic(read_table(spark, data_dir, "critic_reviews"))


def critic_review_count_by_title(spark: SparkSession, data_dir: str) -> DataFrame:
    """Critic reviews per catalogued movie, with its title."""
    return critics.critic_review_count_by_title(
        read_table(spark, data_dir, "critic_reviews"), read_table(spark, data_dir, "movie_catalog")
    )


def fresh_share_by_title(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fresh and Rotten reviews and the Fresh share per movie link."""
    return critics.fresh_share_by_title(read_table(spark, data_dir, "critic_reviews"))


def fresh_share_by_publisher(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fresh and Rotten reviews and the Fresh share per publisher."""
    return critics.fresh_share_by_publisher(read_table(spark, data_dir, "critic_reviews"))


def uncatalogued_critic_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Movie links critic reviews name but the catalog lacks, with review counts."""
    return critics.uncatalogued_critic_reviews(
        read_table(spark, data_dir, "critic_reviews"), read_table(spark, data_dir, "movie_catalog")
    )


def duplicate_catalog_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Catalog links listed more than once."""
    return quality.duplicate_catalog_links(read_table(spark, data_dir, "movie_catalog"))


def critic_score_by_publisher(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per publisher, critic scores read as fractions or letter grades, averaged on a 0..1 scale."""
    return critics.critic_score_by_publisher(read_table(spark, data_dir, "critic_reviews"))


def critic_reviews_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Critic reviews per month of the review date and review type."""
    return critics.critic_reviews_by_month(read_table(spark, data_dir, "critic_reviews"))


def review_timing_by_publisher(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per publisher, how long after a movie's release its reviews appear."""
    return critics.review_timing_by_publisher(read_table(spark, data_dir, "critic_reviews"), read_table(spark, data_dir, "movie_catalog"))


def critic_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per critic, how often the verdict on a movie matches the other critics' majority."""
    return critics.critic_agreement(read_table(spark, data_dir, "critic_reviews"))


def critic_scores_by_critic_scale(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per critic and publisher the forms of their scores and the likely scale of bare numbers."""
    return critics.critic_scores_by_critic_scale(read_table(spark, data_dir, "critic_reviews"))


def spoiler_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per word, how many spoiler and other reviews use it, and its lift in spoilers."""
    return review_insights.spoiler_words(read_table(spark, data_dir, "user_reviews"))


def null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per table and column of the five source tables: rows, nulls and empty values."""
    names = ["user_reviews", "movie_details", "movie_catalog", "critic_reviews", "critic_messages"]
    return quality.null_profile({name: read_table(spark, data_dir, name) for name in names})


# The message feed.


def publish_critic_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish critic reviews as message files, one per row; return the published values."""
    folder = f"{work_folder(spark, 'feed')}/messages"
    publish_message_files(read_table(spark, data_dir, "critic_reviews"), folder)
    return spark.read.parquet(folder).select(F.col("value").cast("string").alias("value"))


def decode_critic_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every feed message decoded into the eight critic-review fields and its time."""
    return messages.decode_messages(read_table(spark, data_dir, "critic_messages"))


def undecodable_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Undecodable messages, written to a rejects folder beside the stream outputs."""
    target = f"{work_folder(spark, 'feed')}/undecodable"
    rejected = messages.undecodable_messages(read_table(spark, data_dir, "critic_messages"))
    rejected.write.mode("overwrite").parquet(target)
    return spark.read.parquet(target)


def recover_rejected_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reviews recovered from undecodable messages, written beside the ones that stay in quarantine."""
    folder = work_folder(spark, "feed")
    feed = read_table(spark, data_dir, "critic_messages")
    messages.recover_rejected_messages(feed).write.parquet(f"{folder}/recovered")
    messages.unusable_messages(feed).write.parquet(f"{folder}/quarantine")
    return spark.read.parquet(f"{folder}/recovered")


def merge_feed_into_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """The critic-review history merged with the feed in table critic_review_history, each review once;
    messages that can't be used go to a quarantine folder."""
    folder = work_folder(spark, "history")
    store = report_store(spark, folder)
    feed = read_table(spark, data_dir, "critic_messages")
    messages.unusable_messages(feed).write.parquet(f"{folder}/quarantine")
    store.replace("critic_review_history",
                  messages.merge_feed_into_history(read_table(spark, data_dir, "critic_reviews"), feed))
    return store.read("critic_review_history")


def late_message_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per topic partition, late messages and the largest lateness, to size a watermark."""
    return messages.late_message_report(read_table(spark, data_dir, "critic_messages"))


# Live reports over the feed, read as a stream of message files.


def _feed(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_message_table(spark, table_path(data_dir, "critic_messages"))


def _decoded_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    return messages.decode_messages(_feed(spark, data_dir))


def _snapshot(spark: SparkSession, aggregated: DataFrame, table: str, mode: str = "latest",
              shape: Shape | None = None) -> DataFrame:
    folder = work_folder(spark, "stream")
    store = report_store(spark, folder)
    run_snapshot_report(aggregated, SnapshotSink(store, table, mode, shape), f"{folder}/checkpoint")
    return store.read(table)


def stream_top_reviews_by_publisher(spark: SparkSession, data_dir: str) -> DataFrame:
    """Live top-critic reviews per publisher, snapshot in table top_critic_by_publisher."""
    counts = live.publisher_counts(_decoded_feed(spark, data_dir))
    return _snapshot(spark, counts, "top_critic_by_publisher").orderBy(F.desc("top_critic_reviews"))


def stream_top_reviews_by_critic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Live scored top-critic reviews per critic, snapshot in table top_critic_by_critics."""
    counts = live.critic_counts(_decoded_feed(spark, data_dir))
    return _snapshot(spark, counts, "top_critic_by_critics").orderBy(F.desc("top_critic_reviews"))


def stream_reviews_by_title(spark: SparkSession, data_dir: str) -> DataFrame:
    """Live critic reviews per catalogued movie with its title, snapshot in table critic_count."""
    counts = live.link_counts(_decoded_feed(spark, data_dir))
    catalog = read_table(spark, data_dir, "movie_catalog")
    return _snapshot(spark, counts, "critic_count", shape=live.titled(catalog))


def stream_fresh_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """The dashboard's live window table ratng_avg_rt: ten groups by type, then Fresh only."""
    counts = live.window_type_counts(_decoded_feed(spark, data_dir), name="count")
    return _snapshot(spark, counts, "ratng_avg_rt", shape=live.dashboard_fresh_windows)


def stream_latest_fresh_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Live Fresh counts of the ten newest one-minute sliding windows."""
    counts = live.fresh_window_counts(_decoded_feed(spark, data_dir))
    return _snapshot(spark, counts, "latest_fresh_windows", shape=live.latest_windows)


def stream_top_reviews_by_publisher_upserted(spark: SparkSession, data_dir: str) -> DataFrame:
    """The publisher running counts in update mode: each micro-batch stores only the
    publishers whose count changed, and reading merges them to the newest count."""
    counts = live.publisher_counts(_decoded_feed(spark, data_dir))
    return _upserted(spark, counts, "top_critic_by_publisher_updates", ["publisher_name"]).orderBy(
        F.desc("top_critic_reviews")
    )


def stream_snapshot_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every micro-batch snapshot of the live publisher counts, labelled by batch id."""
    counts = live.publisher_counts(_decoded_feed(spark, data_dir))
    history = _snapshot(spark, counts, "top_critic_by_publisher_history", mode="history")
    return history.select("batch_id", "publisher_name", "top_critic_reviews")


def stream_snapshot_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """The newest snapshot of the live publisher counts, replaced each micro-batch."""
    counts = live.publisher_counts(_decoded_feed(spark, data_dir))
    return _snapshot(spark, counts, "top_critic_by_publisher")


def _upserted(spark: SparkSession, aggregated: DataFrame, table: str, keys: list[str]) -> DataFrame:
    folder = work_folder(spark, "stream")
    log = UpsertLog(report_store(spark, folder), table, keys)
    run_upsert_report(aggregated, log, f"{folder}/checkpoint")
    return log.read()


def stream_review_type_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Live counts per sliding window and review type, upserted per micro-batch."""
    counts = live.window_type_counts(_decoded_feed(spark, data_dir))
    upserted = _upserted(spark, counts, "review_type_windows", ["window", "review_type"])
    return live.window_bounds(upserted).select("window_start", "window_end", "review_type", "review_count")


def stream_fresh_windows_watermarked(spark: SparkSession, data_dir: str) -> DataFrame:
    """Live Fresh counts per sliding window with a watermark, so old windows close.

    The watermark waits as long as the feed's history shows messages arriving late.
    """
    history = read_table(spark, data_dir, "critic_messages")
    lateness = messages.watermark_delay(history, live.DEFAULT_LATENESS_SECONDS)
    counts = live.fresh_window_counts_watermarked(_decoded_feed(spark, data_dir), lateness)
    upserted = _upserted(spark, counts, "fresh_windows", ["window"])
    return live.window_bounds(upserted).select("window_start", "window_end", "review_count")


def stream_land_critic_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw feed landed in the lake, each message exactly once."""
    folder = work_folder(spark, "stream")
    landing.land_feed(_feed(spark, data_dir), f"{folder}/raw_feed", f"{folder}/checkpoint")
    return landing.read_landed_feed(spark, f"{folder}/raw_feed")


def stream_distinct_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The live feed decoded with re-sent copies dropped."""
    folder = work_folder(spark, "stream")
    landing.land_distinct_messages(_feed(spark, data_dir), f"{folder}/distinct", f"{folder}/checkpoint")
    return landing.read_distinct_messages(spark, f"{folder}/distinct")


def stream_trending_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten most reviewed movies of each hour of the live feed, re-sent copies counted once."""
    return messages.trending_titles(stream_distinct_messages(spark, data_dir), read_table(spark, data_dir, "movie_catalog"))


def stream_verdict_shift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per movie in the live feed, its Fresh share beside the history's, and how far beyond chance they differ."""
    return critics.verdict_shift(stream_distinct_messages(spark, data_dir), read_table(spark, data_dir, "critic_reviews"))


def run_live_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """All four live report tables brought up to date in one run; rows and counted reviews per table."""
    folder = work_folder(spark, "live")
    store = report_store(spark, folder)
    catalog = read_table(spark, data_dir, "movie_catalog")
    catch_up(start_live_reports(_feed(spark, data_dir), catalog, store, f"{folder}/checkpoints", interval=None))
    return live_table_totals(spark, store)
