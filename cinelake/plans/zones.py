"""The lake's zones and the jobs that fill them, in order: raw, transformation, report tables.

Every step overwrites its outputs, so rerunning a step, or the whole refresh, leaves one
copy of each dataset. Each step finishes its writes before it returns, and the next step
reads what the previous one wrote. Within a step the datasets are independent, so their
Spark jobs are submitted together from a few threads and share the cluster.
"""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from typing import NamedTuple, TypeVar

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession

from cinelake.operators import cleaning, reviews
from cinelake.schemas import CRITIC_REVIEWS, MOVIE_CATALOG, MOVIE_DETAILS, USER_REVIEWS
from cinelake.sources.files import land_csv_counted, land_json_counted, write_counting
from cinelake.sources.report_tables import CatalogReportStore

# Source datasets: how each arrives and the schema it is read under.
SOURCE_FORMATS = {
    "user_reviews": ("json", USER_REVIEWS),
    "movie_details": ("json", MOVIE_DETAILS),
    "movie_catalog": ("csv", MOVIE_CATALOG),
    "critic_reviews": ("csv", CRITIC_REVIEWS),
}

# Report tables the dashboard reads, in the order the refresh writes them.
REPORT_TABLES = [
    "spoiler_percentage",
    "average_rating_spoilers",
    "user_activity",
    "best_and_worst",
    "ratings_by_year",
    "comments_by_movie",
    "duration_ratings",
    "average_ratings",
    "client_profesional_ratings",
]


# Spark jobs a step submits at once.
PARALLEL_JOBS = 4

T = TypeVar("T")


def run_together(tasks: dict[str, Callable[[], T]], parallel: int = PARALLEL_JOBS) -> dict[str, T]:
    """Run independent job-submitting callables on ``parallel`` threads; results by name.

    The first failure is raised once every submitted task has finished.
    """
    with ThreadPoolExecutor(max_workers=max(1, parallel)) as pool:
        futures = {name: pool.submit(task) for name, task in tasks.items()}
    return {name: future.result() for name, future in futures.items()}


class Written(NamedTuple):
    """A dataset a step wrote: the data read back, and how many rows the write stored."""

    data: DataFrame
    rows: int


def row_counts(spark: SparkSession, written: dict[str, Written], name_col: str = "dataset") -> DataFrame:
    """One row per written dataset with the row count its write observed."""
    rows = [(name, dataset.rows) for name, dataset in written.items()]
    return spark.createDataFrame(rows, f"{name_col} string, row_count bigint")


def land_raw_zone(spark: SparkSession, sources: dict[str, str], raw_root: str) -> dict[str, Written]:
    """Land each source file set (name -> path) under ``raw_root``; return the landed tables."""
    def landing(name: str, path: str) -> Callable[[], Written]:
        kind, schema = SOURCE_FORMATS[name]
        land = land_json_counted if kind == "json" else land_csv_counted
        return lambda: Written(*land(spark, path, f"{raw_root}/{name}", schema))

    return run_together({name: landing(name, path) for name, path in sources.items()})


def _parquet_write(path: str) -> Callable[[DataFrame], None]:
    return lambda df: df.write.mode("overwrite").parquet(path)


def build_transformation_zone(spark: SparkSession, raw: dict[str, DataFrame], clean_root: str,
                              quarantine_root: str) -> dict[str, Written]:
    """Clean raw reviews, movies and catalog into ``clean_root`` as Parquet.

    Reviews that cleaning drops are written to ``quarantine_root`` beside the zone. A lake without critics
    has no catalog. Returns the written datasets read back, with the rows each write stored.
    """
    outputs = {
        "reviews": cleaning.clean_user_reviews(raw["user_reviews"]),
        "movies": cleaning.clean_movie_details(raw["movie_details"]),
    }
    if "movie_catalog" in raw:
        outputs["catalog"] = cleaning.promote_movie_catalog(raw["movie_catalog"])
    targets = {name: f"{clean_root}/{name}" for name in outputs}
    writes = {name: (lambda df=df, path=targets[name]: write_counting(df, _parquet_write(path)))
              for name, df in outputs.items()}
    rejected = cleaning.rejected_user_reviews(raw["user_reviews"])
    writes["rejected"] = lambda: write_counting(rejected, _parquet_write(f"{quarantine_root}/reviews"))
    counts = run_together(writes)
    return {name: Written(spark.read.parquet(path), counts[name]) for name, path in targets.items()}


def batch_reports(clean_reviews: DataFrame, clean_movies: DataFrame,
                  ratings: DataFrame | None = None) -> dict[str, DataFrame]:
    """The nine dashboard reports, keyed by their report table.

    ``ratings`` are the counted ratings of the reviews, if they are at hand. SQL tables keep no row order,
    so the reports are not sorted before they are stored.
    """
    ratings = clean_reviews if ratings is None else ratings
    return {
        "spoiler_percentage": reviews.spoiler_share(ratings),
        "average_rating_spoilers": reviews.rating_by_spoiler(ratings),
        "user_activity": reviews.user_activity(clean_reviews, ordered=False),
        "best_and_worst": reviews.running_rating_bounds(ratings, ordered=False),
        "ratings_by_year": reviews.rating_by_year(clean_movies, ordered=False),
        "comments_by_movie": reviews.movie_review_stats(ratings, ordered=False),
        "duration_ratings": reviews.rating_by_runtime(clean_movies, ordered=False),
        "average_ratings": reviews.rating_by_genre(clean_movies),
        "client_profesional_ratings": reviews.review_vs_listed_rating(ratings, clean_movies),
    }


def curated_batch_reports(spark: SparkSession, clean_root: str, store: CatalogReportStore) -> dict[str, Written]:
    """Read the clean zone, replace the nine report tables, and return them as stored.

    Five reports need only how often each movie got each rating. That is counted once and kept on disk
    while they are written, dealt by movie so that reports per movie don't shuffle it again.
    """
    clean_reviews = spark.read.parquet(f"{clean_root}/reviews")
    clean_movies = spark.read.parquet(f"{clean_root}/movies")
    ratings = reviews.count_ratings(clean_reviews).repartition("movie_id").persist(StorageLevel.DISK_ONLY)
    try:
        ratings.count()
        reports = batch_reports(clean_reviews, clean_movies, ratings)
        counts = run_together(
            {table: (lambda t=table, r=report: write_counting(r, lambda df: store.replace(t, df)))
             for table, report in reports.items()}
        )
    finally:
        ratings.unpersist()
    return {table: Written(store.read(table), counts[table]) for table in REPORT_TABLES}


def refresh_all_reports(spark: SparkSession, sources: dict[str, str], lake_root: str,
                        store: CatalogReportStore) -> DataFrame:
    """Land the sources, build the clean zone, then replace the report tables, in that order.

    Returns one row per dataset written: its zone, name and row count.
    """
    landed = land_raw_zone(spark, sources, f"{lake_root}/raw")
    raw = {name: dataset.data for name, dataset in landed.items()}
    clean = build_transformation_zone(spark, raw, f"{lake_root}/transformation", f"{lake_root}/quarantine")
    stored = curated_batch_reports(spark, f"{lake_root}/transformation", store)
    zones = {"raw": landed, "transformation": clean, "report": stored}
    rows = [(zone, name, dataset.rows) for zone, written in zones.items() for name, dataset in written.items()]
    return spark.createDataFrame(rows, "zone string, dataset string, row_count bigint")
