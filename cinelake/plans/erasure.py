"""Erase reviewers from the lake: their reviews leave every zone and no report counts them any more."""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinelake.plans.deliveries import ReviewDeliveries
from cinelake.plans.zones import curated_batch_reports
from cinelake.schemas import USER_REVIEWS
from cinelake.session import work_folder
from cinelake.sources.files import read_json_lines, write_json_lines
from cinelake.sources.report_tables import CatalogReportStore

# Folders of the lake that hold reviews, and the column that reports what each lost.
REVIEW_FOLDERS = {
    "raw/user_reviews": "raw_reviews",
    "transformation/reviews": "clean_reviews",
    "quarantine/reviews": "rejected_reviews",
}


def _files(spark: SparkSession, folder: str) -> tuple[Callable[[str], DataFrame], Callable[[DataFrame, str], None]]:
    """How to read and write a folder's files: raw reviews are JSON lines, all others Parquet."""
    if folder.startswith("raw/"):
        return lambda path: read_json_lines(spark, path, USER_REVIEWS), write_json_lines
    return spark.read.parquet, lambda rows, path: rows.write.mode("overwrite").parquet(path)


def _is_complete(spark: SparkSession, path: str) -> bool:
    done = spark._jvm.org.apache.hadoop.fs.Path(f"{path}/_SUCCESS")
    return done.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()).exists(done)


def _replace(spark: SparkSession, lake_root: str, folder: str, renew: Callable[[], None] = lambda: None) -> None:
    """Put the rows waiting under ``erasing`` in the place of the folder's, and ``renew`` what follows from them."""
    read, write = _files(spark, folder)
    waiting = read(f"{lake_root}/erasing/{folder}")
    write(waiting, f"{lake_root}/{folder}")
    renew()
    write(spark.createDataFrame([], waiting.schema), f"{lake_root}/erasing/{folder}")


def _finish_earlier_run(spark: SparkSession, lake_root: str, folder: str, renew: Callable[[], None] = lambda: None) -> None:
    """Rows still waiting are a folder's whole content, of which an earlier run may have replaced only a part."""
    waiting = f"{lake_root}/erasing/{folder}"
    if _is_complete(spark, waiting) and not _files(spark, folder)[0](waiting).isEmpty():
        _replace(spark, lake_root, folder, renew)


def _erase(spark: SparkSession, lake_root: str, folder: str, gone: DataFrame, renew: Callable[[], None] = lambda: None) -> None:
    """Leave only rows of the folder whose user isn't in ``gone``."""
    read, write = _files(spark, folder)
    write(read(f"{lake_root}/{folder}").join(gone, F.col("user_id") == F.col("gone"), "left_anti"), f"{lake_root}/erasing/{folder}")
    _replace(spark, lake_root, folder, renew)


def erase_reviewers(spark: SparkSession, reviewers: DataFrame, lake_root: str, store: CatalogReportStore) -> DataFrame:
    """Erase the reviews of all ``reviewers`` (``user_id``) from the lake, then renew its report tables.

    Ids are compared exactly; reviews without one stay. Returns one row per reviewer with the reviews erased
    from each zone. Folders that hold none of them aren't touched, so a second run changes nothing and
    reports zeros. A run that fails loses no review: the next one first finishes it, and must come before
    the lake's next refresh. Earlier versions of report tables stay in the store's folder until you delete them.
    """
    lake_root = lake_root.rstrip("/")
    for folder in REVIEW_FOLDERS:
        _finish_earlier_run(spark, lake_root, folder)
    held = [_files(spark, folder)[0](f"{lake_root}/{folder}").groupBy("user_id").agg(F.count(F.lit(1)).alias("reviews"))
            .withColumn("zone", F.lit(name)) for folder, name in REVIEW_FOLDERS.items()]
    ids = reviewers.select("user_id").where("user_id is not null").distinct()
    erased = ids.join(reduce(DataFrame.unionAll, held), "user_id", "left").groupBy("user_id").agg(*[
        F.coalesce(F.sum(F.when(F.col("zone") == name, F.col("reviews"))), F.lit(0)).alias(name)
        for name in REVIEW_FOLDERS.values()])
    report = f"{work_folder(spark, 'erasure')}/erased"
    erased.write.parquet(report)
    erased = spark.read.parquet(report)
    totals = erased.agg(*[F.sum(name).alias(name) for name in REVIEW_FOLDERS.values()]).first()
    gone = erased.select(F.col("user_id").alias("gone"))
    for folder, name in REVIEW_FOLDERS.items():
        if totals[name]:
            _erase(spark, lake_root, folder, gone)
    curated_batch_reports(spark, f"{lake_root}/transformation", store)
    return erased


def erase_from_deliveries(spark: SparkSession, reviewers: DataFrame, lake_root: str) -> None:
    """Erase the reviews of all ``reviewers`` from those taken in as numbered deliveries, and from their movie report.

    Only deliveries that hold some of them are rewritten."""
    lake_root = lake_root.rstrip("/")
    deliveries = ReviewDeliveries(spark, lake_root)
    numbers = deliveries.numbers()
    gone = reviewers.select(F.col("user_id").alias("gone")).where("gone is not null").distinct()
    for zone in ("transformation/review_deliveries", "quarantine/review_deliveries") if numbers else ():
        def renew(number: int) -> Callable[[], None]:
            return (lambda: deliveries.count(number)) if zone.startswith("transformation") else lambda: None

        for number in numbers:
            _finish_earlier_run(spark, lake_root, f"{zone}/delivery={number}", renew(number))
        held = spark.read.parquet(f"{lake_root}/{zone}").join(gone, F.col("user_id") == F.col("gone"), "left_semi")
        for row in held.select("delivery").distinct().collect():
            _erase(spark, lake_root, f"{zone}/delivery={row.delivery}", gone, renew(row.delivery))
