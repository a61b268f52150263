"""The zone jobs: land, clean and refresh the report tables, twice over the same lake."""

from __future__ import annotations

import uuid

from cinelake.operators import cleaning, reviews
from cinelake.plans import zones
from cinelake.schemas import TABLES
from cinelake.sources import files
from cinelake.sources.report_tables import CatalogReportStore
from cinelake.sources.tables import read_table
from tests.conftest import assert_same_rows

SOURCES = ["user_reviews", "movie_details", "movie_catalog", "critic_reviews"]


def write_sources(spark, tables_dir, folder):
    paths = {}
    for name in SOURCES:
        table = read_table(spark, tables_dir, name)
        path = f"{folder}/{name}"
        if zones.SOURCE_FORMATS[name][0] == "json":
            files.write_json_lines(table, path)
        else:
            files.write_csv(table, path)
        paths[name] = path
    return paths


def test_refresh_twice_leaves_one_copy(spark, odd, scratch):
    sources = write_sources(spark, odd, f"{scratch}/sources")
    store = CatalogReportStore(spark, f"test_{uuid.uuid4().hex[:10]}", f"{scratch}/reports")
    first = zones.refresh_all_reports(spark, sources, f"{scratch}/lake", store).collect()
    second = zones.refresh_all_reports(spark, sources, f"{scratch}/lake", store).collect()
    assert_same_rows(first, second)
    counts = {(r.zone, r.dataset): r.row_count for r in second}
    for name in SOURCES:
        assert counts[("raw", name)] == read_table(spark, odd, name).count()
    clean = cleaning.clean_user_reviews(read_table(spark, odd, "user_reviews"))
    movies = cleaning.clean_movie_details(read_table(spark, odd, "movie_details"))
    assert counts[("transformation", "reviews")] == clean.count()
    assert counts[("transformation", "movies")] == movies.count()
    assert len([k for k in counts if k[0] == "report"]) == 9
    assert_same_rows(store.read("best_and_worst").collect(), reviews.running_rating_bounds(clean).collect())
    assert_same_rows(store.read("client_profesional_ratings").collect(),
                     reviews.review_vs_listed_rating(clean, movies).collect())
    assert counts[("report", "best_and_worst")] == store.read("best_and_worst").count()
    rejected = spark.read.parquet(f"{scratch}/lake/quarantine/reviews")
    assert rejected.count() + clean.count() == read_table(spark, odd, "user_reviews").count()


def test_landed_raw_zone_keeps_declared_types(spark, odd, scratch):
    sources = write_sources(spark, odd, f"{scratch}/sources")
    landed = zones.land_raw_zone(spark, sources, f"{scratch}/raw")
    for name, dataset in landed.items():
        assert dataset.data.schema == TABLES[name]
        assert dataset.rows == dataset.data.count() == read_table(spark, odd, name).count()
    assert_same_rows(landed["user_reviews"].data.collect(), read_table(spark, odd, "user_reviews").collect())


def test_reports_on_ratings_share_one_pass_over_the_reviews(spark, odd, scratch):
    raw = {name: read_table(spark, odd, name) for name in ("user_reviews", "movie_details")}
    zones.build_transformation_zone(spark, raw, f"{scratch}/clean", f"{scratch}/quarantine")
    shared = set()

    class Store(CatalogReportStore):
        def replace(self, table, df):
            if "InMemoryTableScan" in df._jdf.queryExecution().executedPlan().toString():
                shared.add(table)
            super().replace(table, df)

    zones.curated_batch_reports(spark, f"{scratch}/clean", Store(spark, f"test_{uuid.uuid4().hex[:10]}", f"{scratch}/reports"))
    assert shared == {"spoiler_percentage", "average_rating_spoilers", "best_and_worst", "comments_by_movie", "client_profesional_ratings"}
    assert spark.sparkContext._jsc.getPersistentRDDs().isEmpty()
