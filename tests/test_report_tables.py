"""Report tables outlive failed writes and the session that wrote them."""

from __future__ import annotations

import subprocess
import sys
import uuid

import pytest
from pyspark.sql import functions as F
from pyspark.sql.readwriter import DataFrameReader, DataFrameWriter

from cinelake.plans import zones
from cinelake.sources.feed import read_message_table, topic_options
from cinelake.sources.report_tables import CatalogReportStore, JdbcReportStore
from cinelake.sources.tables import read_table
from cinelake.streaming import landing
from cinelake.streaming.sinks import run_available

COUNT_STREAM = """
import sys
from pyspark.sql import SparkSession
from cinelake.operators.messages import decode_messages
from cinelake.sources.feed import read_message_files
from cinelake.sources.report_tables import CatalogReportStore
from cinelake.streaming import reports
from cinelake.streaming.sinks import SnapshotSink, UpsertLog, run_snapshot_report, run_upsert_report

folder = sys.argv[1]
spark = (SparkSession.builder.master("local[2]").config("spark.sql.shuffle.partitions", "2")
         .config("spark.ui.enabled", "false").config("spark.sql.warehouse.dir", f"{folder}/warehouse").getOrCreate())
store = CatalogReportStore(spark, "live", f"{folder}/reports")
counts = lambda: reports.publisher_counts(decode_messages(read_message_files(spark, f"{folder}/feed")))
log = UpsertLog(store, "changes", ["publisher_name"])
run_snapshot_report(counts(), SnapshotSink(store, "latest"), f"{folder}/a")
run_snapshot_report(counts(), SnapshotSink(store, "history", "history"), f"{folder}/b")
run_upsert_report(counts(), log, f"{folder}/c")
total = lambda df: df.agg({"top_critic_reviews": "sum"}).first()[0]
print("totals", total(store.read("latest")), total(store.read("history")), total(log.read()))
"""


def test_streams_go_on_in_a_new_session(spark, odd, scratch):
    table = spark.read.parquet(f"{odd}/critic_messages.parquet").limit(600)
    totals = []
    for _ in range(2):
        table.write.mode("append").parquet(f"{scratch}/feed")
        run = subprocess.run([sys.executable, "-c", COUNT_STREAM, scratch], capture_output=True, text=True, timeout=300)
        assert run.returncode == 0, run.stderr[-2000:]
        totals.append([int(n) for n in run.stdout.split("totals")[1].split()])
    (once, _, _), (latest, history, upserted) = totals
    assert once > 0 and totals[0] == [once] * 3
    assert (latest, history, upserted) == (2 * once, 3 * once, 2 * once)


def test_a_failed_write_leaves_the_old_table(spark, scratch):
    store = CatalogReportStore(spark, f"test_{uuid.uuid4().hex[:10]}", f"{scratch}/reports")
    store.replace("t", spark.range(3))
    with pytest.raises(Exception, match="made to fail"):
        store.replace("t", spark.range(3).select(F.raise_error(F.lit("made to fail")).cast("long").alias("id")))
    assert store.read("t").count() == 3
    for size in (4, 5, 6):
        store.replace("t", spark.range(size))
        assert store.read("t").count() == size
    store.replace("t", spark.range(2).select(F.col("id").cast("string").alias("name")))
    assert store.read("t").columns == ["name"]


def test_reports_go_to_a_database(spark, odd, scratch, monkeypatch):
    """The nine reports through the JDBC store, with Spark's JDBC reader and writer replaced."""
    written = {}

    def write(self, url, table, mode=None, properties=None):
        written[table] = (url, mode, properties)
        self.parquet(f"{scratch}/{table}")

    monkeypatch.setattr(DataFrameWriter, "jdbc", write)
    monkeypatch.setattr(DataFrameReader, "jdbc", lambda self, url, table, properties: self.parquet(f"{scratch}/{table}"))
    raw = {name: read_table(spark, odd, name) for name in ("user_reviews", "movie_details", "movie_catalog")}
    zones.build_transformation_zone(spark, raw, f"{scratch}/clean", f"{scratch}/quarantine")
    reports = zones.curated_batch_reports(spark, f"{scratch}/clean", JdbcReportStore("jdbc:test", {"user": "u"}))
    assert set(written) == set(reports) and len(written) == 9
    assert set(map(str, written.values())) == {str(("jdbc:test", "overwrite", {"user": "u"}))}
    assert all(report.data.count() == report.rows for report in reports.values())


def test_a_feed_of_many_files_is_read_whole(spark, odd, scratch):
    table = spark.read.parquet(f"{odd}/critic_messages.parquet")
    table.repartition(3).write.parquet(f"{scratch}/critic_messages.parquet")
    for number, path in enumerate((f"{odd}/critic_messages.parquet", f"{scratch}/critic_messages.parquet")):
        landing.land_feed(read_message_table(spark, path), f"{scratch}/raw{number}", f"{scratch}/ck{number}")
        assert landing.read_landed_feed(spark, f"{scratch}/raw{number}").count() == table.count()


def test_messages_offered_again_land_once(spark, odd, scratch):
    table = spark.read.parquet(f"{odd}/critic_messages.parquet")
    for _ in range(2):
        table.limit(50).write.mode("append").parquet(f"{scratch}/feed")
        stream = spark.readStream.schema(table.schema).parquet(f"{scratch}/feed")
        run_available(stream.writeStream.foreachBatch(landing.RawMessageLog(f"{scratch}/raw")), f"{scratch}/ck")
        assert landing.read_landed_feed(spark, f"{scratch}/raw").count() == 50


def test_topic_options_bound_a_batch():
    options = topic_options("host:9092", "critic-reviews", max_offsets_per_trigger=5, min_partitions=12)
    assert options["subscribe"] == "critic-reviews" and options["startingOffsets"] == "earliest"
    assert options["maxOffsetsPerTrigger"] == "5" and options["minPartitions"] == "12"
