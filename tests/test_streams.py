"""Live reports: a stream over several arrivals ends where the batch answer is, also after a
restart from its checkpoint, and snapshot writers stay correct when a batch repeats."""

from __future__ import annotations

import uuid
from datetime import datetime, timedelta, timezone

from pyspark.sql import functions as F

from cinelake.operators import critics, messages
from cinelake.schemas import CRITIC_MESSAGES
from cinelake.sources.feed import read_message_files
from cinelake.sources.report_tables import CatalogReportStore
from cinelake.streaming import landing
from cinelake.streaming import reports as live
from cinelake.streaming.live import start_live_reports
from cinelake.streaming.sinks import SnapshotSink, UpsertLog, run_available, run_snapshot_report, run_upsert_report
from tests.conftest import assert_same_rows

ARRIVALS = 3


def offer(spark, table, folder, arrivals=range(ARRIVALS)):
    """Append the given arrivals of ``table`` (split by offset within each partition) to ``folder``."""
    ends = table.groupBy("partition").agg(F.max("offset").alias("_last"))
    placed = table.join(ends, "partition").withColumn(
        "_arrival", F.floor(F.col("offset") * ARRIVALS / (F.col("_last") + 1))
    )
    for arrival in arrivals:
        placed.where(F.col("_arrival") == arrival).drop("_arrival", "_last").write.mode("append").parquet(folder)


def store(spark, scratch):
    return CatalogReportStore(spark, f"test_{uuid.uuid4().hex[:10]}", f"{scratch}/reports")


def decoded_stream(spark, folder):
    return messages.decode_messages(read_message_files(spark, folder, max_files_per_trigger=1))


def test_publisher_stream_resumes_from_its_checkpoint(spark, odd, scratch):
    table = spark.read.parquet(f"{odd}/critic_messages.parquet")
    feed, reports = f"{scratch}/feed", store(spark, scratch)
    sink = SnapshotSink(reports, "latest")
    history = SnapshotSink(reports, "history", mode="history")
    offer(spark, table, feed, [0, 1])
    run_snapshot_report(live.publisher_counts(decoded_stream(spark, feed)), sink, f"{scratch}/ck")
    run_snapshot_report(live.publisher_counts(decoded_stream(spark, feed)), history, f"{scratch}/ck-history")
    offer(spark, table, feed, [2])
    run_snapshot_report(live.publisher_counts(decoded_stream(spark, feed)), sink, f"{scratch}/ck")
    run_snapshot_report(live.publisher_counts(decoded_stream(spark, feed)), history, f"{scratch}/ck-history")
    expected = critics.top_critic_reviews_by_publisher(messages.decode_messages(table)).collect()
    assert_same_rows(reports.read("latest").collect(), expected)

    snapshots = reports.read("history")
    assert snapshots.groupBy("batch_id", "publisher_name").count().where("count > 1").count() == 0
    last = snapshots.agg(F.max("batch_id")).first()[0]
    assert last >= 2
    final = snapshots.where(F.col("batch_id") == last).select("publisher_name", "top_critic_reviews")
    assert_same_rows(final.collect(), expected)
    ordered = snapshots.orderBy("publisher_name", "batch_id").collect()
    for before, after in zip(ordered, ordered[1:]):
        if before.publisher_name == after.publisher_name:
            assert after.top_critic_reviews >= before.top_critic_reviews


def test_repeated_batches_replace_their_rows(spark, scratch):
    reports = store(spark, scratch)
    first = spark.createDataFrame([("p", 1)], "publisher_name string, top_critic_reviews long")
    second = spark.createDataFrame([("p", 3), ("q", 1)], "publisher_name string, top_critic_reviews long")
    history, latest = SnapshotSink(reports, "h", mode="history"), SnapshotSink(reports, "l")
    for batch_id, batch in [(0, first), (1, second), (1, second)]:
        history(batch, batch_id)
        latest(batch, batch_id)
    assert_same_rows(reports.read("h").select("batch_id", "publisher_name", "top_critic_reviews").collect(),
                     [(0, "p", 1), (1, "p", 3), (1, "q", 1)])
    assert_same_rows(reports.read("l").collect(), [("p", 3), ("q", 1)])


def test_critic_and_title_streams_equal_batch(spark, odd, scratch):
    table = spark.read.parquet(f"{odd}/critic_messages.parquet")
    catalog = spark.read.parquet(f"{odd}/movie_catalog.parquet")
    feed, reports = f"{scratch}/feed", store(spark, scratch)
    offer(spark, table, feed)
    decoded = messages.decode_messages(table)
    run_snapshot_report(live.critic_counts(decoded_stream(spark, feed)), SnapshotSink(reports, "critics"), f"{scratch}/a")
    assert_same_rows(reports.read("critics").collect(), critics.top_critic_reviews_by_critic(decoded).collect())
    run_snapshot_report(
        live.link_counts(decoded_stream(spark, feed)), SnapshotSink(reports, "titles", shape=live.titled(catalog)),
        f"{scratch}/b",
    )
    assert_same_rows(reports.read("titles").collect(), critics.critic_review_count_by_title(decoded, catalog).collect())


def test_window_streams_equal_batch(spark, odd, scratch):
    table = spark.read.parquet(f"{odd}/critic_messages.parquet")
    feed, reports = f"{scratch}/feed", store(spark, scratch)
    offer(spark, table, feed)
    decoded = messages.decode_messages(table)
    log = UpsertLog(reports, "windows", ["window", "review_type"])
    run_upsert_report(live.window_type_counts(decoded_stream(spark, feed)), log, f"{scratch}/a")
    assert_same_rows(log.read().collect(), live.window_type_counts(decoded).collect())
    run_snapshot_report(
        live.fresh_window_counts(decoded_stream(spark, feed)), SnapshotSink(reports, "latest", shape=live.latest_windows),
        f"{scratch}/b",
    )
    assert_same_rows(reports.read("latest").collect(), live.latest_windows(live.fresh_window_counts(decoded)).collect())


def test_sliding_windows_and_late_records(spark, scratch):
    # Made-up feed: an early record, then a much later one and a late one.
    t0 = datetime(2026, 11, 2, tzinfo=timezone.utc)
    body = b"{'review_type': 'Fresh', 'top_critic': 'True'}"
    early = [(None, body, "t", 0, 0, t0 + timedelta(seconds=30), 0)]
    late = [(None, body, "t", 0, 1, t0 + timedelta(hours=2), 0), (None, body, "t", 0, 2, t0 + timedelta(seconds=45), 0)]
    feed, reports = f"{scratch}/feed", store(spark, scratch)
    sink = SnapshotSink(reports, "fresh", shape=live.dashboard_fresh_windows)
    for rows in (early, late):
        spark.createDataFrame(rows, CRITIC_MESSAGES).write.mode("append").parquet(feed)
        counts = live.window_type_counts(decoded_stream(spark, feed), name="count")
        run_snapshot_report(counts, sink, f"{scratch}/ck")
    got = reports.read("fresh").collect()
    windows = {r.window: r["count"] for r in got}
    assert windows['{"start":"2026-11-02T00:00:00.000Z","end":"2026-11-02T00:01:00.000Z"}'] == 2
    assert windows['{"start":"2026-11-02T00:00:30.000Z","end":"2026-11-02T00:01:30.000Z"}'] == 2
    assert len(windows) == 4


def test_dashboard_window_cut_happens_before_the_fresh_filter(spark):
    t0 = datetime(2026, 11, 2, tzinfo=timezone.utc)
    rows = []
    for i, kind in enumerate(["Rotten"] * 4 + ["Fresh"] * 3):
        body = str({"review_type": kind}).encode()
        rows.append((None, body, "t", 0, i, t0 + timedelta(minutes=i), 0))
    decoded = messages.decode_messages(spark.createDataFrame(rows, CRITIC_MESSAGES))
    counts = live.window_type_counts(decoded, name="count")
    shown = live.dashboard_fresh_windows(counts).collect()
    assert len(shown) == 2
    assert all(r.review_type == "Fresh" for r in shown)
    newest = live.latest_windows(live.fresh_window_counts(decoded), k=3).collect()
    assert [r.window_start for r in newest] == sorted([r.window_start for r in newest], reverse=True)
    assert len(newest) == 3


def test_feed_landing_stores_each_message_once(spark, odd, scratch):
    table = spark.read.parquet(f"{odd}/critic_messages.parquet")
    feed = f"{scratch}/feed"
    offer(spark, table, feed, [0])
    landing.land_feed(read_message_files(spark, feed), f"{scratch}/raw", f"{scratch}/ck")
    landing.land_feed(read_message_files(spark, feed), f"{scratch}/raw", f"{scratch}/ck")
    offer(spark, table, feed, [1, 2])
    landing.land_feed(read_message_files(spark, feed), f"{scratch}/raw", f"{scratch}/ck")
    landed = landing.read_landed_feed(spark, f"{scratch}/raw")
    assert_same_rows(landed.collect(), table.select(*landing.RAW_FEED_COLUMNS).collect())


def test_distinct_messages_drop_resent_copies(spark, odd, scratch):
    table = spark.read.parquet(f"{odd}/critic_messages.parquet")
    feed = f"{scratch}/feed"
    offer(spark, table, feed)
    landing.land_distinct_messages(read_message_files(spark, feed, max_files_per_trigger=1), f"{scratch}/out", f"{scratch}/ck")
    expected = messages.decode_messages(table.dropDuplicates(["value", "timestamp"]))
    assert_same_rows(landing.read_distinct_messages(spark, f"{scratch}/out").collect(), expected.collect())


def test_upserted_publisher_counts_equal_batch(spark, odd, scratch):
    table = spark.read.parquet(f"{odd}/critic_messages.parquet")
    feed, reports = f"{scratch}/feed", store(spark, scratch)
    log = UpsertLog(reports, "publishers", ["publisher_name"])
    offer(spark, table, feed, [0])
    run_upsert_report(live.publisher_counts(decoded_stream(spark, feed)), log, f"{scratch}/ck")
    offer(spark, table, feed, [1, 2])
    run_upsert_report(live.publisher_counts(decoded_stream(spark, feed)), log, f"{scratch}/ck")
    expected = critics.top_critic_reviews_by_publisher(messages.decode_messages(table))
    assert_same_rows(log.read().collect(), expected.collect())


def test_distinct_messages_collapse_a_hot_group_of_copies(spark, scratch):
    # Made-up feed: one message re-sent hundreds of times, in two arrivals.
    t0 = datetime(2026, 11, 2, tzinfo=timezone.utc)
    hot = str({"critic_name": "hot", "review_type": "Fresh"}).encode()
    other = str({"critic_name": "other"}).encode()
    first = [(None, hot, "t", i % 3, i, t0, 0) for i in range(600)] + [(None, other, "t", 0, 1000, t0, 0)]
    second = [(None, hot, "t", i % 3, 2000 + i, t0, 0) for i in range(300)] + [(None, other, "t", 0, 3000, t0 + timedelta(hours=5), 0)]
    feed = f"{scratch}/feed"
    spark.createDataFrame([], CRITIC_MESSAGES).write.mode("append").parquet(feed)
    landing.land_distinct_messages(read_message_files(spark, feed), f"{scratch}/out", f"{scratch}/ck")
    for rows in (first, second):
        spark.createDataFrame(rows, CRITIC_MESSAGES).write.mode("append").parquet(feed)
        landing.land_distinct_messages(read_message_files(spark, feed), f"{scratch}/out", f"{scratch}/ck")
    got = landing.read_distinct_messages(spark, f"{scratch}/out").select("critic_name", "timestamp").collect()
    assert_same_rows(got, [("hot", t0), ("other", t0), ("other", t0 + timedelta(hours=5))])


class FailAfterWriting:
    """Wraps a batch writer and fails once, after writing ``batch_id`` but before the stream
    commits it, as a lost executor or driver would (the failure is made up for the test)."""

    def __init__(self, writer, batch_id):
        self.writer, self.batch_id, self.failed = writer, batch_id, False

    def __call__(self, batch, batch_id):
        self.writer(batch, batch_id)
        if batch_id == self.batch_id and not self.failed:
            self.failed = True
            raise RuntimeError("made-up failure after the write")


def test_replayed_batches_neither_lose_nor_double_rows(spark, odd, scratch):
    table = spark.read.parquet(f"{odd}/critic_messages.parquet")
    feed, reports = f"{scratch}/feed", store(spark, scratch)
    offer(spark, table, feed)
    history = FailAfterWriting(SnapshotSink(reports, "history", mode="history"), batch_id=1)
    for attempt in range(2):
        try:
            run_snapshot_report(live.publisher_counts(decoded_stream(spark, feed)), history, f"{scratch}/ck-a")
        except Exception:
            assert attempt == 0
    assert history.failed
    snapshots = reports.read("history")
    assert snapshots.groupBy("batch_id", "publisher_name").count().where("count > 1").count() == 0
    last = snapshots.agg(F.max("batch_id")).first()[0]
    expected = critics.top_critic_reviews_by_publisher(messages.decode_messages(table)).collect()
    assert_same_rows(snapshots.where(F.col("batch_id") == last).drop("batch_id").collect(), expected)

    distinct = FailAfterWriting(landing.DistinctMessageLog(f"{scratch}/distinct"), batch_id=1)
    for attempt in range(2):
        try:
            writer = raw_stream(spark, feed).writeStream.foreachBatch(distinct)
            run_available(writer, f"{scratch}/ck-b")
        except Exception:
            assert attempt == 0
    assert distinct.failed
    got = landing.read_distinct_messages(spark, f"{scratch}/distinct").collect()
    assert_same_rows(got, messages.decode_messages(table.dropDuplicates(["value", "timestamp"])).collect())


def raw_stream(spark, folder):
    return read_message_files(spark, folder, max_files_per_trigger=1)


def test_live_reports_run_until_stopped(spark, odd, scratch):
    table = spark.read.parquet(f"{odd}/critic_messages.parquet")
    catalog = spark.read.parquet(f"{odd}/movie_catalog.parquet")
    feed, reports = f"{scratch}/feed", store(spark, scratch)
    offer(spark, table, feed, [0])
    queries = start_live_reports(read_message_files(spark, feed), catalog, reports, f"{scratch}/ck", interval=None)
    try:
        offer(spark, table, feed, [1, 2])
        for query in queries.values():
            query.processAllAvailable()
            assert query.isActive
    finally:
        for query in queries.values():
            query.stop()
    decoded = messages.decode_messages(table)
    assert_same_rows(reports.read("top_critic_by_publisher").collect(),
                     critics.top_critic_reviews_by_publisher(decoded).collect())
    assert_same_rows(reports.read("critic_count").collect(),
                     critics.critic_review_count_by_title(decoded, catalog).collect())
