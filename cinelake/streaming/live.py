"""The dashboard's live reports, started together on one session.

Each report is its own streaming query with its own checkpoint folder, so one can be
restarted or changed without touching the others; all of them read the same feed.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cinelake.operators.messages import decode_messages
from cinelake.sources.report_tables import CatalogReportStore
from cinelake.streaming import reports as live
from cinelake.streaming.sinks import SnapshotSink, start_report

# Report table of each live report.
LIVE_TABLES = ["top_critic_by_publisher", "top_critic_by_critics", "critic_count", "ratng_avg_rt"]


def start_live_reports(messages: DataFrame, catalog: DataFrame, store: CatalogReportStore,
                       checkpoint_root: str, interval: str | None = "30 seconds") -> dict[str, StreamingQuery]:
    """Start the live publisher, critic, title and window reports over the feed ``messages``.

    Every micro-batch replaces each report table with the report's current snapshot.
    Returns the running queries by report table.
    """
    decoded = decode_messages(messages)
    reports = {
        "top_critic_by_publisher": (live.publisher_counts(decoded), None),
        "top_critic_by_critics": (live.critic_counts(decoded), None),
        "critic_count": (live.link_counts(decoded), live.titled(catalog)),
        "ratng_avg_rt": (live.window_type_counts(decoded, name="count"), live.dashboard_fresh_windows),
    }
    queries = {}
    for table, (aggregated, shape) in reports.items():
        writer = aggregated.writeStream.outputMode("complete").foreachBatch(SnapshotSink(store, table, shape=shape))
        queries[table] = start_report(writer, f"{checkpoint_root}/{table}", interval, name=table)
    return queries


def catch_up(queries: dict[str, StreamingQuery]) -> None:
    """Work off all messages that have arrived, then stop the reports; their checkpoints stay."""
    try:
        for query in queries.values():
            query.processAllAvailable()
    finally:
        for query in queries.values():
            query.stop()


def live_table_totals(spark: SparkSession, store: CatalogReportStore) -> DataFrame:
    """Per live report table its rows and the reviews they count; zeros for a table without rows."""
    totals = []
    for table in LIVE_TABLES:
        store.restore(table)
        rows = store.read(table) if store.exists(table) else spark.range(0).select(F.lit(0).alias("count"))
        count = next(name for name in ("count", "review_count", "top_critic_reviews") if name in rows.columns)
        totals.append(rows.agg(F.count(F.lit(1)).alias("row_count"), F.coalesce(F.sum(count), F.lit(0)).alias("counted_reviews"))
                      .select(F.lit(table).alias("report_table"), "row_count", "counted_reviews"))
    return reduce(DataFrame.unionAll, totals)
