"""Micro-batch writers that move stream results into report tables.

``foreachBatch`` may deliver a micro-batch again after a failure, so every writer here is
idempotent per batch id: ``latest`` replaces the whole table, ``history`` and the upsert
log replace the rows of that batch id only.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from cinelake.sources.report_tables import CatalogReportStore

Shape = Callable[[DataFrame], DataFrame]


class SnapshotSink:
    """Store each complete-mode snapshot, after ``shape``, in ``table``.

    ``mode='latest'`` keeps only the newest snapshot; ``mode='history'`` keeps every
    snapshot with its ``batch_id``, a repeated batch replacing its earlier rows.
    """

    def __init__(self, store: CatalogReportStore, table: str, mode: str = "latest", shape: Shape | None = None):
        if mode not in ("latest", "history"):
            raise ValueError(f"unknown snapshot mode {mode!r}")
        self.store, self.table, self.mode, self.shape = store, table, mode, shape

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        snapshot = self.shape(batch) if self.shape else batch
        if self.mode == "latest":
            self.store.replace(self.table, snapshot)
        else:
            self.store.replace_batch(self.table, snapshot, batch_id)


class UpsertLog:
    """Store the groups an update-mode stream changed, per batch id, and serve the newest value.

    Each batch writes only its changed rows to ``table``; the catalog view
    ``<table>_current`` takes, per key, the row of the latest batch, which is what a
    dashboard reads. This is an upsert merged when read, so a batch delivered again just
    replaces its own rows.
    """

    def __init__(self, store: CatalogReportStore, table: str, keys: list[str]):
        self.store, self.table, self.keys = store, table, keys

    @property
    def view(self) -> str:
        return f"{self.table}_current"

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        self.store.replace_batch(self.table, batch, batch_id)
        self.publish(batch.sparkSession)

    def publish(self, spark) -> None:
        """Create or refresh the view of the newest row per key."""
        columns = spark.table(self.store.name(self.table)).columns
        keys = ", ".join(f"`{k}`" for k in self.keys)
        values = ", ".join(
            f"max_by(`{c}`, batch_id) AS `{c}`" for c in columns if c not in self.keys and c != "batch_id"
        )
        spark.sql(
            f"CREATE OR REPLACE VIEW {self.store.name(self.view)} AS "
            f"SELECT {keys}, {values} FROM {self.store.name(self.table)} GROUP BY {keys}"
        )

    def read(self) -> DataFrame:
        spark = self.store.read(self.table).sparkSession
        if not self.store.exists(self.view):
            self.publish(spark)
        return self.store.read(self.view)


def run_available(writer: DataStreamWriter, checkpoint: str) -> None:
    """Process everything that has arrived, commit it to ``checkpoint``, then stop."""
    query = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()
    error = query.exception()
    if error is not None:
        raise RuntimeError(f"stream failed: {error}")


def run_snapshot_report(aggregated: DataFrame, sink: SnapshotSink, checkpoint: str) -> None:
    """Run a streaming aggregation in complete mode over everything arrived, storing snapshots."""
    run_available(aggregated.writeStream.outputMode("complete").foreachBatch(sink), checkpoint)


def run_upsert_report(aggregated: DataFrame, log: UpsertLog, checkpoint: str) -> None:
    """Run a streaming aggregation in update mode, logging each batch's changed groups."""
    run_available(aggregated.writeStream.outputMode("update").foreachBatch(log), checkpoint)


def start_report(writer: DataStreamWriter, checkpoint: str, interval: str | None = None,
                 name: str | None = None) -> StreamingQuery:
    """Start a long-running stream: a micro-batch every ``interval`` (or as soon as the last
    one ends), committed to ``checkpoint``. Returns the running query; the caller waits on
    it or stops it."""
    writer = writer.option("checkpointLocation", checkpoint)
    if interval:
        writer = writer.trigger(processingTime=interval)
    if name:
        writer = writer.queryName(name)
    return writer.start()
