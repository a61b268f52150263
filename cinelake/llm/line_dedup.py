"""Lines that several documents share, kept only in the first of them; documents may come and go.

An index in shared storage knows which documents hold a line. Its exact tables give for each line the
number of its documents and the first of them. They are large, so a cuckoo filter per shard of lines stands
before them: only lines that it may have seen are looked up when documents are added. Every change is
written beside the earlier ones, and what a document removed had suppressed comes back.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinelake.llm import cuckoo
from cinelake.llm.common import others, read_table
from cinelake.session import work_folder

WHITE_SPACE = " \t\n\x0b\x0c\r"
MIN_CHARS = 10  # shorter lines are never dropped

SHARD_LINES = 1 << 19  # lines of the first documents added for which the index has one more shard
COMMON_LINES = 10_000  # fewer lines than this are each held by over one in so many holders


def line_key(line: str) -> bytes | None:
    """Digest of a line without white space around it and with A-Z in lower case; None if it is too short."""
    line = line.strip(WHITE_SPACE)
    return xxhash.xxh3_128_digest(line.encode().lower()) if len(line) >= MIN_CHARS else None


def _line_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        keys = [sorted({key for line in (text or "").split("\n") if (key := line_key(line))})
                for text in batch["text"].to_pylist()]
        owner = np.repeat(np.arange(len(keys)), [len(own) for own in keys])
        yield pa.RecordBatch.from_arrays([pa.array([key for own in keys for key in own], pa.binary()),
                                          batch["doc_id"].take(pa.array(owner, pa.int64()))], ["key", "doc_id"])


FILTERS = "shard long, since int, filter binary"


def _build_filter(lines: pa.Table) -> pa.Table:
    table = cuckoo.build(lines["key"].to_pylist())
    return pa.table({"shard": lines["shard"][:1], "since": lines["since"][:1], "filter": pa.array([table.tobytes()], pa.binary())})


def read_filter(data: bytes) -> np.ndarray:
    return np.frombuffer(data, np.uint16).reshape(-1, cuckoo.SLOTS).copy()


def _maybe_known(lines: pa.Table, filters: pa.Table) -> pa.Table:
    keys = lines["key"].to_pylist()
    known = np.zeros(len(keys), bool)
    for data in filters["filter"].to_pylist():
        known |= cuckoo.contains(read_filter(data), keys)
    return lines.select(["key"]).filter(pa.array(known))


def _without(lines: pa.Table, filters: pa.Table) -> pa.Table:
    keys = lines["key"].to_pylist()
    if not keys:
        return filters.slice(0, 0)
    table = read_filter(filters["filter"][0].as_py())
    cuckoo.delete(table, keys)
    return filters.set_column(2, "filter", pa.array([table.tobytes()], pa.binary()))


def _write_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        kept, lines, dropped = [], [], []
        for text, keys in zip(batch["text"].to_pylist(), batch["keys"].to_pylist()):
            own = (text or "").split("\n")
            gone = set(keys or ())
            stay = [line for line in own if line_key(line) not in gone] if gone else own
            kept.append(text if len(stay) == len(own) else "\n".join(stay))
            lines.append(len(own))
            dropped.append(len(own) - len(stay))
        yield pa.RecordBatch.from_arrays([batch["document"], pa.array(kept, pa.string()), pa.array(lines, pa.int64()),
                                          pa.array(dropped, pa.int64())], ["document", "text", "n_lines", "n_dropped"])


class LineIndex:
    """Which documents hold which lines, in ``folder``. An index opened again goes on where it was.

    Tables, each with a part per change: ``holders`` (key, doc_id), ``removed`` (doc_id), ``counts`` (key,
    ``documents``, ``first`` and the change ``since`` which a filter holds the line) and ``filters``.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark, self.folder = spark, folder.rstrip("/")
        files = spark._jvm.org.apache.hadoop.fs.Path(f"{self.folder}/done").getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf())
        self.changes, self.shards, self.removals = 0, 1, False
        if files.exists(spark._jvm.org.apache.hadoop.fs.Path(f"{self.folder}/done")):
            self.changes, self.shards, self.removals = self.spark.read.parquet(f"{self.folder}/done").agg(
                F.max("change") + 1, F.max("shards"), F.max("removals")).first()

    def _read(self, table: str) -> DataFrame:
        """All finished parts of a table, with the ``change`` that wrote each."""
        return self.spark.read.parquet(f"{self.folder}/{table}").where(F.col("change") < self.changes)

    def _write(self, rows: DataFrame, table: str) -> DataFrame:
        """``rows`` as this change's part of a table; a part left by a change that failed is replaced."""
        path = f"{self.folder}/{table}/change={self.changes}"
        rows.write.mode("overwrite").parquet(path)
        return self.spark.read.schema(rows.schema).parquet(path)

    def _finish(self) -> None:
        self._write(self.spark.range(1).select(F.lit(self.shards).alias("shards"), F.lit(self.removals).alias("removals")), "done")
        self.changes += 1

    def _shard(self):
        return F.pmod(F.xxhash64("key"), F.lit(self.shards)).alias("shard")

    def _counts(self) -> DataFrame:
        """Of every line its newest count."""
        state = F.max_by(F.struct("documents", "first", "since"), "change").alias("state")
        return self._read("counts").groupBy("key").agg(state).select("key", "state.*")

    def _filters(self) -> DataFrame:
        return self._read("filters").groupBy("shard", "since").agg(F.max_by("filter", "change").alias("filter"))

    def _holders(self) -> DataFrame:
        """Lines and documents, without documents removed after they were added."""
        holders = self._read("holders")
        if not self.removals:
            return holders.drop("change")
        last = self._read("removed").groupBy(F.col("doc_id").alias("gone")).agg(F.max("change").alias("until"))
        removed = F.col("doc_id").eqNullSafe(F.col("gone")) & (F.col("change") <= F.col("until"))
        return holders.join(last, removed, "left_anti").drop("change")

    def add(self, documents: DataFrame) -> None:
        """Take in documents. One that the index holds already must be removed first."""
        id_type = documents.schema["doc_id"].dataType.simpleString()
        lines = documents.select("doc_id", "text").mapInArrow(_line_keys, f"key binary, doc_id {id_type}")
        holders = self._write(lines.distinct(), "holders")
        if not self.changes:
            self.shards = 1 + holders.count() // SHARD_LINES
        counts = holders.groupBy("key").agg(F.count("*").alias("documents"), F.min("doc_id").alias("first"))
        if self.changes:
            known = counts.select("key", self._shard()).groupBy("shard").cogroup(
                self._filters().groupBy("shard")).applyInArrow(_maybe_known, "key binary")
            before = self._counts().join(known, "key", "left_semi").where("documents > 0").select(
                "key", F.col("documents").alias("had"), F.col("first").alias("was_first"), "since")
            counts = counts.join(before, "key", "left").select(
                "key", (F.col("documents") + F.coalesce("had", F.lit(0))).alias("documents"),
                F.least("first", "was_first").alias("first"), F.coalesce("since", F.lit(self.changes)).alias("since"))
        else:
            counts = counts.withColumn("since", F.lit(self.changes))
        new = self._write(counts, "counts").where(F.col("since") == self.changes)
        self._write(new.select("key", "since", self._shard()).groupBy("shard").applyInArrow(_build_filter, FILTERS), "filters")
        self._finish()

    def remove(self, documents: DataFrame) -> None:
        """Forget the documents with these ``doc_id``; lines kept back for them come back in the next ones."""
        ids = self._write(documents.select("doc_id").distinct(), "removed").select(F.col("doc_id").alias("gone"))
        gone = F.col("doc_id").eqNullSafe(F.col("gone"))
        holders = self._holders()
        touched = holders.join(ids, gone, "left_semi").select("key").distinct()
        left = (holders.join(touched, "key", "left_semi").join(ids, gone, "left_anti").groupBy("key")
                .agg(F.count("*").alias("documents"), F.min("doc_id").alias("first")))
        since = self._counts().select("key", "since")
        counts = self._write(touched.join(since, "key").join(left, "key", "left").select(
            "key", F.coalesce("documents", F.lit(0)).alias("documents"), "first", "since"), "counts")
        unheld = counts.where("documents = 0").select("key", "since", self._shard())
        self._write(unheld.groupBy("shard", "since").cogroup(self._filters().groupBy("shard", "since")).applyInArrow(
            _without, FILTERS), "filters")
        self.removals = True
        self._finish()

    def repeats(self) -> DataFrame:
        """The lines (``keys``) that each document loses: those whose first document is another one."""
        shared = self._counts().where("documents > 1").select("key", "documents", "first")
        limit = (shared.agg(F.sum("documents")).first()[0] or 0) / COMMON_LINES
        # Few lines can be that common, so these are sent to all tasks instead of meeting all their holders in one.
        common = shared.where(F.col("documents") > limit).select("key", F.col("first").alias("common_first"))
        holders = self._holders().join(F.broadcast(common), "key", "left")
        found = holders.where("common_first is not null").select("key", "doc_id", F.col("common_first").alias("first")).unionAll(
            holders.where("common_first is null").join(shared.where(F.col("documents") <= limit), "key").select(
                "key", "doc_id", "first"))
        return (found.where(~F.col("doc_id").eqNullSafe(F.col("first"))).groupBy("doc_id")
                .agg(F.collect_list("key").alias("keys")))

    def clean(self, documents: DataFrame) -> DataFrame:
        """Documents of the index without the lines that an earlier one holds: ``document`` (all columns but
        the text), text, ``n_lines`` before and ``n_dropped``."""
        lost = self.repeats().withColumnRenamed("doc_id", "loser")
        fields = others(documents)
        rows = documents.select("doc_id", fields, "text").join(
            lost, F.col("doc_id").eqNullSafe(F.col("loser")), "left").select("document", "text", "keys")
        kind = rows.schema["document"].dataType.simpleString()
        return rows.mapInArrow(_write_lines, f"document {kind}, text string, n_lines long, n_dropped long")


def clean_document_table(spark: SparkSession, folder: str) -> DataFrame:
    """Lines and a digest of the text that each document of the tables folder keeps. The documents enter a
    new index in two deliveries, which together hold all of them."""
    documents = read_table(spark, folder, "documents")
    index = LineIndex(spark, work_folder(spark, "line-index"))
    early = F.xxhash64("doc_id") < 0
    index.add(documents.where(early))
    index.add(documents.where(~early))
    return index.clean(documents).select("document.doc_id", "n_lines", "n_dropped",
                                         F.sha2(F.coalesce("text", F.lit("")), 256).alias("kept_sha256"))
