"""Shared pieces of the text operators: table scans, saved intermediate results, word shingles."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

import cinelake
from cinelake.session import work_folder

# Tasks carry the code of the functions they run, so executors need not have this package.
cloudpickle.register_pickle_by_value(cinelake)


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Table ``name`` of a tables folder (a Parquet file or a folder of part files)."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def saved(df: DataFrame, purpose: str) -> DataFrame:
    """``df`` written to the cluster's shared work folder and read back: later steps start from
    files that outlive a lost executor instead of repeating the work."""
    path = work_folder(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def numbered(rows: DataFrame, group: str, order: list[str]) -> DataFrame:
    """``rows`` with their ``place`` in the order of their group, from 0, and the group's ``size``.

    Rows are put in order over all tasks and saved; places follow from how many rows of a group each task
    holds, so a group of any size is spread over many tasks. ``group`` must not be null.
    """
    ordered = rows.repartitionByRange(group, *order).sortWithinPartitions(group, *order)
    ordered = saved(ordered.withColumn("row", F.monotonically_increasing_id()), "ordered")
    task = F.shiftright("row", 33).alias("task")
    own = Window.partitionBy(group)
    starts = ordered.groupBy(group, task).agg(F.min("row").alias("first"), F.count("*").alias("held")).select(
        group, "task", F.sum("held").over(own).alias("size"),
        (F.sum("held").over(own.orderBy("task")) - F.col("held") - F.col("first")).alias("shift"))
    return (ordered.withColumn("task", task).join(starts, [group, "task"])
            .withColumn("place", F.col("row") + F.col("shift")).drop("row", "task", "shift"))


def others(documents: DataFrame) -> Column:
    """All columns but the text in one, so that their names can't clash with an operator's own."""
    names = [name for name in documents.columns if name != "text"]
    return F.struct(*[F.col(f"`{name}`") for name in names] or [F.lit(0)]).alias("document")


def restored(rows: DataFrame, documents: DataFrame) -> DataFrame:
    """``rows`` of :func:`others` and a text, with the columns of ``documents``."""
    return rows.select(*["text" if name == "text" else F.col(f"document.`{name}`") for name in documents.columns])


def text_bytes(column: pa.Array) -> list[bytes]:
    """UTF-8 bytes of each text; a null text is empty."""
    return [value or b"" for value in column.cast(pa.binary()).to_pylist()]


def shingle_hashes(words: list[bytes], width: int, seed: int = 42) -> np.ndarray:
    """XXH64 of every run of ``width`` words joined by single spaces, repeats included. Fewer
    words than that form one run; no words give none."""
    if not words:
        return np.empty(0, np.uint64)
    joined = b" ".join(words)
    if len(words) <= width:
        return np.array([xxhash.xxh64_intdigest(joined, seed)], np.uint64)
    gaps = np.flatnonzero(np.frombuffer(joined, np.uint8) == 32)
    starts = [0, *(gaps + 1).tolist()]
    ends = [*gaps.tolist(), len(joined)][width - 1:]
    digest = xxhash.xxh64_intdigest
    return np.array([digest(joined[a:b], seed) for a, b in zip(starts, ends)], np.uint64)
