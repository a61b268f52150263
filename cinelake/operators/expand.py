"""Turning counted rows back into repeated rows, without one task doing all the work.

Reports that keep one output row per input row, but whose values only depend on a group,
are computed on the grouped counts and then expanded. A group holding a large share of the
data is first cut into chunks of at most ``chunk_rows``; the chunks are spread over tasks
by hash before each is expanded, so no single task emits a hot group on its own.

The chunk rows are tiny, so adaptive execution would merge them all into one partition if
it could; the spread therefore names its partition count, which adaptive execution keeps.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

CHUNK_ROWS = 1 << 20


def _spread_partitions(df: DataFrame) -> int:
    """The session's shuffle partition count, which is sized for the data being expanded."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def expand_counts(counted: DataFrame, count_col: str, chunk_rows: int = CHUNK_ROWS) -> DataFrame:
    """Repeat each row of ``counted`` as many times as ``count_col`` says.

    The result keeps the other columns and adds ``_chunk`` and ``_copy``, which tell the
    copies apart (useful as sort tie-breakers); callers select what they need.
    """
    n = F.col(count_col)
    last_chunk = F.floor((n - 1) / F.lit(chunk_rows))
    chunks = counted.where(n > 0).withColumn("_chunk", F.explode(F.sequence(F.lit(0).cast("bigint"), last_chunk)))
    keys = [F.col(f"`{c}`") for c in counted.columns if c != count_col] + [F.col("_chunk")]
    spread = chunks.repartition(_spread_partitions(counted), *keys)
    size = F.least(F.lit(chunk_rows).cast("bigint"), n - F.col("_chunk") * F.lit(chunk_rows))
    return spread.withColumn("_copy", F.explode(F.sequence(F.lit(1).cast("bigint"), size))).drop(count_col)
