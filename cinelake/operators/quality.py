"""Checks of the raw tables: null and empty-value profiles, repeated catalog links."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def column_profile(table_name: str, df: DataFrame) -> DataFrame:
    """Per column of ``df``: row count, NULL values and zero-length text or bytes.

    One aggregation pass computes every column's counts; the single result row is then
    unfolded into one row per column.
    """
    measures = [F.count(F.lit(1)).alias("row_count")]
    entries = []
    for i, field in enumerate(df.schema.fields):
        column = F.col(f"`{field.name}`")
        measures.append(F.count_if(column.isNull()).alias(f"n{i}"))
        if isinstance(field.dataType, (T.StringType, T.BinaryType)):
            measures.append(F.count_if(F.length(column) == 0).alias(f"e{i}"))
            empty = F.col(f"e{i}")
        else:
            empty = F.lit(0).cast("bigint")
        entries.append(
            F.struct(
                F.lit(field.name).alias("column_name"),
                F.col(f"n{i}").alias("null_count"),
                empty.alias("empty_count"),
            )
        )
    return (
        df.agg(*measures)
        .select(F.lit(table_name).alias("table_name"), "row_count", F.explode(F.array(*entries)).alias("c"))
        .select("table_name", "c.column_name", "row_count", "c.null_count", "c.empty_count")
    )


def null_profile(tables: dict[str, DataFrame]) -> DataFrame:
    """Profile every column of every table in ``tables`` (name -> DataFrame)."""
    return reduce(DataFrame.unionByName, [column_profile(name, df) for name, df in tables.items()])


def duplicate_catalog_links(catalog: DataFrame) -> DataFrame:
    """Catalog links listed more than once, with how many rows list them."""
    return (
        catalog.groupBy("rotten_tomatoes_link")
        .agg(F.count(F.lit(1)).alias("listing_count"))
        .where(F.col("listing_count") >= 2)
    )
