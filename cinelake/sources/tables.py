"""Scans of the lake's Parquet tables under their declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cinelake.schemas import TABLES


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read table ``name`` from ``data_dir``. Filters and column choices reach the Parquet scan."""
    return spark.read.schema(TABLES[name]).parquet(table_path(data_dir, name))
