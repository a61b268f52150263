"""Landing of JSON-lines and CSV datasets in a lake zone.

A landing reads a source under a declared schema, replaces the zone's copy and returns the
landed rows read back, so callers see exactly what a later job will read. Writes are
whole-folder overwrites: a rerun leaves one copy, never two. A target folder therefore
belongs to its dataset alone; pass a zone path, never a folder holding anything else.

Both kinds of source are read by many tasks, however large a file is. JSON lines split at any
line. CSV records may span lines, so lines are read first and then joined to records. JSON lines
are written compressed, since they are several times larger than their content; compressed
files don't split, so each holds a bounded number of rows.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

# CSV dialect of the sources: header row, fields quoted when they hold a comma, quote or
# newline, inner quotes doubled. Records may span lines, so multiLine is on; spaces are
# part of values, so neither side trims them.
CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "mode": "PERMISSIVE",
}

# Fast compression: it takes most of the size off, and the next level takes twice as long.
JSON_OPTIONS = {"compression": "gzip", "zlib.compress.level": "BEST_SPEED", "maxRecordsPerFile": "100000"}


def read_json_lines(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    return spark.read.schema(schema).json(path)


def csv_records(spark: SparkSession, path: str) -> DataFrame:
    """The text of every CSV record below the header of its file, as one column ``value``.

    A line starts a record if an even number of quotes stands before it in its file. Quotes are summed
    per file block, then line by line within each block. Only records of several lines are joined: first the
    lines in one block, then the pieces of records that cross blocks, of which a block has two at most.
    """
    lines = spark.read.option("lineSep", "\n").text(path).select(
        "value", F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("line"),
        (F.length("value") - F.length(F.replace("value", F.lit('"'), F.lit("")))).alias("quotes"))
    in_block = Window.partitionBy("file", "block").orderBy("line")
    earlier = Window.partitionBy("file").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    before = lines.groupBy("file", "block").agg(F.sum("quotes").alias("own")).select(
        "file", "block", F.coalesce(F.sum("own").over(earlier), F.lit(0)).alias("before"))

    def joined(rows: DataFrame, keys: list[str], order: str) -> DataFrame:
        pieces = F.sort_array(F.collect_list(F.struct(order, "value")))
        return rows.groupBy("file", *keys).agg(
            F.array_join(F.transform(pieces, lambda piece: piece["value"]), "\n").alias("value"),
            F.max("header").alias("header"), F.max("ends").alias("ends"))

    so_far = F.col("before") + F.sum("quotes").over(in_block)
    placed = lines.join(before, ["file", "block"]).select(
        "file", "block", "line", "value", ((so_far - F.col("quotes")) % 2 == 0).cast("int").alias("starts"),
        (so_far % 2 == 0).alias("ends"), ((F.col("block") == 0) & (F.row_number().over(in_block) == 1)).alias("header"))
    single = placed.where("starts = 1 and ends and not header").select("value")
    # Record 0 of a block began in an earlier one.
    numbered = placed.where("starts = 0 or not ends").withColumn("record", F.sum("starts").over(in_block))
    # Whole records each have their own "whole"; the other pieces of a file share a NULL and are numbered along it.
    pieces = joined(numbered, ["block", "record"], "line").withColumn(
        "whole", F.when(F.col("ends") & (F.col("record") > 0), F.struct("block", "record")))
    along = Window.partitionBy("file", "whole").orderBy("block", "record")
    begun = F.sum(F.when(F.col("record") > 0, 1).otherwise(0)).over(along)
    several = joined(pieces.withColumn("begun", begun), ["whole", "begun"], "block").where("not header").select("value")
    return single.unionAll(several).select(F.regexp_replace("value", r"\r\z", "").alias("value")).where("value != ''")


def read_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Rows of the CSV files at ``path``; every file has a header line."""
    columns = ", ".join(f"`{field.name}` {field.dataType.simpleString()}" for field in schema)
    return csv_records(spark, path).select(F.from_csv("value", columns, CSV_OPTIONS).alias("row")).select("row.*")


def write_json_lines(df: DataFrame, path: str) -> None:
    df.write.mode("overwrite").options(**JSON_OPTIONS).json(path)


def write_csv(df: DataFrame, path: str) -> None:
    df.write.mode("overwrite").options(**CSV_OPTIONS).csv(path)


def write_counting(df: DataFrame, write: Callable[[DataFrame], None]) -> int:
    """Run ``write`` on ``df`` and return how many rows it wrote.

    The rows are counted by the write itself (an observed metric), so no second pass
    reads the written data back; metrics of failed task attempts are not counted.
    """
    observation = Observation()
    write(df.observe(observation, F.count(F.lit(1)).alias("rows")))
    return int(observation.get["rows"])


def land_json_counted(spark: SparkSession, source: str, target: str, schema: StructType) -> tuple[DataFrame, int]:
    """Copy a JSON-lines source to ``target``; return the landed rows and how many were written."""
    rows = write_counting(read_json_lines(spark, source, schema), lambda df: write_json_lines(df, target))
    return read_json_lines(spark, target, schema), rows


def land_csv_counted(spark: SparkSession, source: str, target: str, schema: StructType) -> tuple[DataFrame, int]:
    """Copy a CSV source to ``target``; return the landed rows and how many were written."""
    rows = write_counting(read_csv(spark, source, schema), lambda df: write_csv(df, target))
    return read_csv(spark, target, schema), rows


def land_json(spark: SparkSession, source: str, target: str, schema: StructType) -> DataFrame:
    """Copy a JSON-lines source to ``target`` under ``schema``; return the landed rows."""
    return land_json_counted(spark, source, target, schema)[0]


def land_csv(spark: SparkSession, source: str, target: str, schema: StructType) -> DataFrame:
    """Copy a CSV source to ``target`` with every column as text; return the landed rows."""
    return land_csv_counted(spark, source, target, schema)[0]
