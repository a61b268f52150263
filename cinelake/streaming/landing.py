"""Landing the raw feed in the lake, and a de-duplicated decoded copy of it.

Both land through ``foreachBatch`` into folders per place and batch id. A place is a range of offsets or
an hour of events, chosen so that copies of a message always share it: a batch compares its
messages only with what earlier batches landed in the same places. A batch delivered again replaces
its own folders.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cinelake.operators.messages import decode_messages
from cinelake.streaming.sinks import run_available

RAW_FEED_COLUMNS = ["partition", "offset", "topic", "timestamp", "value"]

# Offsets of a topic partition that land in one folder.
OFFSETS_PER_FOLDER = 10_000_000


class OnceLog:
    """A ``foreachBatch`` writer that lands each message once, whatever is delivered again.

    Rows equal in ``keys`` are one message, and ``place`` follows from the keys. A batch is first collapsed
    to its distinct messages, which merges copies inside every task before anything is shuffled; then
    those that earlier batches landed in the same places are left out.
    """

    keys: list[str]

    def __init__(self, target: str):
        self.target = target

    def distinct(self, batch: DataFrame) -> DataFrame:
        raise NotImplementedError

    def place(self) -> Column:
        raise NotImplementedError

    def landed(self, fresh: DataFrame) -> DataFrame:
        """The rows to store for messages that haven't landed yet."""
        return fresh

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        fresh = self.distinct(batch).withColumn("place", self.place())
        places = [row.place for row in fresh.select("place").distinct().collect()]
        if not places:
            return
        earlier = self._earlier(batch.sparkSession, batch_id, places)
        if earlier is not None:
            same = [F.col(f"new.{key}").eqNullSafe(F.col(f"old.{key}")) for key in (*self.keys, "place")]
            fresh = fresh.alias("new").join(earlier.select(*self.keys, "place").alias("old"), same, "left_anti")
        (
            self.landed(fresh).withColumn("batch_id", F.lit(batch_id))
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("place", "batch_id")
            .parquet(self.target)
        )

    def _earlier(self, spark: SparkSession, batch_id: int, places: list[str]) -> DataFrame | None:
        """Messages landed by batches before ``batch_id`` in these places, if any landed."""
        try:
            landed = spark.read.option("basePath", self.target).parquet(f"{self.target}/place={{{','.join(places)}}}")
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            return None
        return landed.where(F.col("batch_id") < batch_id)


class RawMessageLog(OnceLog):
    """Lands every (partition, offset) of the feed once, as it arrived."""

    keys = ["partition", "offset"]

    def distinct(self, batch: DataFrame) -> DataFrame:
        return batch.select(*RAW_FEED_COLUMNS).dropDuplicates(self.keys)

    def place(self) -> Column:
        return F.concat_ws("-", F.lit("offsets"), "partition", F.floor(F.col("offset") / OFFSETS_PER_FOLDER))


class DistinctMessageLog(OnceLog):
    """Lands one decoded row per distinct (value, timestamp), dropping re-sent copies."""

    keys = ["value", "timestamp"]

    def distinct(self, batch: DataFrame) -> DataFrame:
        return batch.select(*self.keys).distinct()

    def place(self) -> Column:
        return F.concat_ws("-", F.lit("hour"), F.floor(F.unix_seconds(F.col("timestamp")) / 3600))

    def landed(self, fresh: DataFrame) -> DataFrame:
        return decode_messages(fresh, keep=("value", "place"))


def land_feed(messages: DataFrame, target: str, checkpoint: str) -> None:
    """Land every message arrived under the Parquet folder ``target``."""
    run_available(messages.writeStream.foreachBatch(RawMessageLog(target)), checkpoint)


def read_landed_feed(spark: SparkSession, target: str) -> DataFrame:
    return spark.read.parquet(target).select(*RAW_FEED_COLUMNS)


def land_distinct_messages(messages: DataFrame, target: str, checkpoint: str) -> None:
    """Land the decoded distinct messages of everything arrived under ``target``."""
    run_available(messages.writeStream.foreachBatch(DistinctMessageLog(target)), checkpoint)


def read_distinct_messages(spark: SparkSession, target: str) -> DataFrame:
    """The landed distinct messages: the eight decoded fields and the record time."""
    return spark.read.parquet(target).drop("value", "place", "batch_id")
