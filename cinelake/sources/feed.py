"""The critic-review message feed: publishing rows as messages and reading them as a stream.

On a cluster the feed is a message topic. The same envelope (``value`` bytes plus a
record ``timestamp``) can also travel as message files in a lake folder, which a file
stream reads in arrival order; both readers give the columns the decoders expect.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinelake.schemas import CRITIC_FIELDS, CRITIC_MESSAGES


def message_values(critic_reviews: DataFrame) -> DataFrame:
    """One JSON object per critic review, with the eight fields as strings and NULL as ''."""
    fields = [F.coalesce(F.col(name), F.lit("")).alias(name) for name in CRITIC_FIELDS]
    return critic_reviews.select(F.to_json(F.struct(*fields)).alias("value"))


def publish_message_files(critic_reviews: DataFrame, folder: str) -> None:
    """Write one message per row to ``folder``, each stamped with the time it was sent.

    Every write adds new files, which a file stream on ``folder`` picks up as a new arrival.
    """
    messages = message_values(critic_reviews).select(
        F.col("value").cast("binary").alias("value"), F.current_timestamp().alias("timestamp")
    )
    messages.write.mode("append").parquet(folder)


def publish_to_topic(critic_reviews: DataFrame, bootstrap_servers: str, topic: str) -> None:
    """Send one message per row to a message topic (needs Spark's Kafka connector).

    The broker stamps each record with its creation time.
    """
    (
        message_values(critic_reviews)
        .write.format("kafka")
        .option("kafka.bootstrap.servers", bootstrap_servers)
        .option("topic", topic)
        .save()
    )


# Message files one micro-batch takes, so that a backlog is worked off in bounded portions.
FILES_PER_BATCH = 1000


def read_message_files(spark: SparkSession, folder: str, max_files_per_trigger: int = FILES_PER_BATCH) -> DataFrame:
    """Stream the messages stored as Parquet files in ``folder``, new files first seen first."""
    return (
        spark.readStream.schema(CRITIC_MESSAGES).option("maxFilesPerTrigger", str(max_files_per_trigger)).parquet(folder)
    )


def read_message_table(spark: SparkSession, path: str) -> DataFrame:
    """Stream a message table, be it one Parquet file or a folder of part files.

    A file stream takes no single file as its path, but it does take a pattern that matches it.
    """
    return read_message_files(spark, f"{path[:-1]}[{path[-1]}]")


def topic_options(bootstrap_servers: str, topic: str, starting_offsets: str = "earliest",
                  max_offsets_per_trigger: int = 10_000_000, min_partitions: int | None = None) -> dict[str, str]:
    """Options of a topic subscription. A micro-batch takes at most ``max_offsets_per_trigger`` messages;
    with ``min_partitions`` a topic of few partitions is still read by that many tasks."""
    options = {
        "kafka.bootstrap.servers": bootstrap_servers,
        "subscribe": topic,
        "startingOffsets": starting_offsets,
        "maxOffsetsPerTrigger": str(max_offsets_per_trigger),
    }
    return options | ({"minPartitions": str(min_partitions)} if min_partitions else {})


def read_topic(spark: SparkSession, bootstrap_servers: str, topic: str, **limits) -> DataFrame:
    """Stream a message topic (needs Spark's Kafka connector); columns match the message files.
    ``limits`` are those of :func:`topic_options`; by default every core gets its own offset range."""
    limits.setdefault("min_partitions", spark.sparkContext.defaultParallelism)
    return spark.readStream.format("kafka").options(**topic_options(bootstrap_servers, topic, **limits)).load()
