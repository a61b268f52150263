"""Session settings and the shared work folder.

Reports rely on adaptive execution: it coalesces small shuffle partitions, turns a
sort-merge join into a broadcast join only after measuring the smaller side (planning-time
broadcasts from size estimates are switched off), and splits skewed join partitions.
Work folders (zones, checkpoints, report tables) live under the cluster's shared
checkpoint folder, never on one machine's local disk.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

RECOMMENDED_CONF = {
    # Stream state lives in RocksDB on local executor disk, with changes logged to the
    # checkpoint, so large running counts neither fill the JVM heap nor are lost with an
    # executor.
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Broadcast a join side only after measuring it: planning-time estimates come from
    # compressed file sizes and can be several times too small, so they decide nothing;
    # adaptive execution broadcasts a side whose shuffle output proved under 64 MB.
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": str(64 << 20),
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(128 << 20),
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.files.maxPartitionBytes": str(128 << 20),
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
}


# Shuffle input each reduce task should handle before adaptive execution merges
# partitions; small enough to sort in memory on a typical 4-8 GB executor core share.
SHUFFLE_BYTES_PER_PARTITION = 256 << 20


def shuffle_partitions_for(shuffle_bytes: int, total_cores: int) -> int:
    """Shuffle partitions for jobs whose largest shuffle writes ``shuffle_bytes``: enough that
    each partition stays near ``SHUFFLE_BYTES_PER_PARTITION`` (so sorts and hash tables fit
    without heavy spill), and at least two waves of the cluster's cores.

    The largest shuffles here are the per-review reports sorted for presentation, about
    the size of the review columns they carry; aggregations shuffle far less after their
    map-side combine. Adaptive execution coalesces what turns out smaller, so erring high
    is cheap."""
    by_size = -(-shuffle_bytes // SHUFFLE_BYTES_PER_PARTITION)
    return max(2 * total_cores, by_size)


def create_session(
    app_name: str = "cinelake",
    master: str | None = None,
    conf: dict[str, str] | None = None,
    shuffle_bytes: int | None = None,
    total_cores: int | None = None,
) -> SparkSession:
    """Build (or reuse) a session with the settings the reports are tuned for.

    Given the expected largest shuffle and the cluster's cores, the shuffle partition count is
    sized by :func:`shuffle_partitions_for`; set it before a stream first starts, because a
    stream keeps the count its checkpoint was created with.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    sized = {}
    if shuffle_bytes is not None and total_cores:
        sized["spark.sql.shuffle.partitions"] = str(shuffle_partitions_for(shuffle_bytes, total_cores))
    for key, value in {**RECOMMENDED_CONF, **sized, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_root(spark: SparkSession) -> str:
    """The folder the cluster shares for checkpoints, read from ``spark.checkpoint.dir``.

    A local session without that setting gets a fresh temporary folder, which then also
    becomes its checkpoint folder. A cluster session without it is an error: a folder on
    one machine's disk would vanish with that machine.
    """
    sc = spark.sparkContext
    root = sc.getConf().get("spark.checkpoint.dir", None)
    if not root:
        current = sc.getCheckpointDir()
        if current:
            root = current
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder every executor can reach")
        root = tempfile.mkdtemp(prefix="cinelake-")
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def work_folder(spark: SparkSession, purpose: str) -> str:
    """A new, unique folder under the shared root for one run of one job."""
    return f"{shared_root(spark)}/cinelake/{purpose}-{uuid.uuid4().hex[:12]}"
