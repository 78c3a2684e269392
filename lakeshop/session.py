"""Session helpers: a tuned local session and the shared checkpoint folder."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark import SparkConf
from pyspark.sql import SparkSession

# Settings every job assumes: UTC wall clock, adaptive execution (coalescing
# small shuffle partitions, splitting skewed join partitions at run time).
SESSION_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def local_session(cores: int = 8, shuffle_partitions: int | None = None, app: str = "lakeshop") -> SparkSession:
    """A single-machine session with the library's settings, for tests and local runs."""
    builder = SparkSession.builder.master(f"local[{cores}]").appName(app)
    for key, value in SESSION_DEFAULTS.items():
        builder = builder.config(key, value)
    builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions or cores))
    builder = builder.config("spark.driver.memory", os.environ.get("LAKESHOP_DRIVER_MEMORY", "16g"))
    if not SparkConf().get("spark.checkpoint.dir", None):  # it cannot be set once the session runs
        builder = builder.config("spark.checkpoint.dir", tempfile.mkdtemp(prefix="lakeshop-checkpoints-"))
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    ensure_checkpoint_dir(spark)
    return spark


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Return the cluster's shared checkpoint folder, registering it with the context.

    The folder comes from the session setting `spark.checkpoint.dir`.  Only a
    local-mode session without that setting gets a fresh private folder; on a
    cluster a missing setting is an error, because a machine-local folder is
    not visible to the executors.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir", None)
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a shared folder before running iterative jobs")
        configured = tempfile.mkdtemp(prefix="lakeshop-checkpoints-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def scratch_path(spark: SparkSession, name: str) -> str:
    """A new, unique folder under the shared checkpoint folder for one run's files."""
    root = spark.conf.get("spark.checkpoint.dir", None) or ensure_checkpoint_dir(spark)
    root = spark.conf.get("spark.checkpoint.dir", None) or root
    return f"{root.rstrip('/')}/lakeshop-{name}-{uuid.uuid4().hex}"


MIB = 1 << 20


def scale_settings(input_bytes: int, target_partition_bytes: int = 256 * MIB, max_partitions: int = 100_000) -> dict[str, str]:
    """Session settings sized for a run reading `input_bytes`.

    Shuffles start with enough partitions for about `target_partition_bytes`
    each, which adaptive execution then coalesces or splits (skewed join
    partitions are split at five times the median).  Scans split files into
    the same size, so a task's input fits comfortably in executor memory.
    The broadcast limit stays fixed: only tables measured under it are
    broadcast, however large the input grows.  Streams keep their state on
    disk instead of in memory.
    """
    partitions = max(1, min(max_partitions, -(-input_bytes // target_partition_bytes)))
    return {
        "spark.sql.shuffle.partitions": str(partitions),
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(target_partition_bytes),
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "5",
        "spark.sql.files.maxPartitionBytes": str(target_partition_bytes),
        "spark.sql.autoBroadcastJoinThreshold": str(64 * MIB),
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    }


def apply_settings(spark: SparkSession, settings: dict[str, str]) -> None:
    """Set runtime SQL settings on a session."""
    for key, value in settings.items():
        spark.conf.set(key, value)


def use_utc(spark: SparkSession) -> None:
    """Compute calendar fields (days, months, date keys) in UTC, as every table's times are UTC instants."""
    if spark.conf.get("spark.sql.session.timeZone", None) != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")
