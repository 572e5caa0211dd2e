"""Spark session configuration and the shared checkpoint directory for intermediate results."""

import tempfile
import uuid
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # A single micro-batch generates more classes than the default codegen cache holds.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording the Python call site of each column expression takes longer than planning the query.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
}

# In local mode, spread small files across cores and avoid launching a Spark job for directory listing.
LOCAL_SETTINGS = {
    "spark.sql.files.openCostInBytes": "512k",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "256k",
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "4096",
    # Streaming queries run in their own sessions, which share generated code only if artifact isolation is disabled.
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.driver.defaultJavaOptions": (
        "-XX:+IgnoreUnrecognizedVMOptions -XX:+UseParallelGC -XX:+UseTransparentHugePages"
    ),
}

# Sorting rows takes about seven times their Parquet size in memory.
SORTED_SPLIT_BYTES = 24 * 2**20


def build_session(
    cores: int | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Return a configured session, in local mode if `cores` is given and otherwise using the spark-submit master."""
    builder = SparkSession.builder.appName("chandlery").config(map=SETTINGS)
    if cores:
        builder.master(f"local[{cores}]").config(
            map={**LOCAL_SETTINGS, "spark.sql.shuffle.partitions": cores}
        )
    return builder.config(map=dict(settings or {})).getOrCreate()


def with_small_splits(spark: SparkSession) -> SparkSession:
    """Return a new session with the settings of `spark` and input splits capped at `SORTED_SPLIT_BYTES`.

    Split size is a session-level setting, so changing it in place would affect concurrent jobs.
    """
    session = spark.newSession()
    for key, value in spark.conf.getAll.items() - session.conf.getAll.items():
        session.conf.set(key, value)
    key = "spark.sql.files.maxPartitionBytes"
    current_bytes = getattr(
        spark._jvm, "org.apache.spark.network.util.JavaUtils"
    ).byteStringAsBytes(spark.conf.get(key))
    session.conf.set(key, min(current_bytes, SORTED_SPLIT_BYTES))
    return session


def get_shared_dir(spark: SparkSession) -> str:
    """Return the folder that every executor can reach, named by `spark.checkpoint.dir`.

    Only a session on a single machine may do without the setting; it gets a temporary folder.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir is None:
        if not sc.master.startswith("local"):
            raise ValueError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="chandlery-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir


def new_scratch_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique path under the shared directory."""
    return f"{get_shared_dir(spark).rstrip('/')}/chandlery-{purpose}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint `rows` to the shared directory, so the result is computed once and survives executor loss."""
    get_shared_dir(rows.sparkSession)
    return rows.checkpoint()
