"""Session settings and scratch locations shared by all jobs."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

UTC = "UTC"


# Settings recommended for large clusters. Adaptive execution coalesces small
# shuffle partitions, splits skewed ones in joins and picks broadcast joins from
# measured sizes; the rest size shuffle and scan partitions so that a task
# holds a few hundred megabytes.
CLUSTER_SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256m",
    "spark.sql.shuffle.partitions": "4000",
    "spark.sql.files.maxPartitionBytes": "256m",
    "spark.sql.session.timeZone": UTC,
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def ensure_utc(spark: SparkSession) -> SparkSession:
    """Pin the session time zone to UTC.

    Trade dates, hours and minutes are UTC calendar units, and the text form
    of ``last_trade_time`` is parsed against an explicit zone, so every job
    runs with a UTC session clock.
    """
    if spark.conf.get("spark.sql.session.timeZone") != UTC:
        spark.conf.set("spark.sql.session.timeZone", UTC)
    return spark


def shared_root(spark: SparkSession) -> str:
    """Folder for checkpoints and materialised tables.

    Uses ``spark.checkpoint.dir`` as set on the cluster (it must be a shared
    file system such as HDFS or an object store). Only a local-mode session
    without the setting falls back to a fresh folder of its own, which is
    then also registered as the checkpoint directory.
    """
    sc = spark.sparkContext
    base = sc.getConf().get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if base:
        return base.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a shared folder "
            "(HDFS, S3, ...) so that checkpoints survive executor loss"
        )
    base = tempfile.mkdtemp(prefix="ticksmith-")
    sc.setCheckpointDir(base)
    return base


def run_path(spark: SparkSession, label: str) -> str:
    """A new, unique folder under the shared root for one run of one job."""
    return f"{shared_root(spark)}/{label}-{uuid.uuid4().hex[:12]}"


# Namespace of the tick tables the jobs create.
TICKS_DB = "ticks"


def database_location(spark: SparkSession, database: str = TICKS_DB) -> str:
    """Folder of a namespace created by the jobs, under the shared root."""
    return f"{shared_root(spark)}/{database}.db"


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"
