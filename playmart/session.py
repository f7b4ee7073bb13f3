"""Session settings and the shared work folder.

``build_session`` is a convenience for scripts and tests; jobs never create a
session themselves. ``work_dir`` returns the shared folder that the cluster names
in ``spark.checkpoint.dir``: jobs that write tables, checkpoints or streaming
state put them below it so that a lost executor or a restarted driver finds them
again. Jobs never fall back to a machine-local folder.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

# Settings the jobs are designed for:
# - adaptive execution re-plans at runtime: it starts from many shuffle partitions
#   and coalesces them to the advisory size, splits skewed join partitions, and
#   switches to broadcast joins when a side turns out small;
# - ANSI casts make bad text fail loudly instead of turning into NULL;
# - streaming state lives in RocksDB with changelog checkpoints, so state larger
#   than executor memory spills to local disk and checkpoints stay incremental.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256MB",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "4",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "256MB",
    # Split skewed joins even where the split costs an extra shuffle (a join
    # feeding an aggregation, as in most reports).
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.files.maxPartitionBytes": "256MB",
    "spark.sql.ansi.enabled": "true",
    "spark.sql.parquet.filterPushdown": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

# Cluster only: start shuffles wide so adaptive execution can coalesce them to the
# advisory size; on a local master this would only add per-block overhead.
CLUSTER_CONF = {
    "spark.sql.adaptive.coalescePartitions.initialPartitionNum": "4000",
}


def build_session(master: str | None = None, app_name: str = "playmart",
                  extra: dict[str, str] | None = None) -> SparkSession:
    """Create or reuse a session with the recommended settings."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **(extra or {})}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    if not spark.sparkContext.master.startswith("local"):
        for key, value in CLUSTER_CONF.items():
            if key not in (extra or {}):
                spark.conf.set(key, value)
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Raises when the setting is missing: a job must not silently write its state to
    a folder that only one machine can see.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError("spark.checkpoint.dir is not set; jobs that store tables or "
                           "state need a shared folder")
    return root.rstrip("/")


def work_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh folder below the shared checkpoint folder for one run of one job."""
    return f"{checkpoint_root(spark)}/playmart/{purpose}/{uuid.uuid4().hex}"
