"""Read the raw input tables stored as Parquet, one folder or file per table.

A data folder holds ``listen_events``, ``song_catalog``, ``log_lines`` and
``bucket_objects`` as ``<name>.parquet``. Reads are lazy, so filters and column
selections later in a plan reach the Parquet scan.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

RAW_TABLES = ("listen_events", "song_catalog", "log_lines", "bucket_objects")

# Bytes of a file that one task reads. Events take about 25 bytes each in Parquet and many times that in memory.
TASK_BYTES = "8m"


def read_in_small_tasks(spark: SparkSession, path: str, schema: StructType | None = None) -> DataFrame:
    """The Parquet rows at ``path``, a few hundred thousand to a task however large the table is.

    Repeated text makes the files small, so a task of Spark's usual size holds millions of rows.
    Grouping them or pairing them with songs then fills its memory and spills to disk. The limit
    is a session setting. To hold for this table alone, it is set in a session of its own, which
    hands the table over as a view.
    """
    reader = spark.newSession()
    for key, value in spark.conf.getAll.items():
        if spark.conf.isModifiable(key):
            reader.conf.set(key, value)
    reader.conf.set("spark.sql.files.maxPartitionBytes", TASK_BYTES)
    view = f"rows_{uuid.uuid4().hex}"
    (reader.read if schema is None else reader.read.schema(schema)).parquet(path).createGlobalTempView(view)
    rows = spark.table(f"{spark.conf.get('spark.sql.globalTempDatabase', 'global_temp')}.{view}")
    spark.catalog.dropGlobalTempView(view)
    return rows


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return read_in_small_tasks(spark, table_path(data_dir, name))


def listen_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "listen_events")


def song_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "song_catalog")


def log_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "log_lines")


def bucket_objects(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "bucket_objects")
