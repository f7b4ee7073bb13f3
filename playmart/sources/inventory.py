"""The object store listing: which raw files exist, what they hold, what is new.

Record counts come from one grouped count per source table, unioned and summed
per file, then joined to the listing; no file is opened one at a time.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playmart.sources import tables


def record_files(objects: DataFrame, prefix: str) -> DataFrame:
    """Listed keys under ``prefix`` that are files, not folder markers."""
    return objects.where(F.col("object_key").startswith(prefix) & ~F.col("object_key").endswith("/"))


def records_per_file(events: DataFrame, songs: DataFrame, lines: DataFrame) -> DataFrame:
    """Records per source file: event rows, song rows and non-blank raw lines."""
    parts = [
        events.groupBy("source_file").agg(F.count(F.lit(1)).alias("n")),
        songs.groupBy("source_file").agg(F.count(F.lit(1)).alias("n")),
        lines.where(F.col("line").rlike(r"\S")).groupBy("source_file").agg(F.count(F.lit(1)).alias("n")),
    ]
    stacked = parts[0].unionByName(parts[1]).unionByName(parts[2])
    return stacked.groupBy("source_file").agg(F.sum("n").cast("bigint").alias("records"))


def file_inventory(objects: DataFrame, events: DataFrame, songs: DataFrame, lines: DataFrame,
                   prefix: str) -> DataFrame:
    """Files under a prefix with their size, upload time and record count (0 when none)."""
    files = record_files(objects, prefix).select("object_key", "size_bytes", "last_modified")
    counts = records_per_file(events, songs, lines)
    return (files.join(counts, files["object_key"] == counts["source_file"], "left")
            .select("object_key", "size_bytes", "last_modified",
                    F.coalesce(F.col("records"), F.lit(0)).cast("bigint").alias("records")))


def files_since(objects: DataFrame, prefix: str, since: dt.datetime | str) -> DataFrame:
    """Non-empty ``.json`` files under a prefix uploaded strictly after ``since``.

    ``since`` is an aware datetime or an ISO text with its offset, so the session
    time zone does not shift it.
    """
    bound = F.lit(since) if isinstance(since, dt.datetime) else F.lit(since).cast("timestamp")
    return (objects.where(F.col("object_key").startswith(prefix) & F.col("object_key").endswith(".json")
                          & (F.col("size_bytes") > 0) & (F.col("last_modified") > bound))
            .select("object_key", "last_modified", "size_bytes"))


def source_file_inventory(spark: SparkSession, data_dir: str, prefix: str = "log_data/") -> DataFrame:
    """Raw files under ``prefix`` with size, upload time and records."""
    return file_inventory(tables.bucket_objects(spark, data_dir), tables.listen_events(spark, data_dir),
                          tables.song_catalog(spark, data_dir), tables.log_lines(spark, data_dir), prefix)


SOURCE_FILE_INVENTORY_SQL = """
WITH n AS (
  SELECT source_file, count(*) AS n FROM listen_events GROUP BY source_file
  UNION ALL SELECT source_file, count(*) FROM song_catalog GROUP BY source_file
  UNION ALL SELECT source_file, count(*) FROM log_lines WHERE regexp_matches(line, '\\S') GROUP BY source_file),
c AS (SELECT source_file, CAST(sum(n) AS BIGINT) AS records FROM n GROUP BY source_file)
SELECT o.object_key, o.size_bytes, timezone('UTC', o.last_modified) AS last_modified,
       CAST(coalesce(c.records, 0) AS BIGINT) AS records
FROM bucket_objects o LEFT JOIN c ON o.object_key = c.source_file
WHERE starts_with(o.object_key, 'log_data/') AND NOT ends_with(o.object_key, '/')
"""


def new_files_since(spark: SparkSession, data_dir: str, prefix: str = "log_data/2018/",
                    since: str = "2018-12-01T00:00:00Z") -> DataFrame:
    """Record files a next incremental run must load."""
    return files_since(tables.bucket_objects(spark, data_dir), prefix, since)


NEW_FILES_SINCE_SQL = """
SELECT object_key, timezone('UTC', last_modified) AS last_modified, size_bytes FROM bucket_objects
WHERE starts_with(object_key, 'log_data/2018/') AND ends_with(object_key, '.json') AND size_bytes > 0
  AND last_modified > TIMESTAMPTZ '2018-12-01 00:00:00+00'
"""
