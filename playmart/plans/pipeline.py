"""The whole load: stage both sources, build and store the star tables, report counts.

Staging tables are written once and the star tables are built from the stored
staging rows, so each raw source is scanned once however many tables read it.
Tables that don't need each other are written side by side. Every table
replaces its earlier rows with its rules checked in flight, so a
rerun, or a run after one that stopped partway, leaves the same tables and
never appends twice.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playmart.operators.aggregates import count_rows
from playmart.plans import star
from playmart.schemas import (
    ALL_TABLES,
    DIM_ARTIST,
    DIM_SONG,
    DIM_TIME,
    DIM_USER,
    EVENT_STAGE,
    FACT_SONGPLAY,
    SONG_STAGE,
    TableSpec,
)
from playmart.session import work_dir
from playmart.sources import json_files, staging, tables
from playmart.sources.warehouse import guarded, sorted_for_storage, write_table

# Star tables with their builders; the fact builder already returns storage order.
STAR_BUILDS = [
    (FACT_SONGPLAY, lambda ev, so: star.fact_songplay_in_time_order(ev, so), False),
    (DIM_USER, lambda ev, so: star.dim_user(ev), True),
    (DIM_SONG, lambda ev, so: star.dim_song(so), True),
    (DIM_ARTIST, lambda ev, so: star.dim_artist(ev, so), True),
    (DIM_TIME, lambda ev, so: star.dim_time(ev), True),
]


def _write_side_by_side(warehouse: str, rows: list[tuple[TableSpec, DataFrame, bool]]) -> None:
    """Write tables at the same time, so that the last tasks of one don't keep the cluster waiting."""
    with ThreadPoolExecutor(len(rows)) as pool:
        jobs = [pool.submit(write_table, df, spec, f"{warehouse}/{spec.name}", sort=sort) for spec, df, sort in rows]
    for job in jobs:
        job.result()


def run_pipeline(spark: SparkSession, stage_events: DataFrame, stage_songs: DataFrame,
                 warehouse: str) -> DataFrame:
    """Store staging and star tables below ``warehouse``; return (table_name, row_count).

    Row counts are read from the stored tables (Parquet footers answer them).
    """
    _write_side_by_side(warehouse, [(EVENT_STAGE, stage_events, False), (SONG_STAGE, stage_songs, False)])
    ev = tables.read_in_small_tasks(spark, f"{warehouse}/{EVENT_STAGE.name}")
    so = tables.read_in_small_tasks(spark, f"{warehouse}/{SONG_STAGE.name}")
    _write_side_by_side(warehouse, [(spec, build(ev, so), sort) for spec, build, sort in STAR_BUILDS])
    return row_counts(spark, warehouse, [t.name for t in ALL_TABLES])


def row_counts(spark: SparkSession, warehouse: str, names: list[str]) -> DataFrame:
    """Stored rows per table."""
    parts = [count_rows(spark.read.parquet(f"{warehouse}/{n}"), "row_count")
             .select(F.lit(n).alias("table_name"), "row_count") for n in names]
    return reduce(lambda a, b: a.unionByName(b), parts)


def run_pipeline_from_files(spark: SparkSession, event_prefix: str, song_path: str, warehouse: str,
                            json_paths: list[str] | None = None) -> DataFrame:
    """Raw JSON to stored tables in one call.

    ``event_prefix`` selects the event log files by path prefix (it may end
    inside a file name); ``song_path`` is the root of the song files, read at
    any folder depth; ``json_paths`` optionally maps event fields to columns.
    """
    events = json_files.load_json_mapped(spark, event_prefix + "*", json_paths)
    songs = json_files.load_json_auto(spark, song_path)
    return run_pipeline(spark, events, songs, warehouse)


def load_raw_warehouse(spark: SparkSession, files: str, warehouse: str,
                       prefix: str = "log_data/", songs: str = "song_data") -> DataFrame:
    """Load the raw JSON files below ``files`` into the tables below ``warehouse``, replacing their rows."""
    return run_pipeline_from_files(spark, f"{files}/{prefix}", f"{files}/{songs}", warehouse)


def run_star_etl(spark: SparkSession, data_dir: str, warehouse: str | None = None) -> DataFrame:
    """Run the whole load over the raw tables, into the lasting folder ``warehouse`` or a fresh one."""
    return run_pipeline(spark, staging.stage_events(tables.listen_events(spark, data_dir)),
                        staging.stage_songs(tables.song_catalog(spark, data_dir)),
                        warehouse or work_dir(spark, "warehouse"))


RUN_STAR_ETL_SQL = f"""
SELECT 'event_stage' AS table_name, count(*) AS row_count FROM listen_events
  WHERE starts_with(source_file, 'log_data/2018/11/2018')
UNION ALL SELECT 'song_stage', count(*) FROM song_catalog
UNION ALL SELECT 'fact_songplay', count(*) FROM ({star.FACT_SONGPLAY_SQL})
UNION ALL SELECT 'dim_user', count(*) FROM ({star.DIM_USER_SQL})
UNION ALL SELECT 'dim_song', count(*) FROM ({star.DIM_SONG_SQL})
UNION ALL SELECT 'dim_artist', count(*) FROM ({star.DIM_ARTIST_SQL})
UNION ALL SELECT 'dim_time', count(*) FROM ({star.DIM_TIME_SQL})
"""


def store_star_bucketed(spark: SparkSession, stage_events: DataFrame, stage_songs: DataFrame,
                        namespace: str, location: str, buckets: int = 64) -> None:
    """Store the fact and the time dimension as catalog tables bucketed on the time key.

    Both tables are hashed into the same number of buckets on the same bigint key
    and sorted within each bucket, so joining them on ``start_time = time_key``
    needs no shuffle and no sort on either side. The other dimensions are
    stored sorted by their keys. Existing tables of these names are replaced.
    """
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{namespace}` LOCATION '{location}'")
    # Tables bucketed for the time join, with their bucket key; the rest are range-sorted.
    bucket_keys = {FACT_SONGPLAY.name: "start_time", DIM_TIME.name: "time_key"}
    builds = [(FACT_SONGPLAY, star.fact_songplay(stage_events, stage_songs)),
              (DIM_USER, star.dim_user(stage_events)), (DIM_SONG, star.dim_song(stage_songs)),
              (DIM_ARTIST, star.dim_artist(stage_events, stage_songs)), (DIM_TIME, star.dim_time(stage_events))]
    for spec, df in builds:
        rows = guarded(df, spec)
        key = bucket_keys.get(spec.name)
        if key is None:
            writer = sorted_for_storage(rows, spec.sort_key).write
        else:
            writer = rows.write.bucketBy(buckets, key).sortBy(key)
        (writer.mode("overwrite").option("path", f"{location}/{spec.name}")
         .saveAsTable(f"`{namespace}`.`{spec.name}`"))


def plays_by_weekday_flag_from_tables(spark: SparkSession, namespace: str) -> DataFrame:
    """The dashboard query over stored star tables: fact rows, listeners, songs per (weekday, hour)."""
    fact = spark.table(f"`{namespace}`.`{FACT_SONGPLAY.name}`")
    time = spark.table(f"`{namespace}`.`{DIM_TIME.name}`")
    return (fact.join(time, fact["start_time"] == time["time_key"])
            .groupBy("weekday", "hour")
            .agg(F.count(F.lit(1)).alias("fact_rows"), F.count_distinct("user_id").alias("users"),
                 F.count_distinct("song_id").alias("songs")))


def create_warehouse(spark: SparkSession, namespace: str, location: str) -> DataFrame:
    """Create the namespace and the seven empty, typed tables at ``location``.

    Existing tables are replaced and lose their rows. Returns each table's columns and types as
    the catalog reports them.
    """
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{namespace}` LOCATION '{location}'")
    for spec in ALL_TABLES:
        spark.sql(f"DROP TABLE IF EXISTS `{namespace}`.`{spec.name}`")
        cols = ", ".join(f"`{c}` {t.simpleString()}" for c, t in spec.columns)
        spark.sql(f"CREATE TABLE `{namespace}`.`{spec.name}` ({cols}) USING parquet "
                  f"LOCATION '{location}/{spec.name}'")
        # The tables are external, so dropping one leaves its files; an empty overwrite clears them.
        table = f"`{namespace}`.`{spec.name}`"
        spark.createDataFrame([], spark.table(table).schema).write.insertInto(table, overwrite=True)
    rows = [(spec.name, i + 1, c.name, c.dataType)
            for spec in ALL_TABLES
            for i, c in enumerate(spark.catalog.listColumns(spec.name, namespace))]
    return spark.createDataFrame(rows, "table_name string, position int, column_name string, data_type string")
