"""Stage parsed events and song records as all-text rows.

The staging tables keep every raw value as text, exactly as the load received it;
types are applied only when the star tables are built. Rows of typed tables that
were parsed from the JSON files (such as ``listen_events``) become staging rows
by casting each column to text, which keeps integers as base-10 digits and
doubles as decimal text that parses back to the same value.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playmart.schemas import (
    EVENT_STAGE,
    EVENT_STAGE_COLUMNS,
    MONTH_PREFIX,
    SONG_STAGE,
    SONG_STAGE_COLUMNS,
    TableSpec,
)
from playmart.session import work_dir
from playmart.sources import tables
from playmart.sources.warehouse import write_table


def under_prefix(df: DataFrame, prefix: str, column: str = "source_file") -> DataFrame:
    """Keep rows whose source object key starts with ``prefix``.

    The prefix may end inside a file name (``log_data/2018/11/2018`` skips the
    undated ``other-events`` files). The predicate is pushed to the Parquet scan.
    """
    return df.where(F.col(column).startswith(prefix))


def as_text(df: DataFrame, columns: list[str]) -> DataFrame:
    """Select ``columns`` in order, each cast to text."""
    return df.select(*[F.col(c).cast("string").alias(c) for c in columns])


def stage_events(events: DataFrame, prefix: str | None = MONTH_PREFIX) -> DataFrame:
    """Event staging rows: the 18 event columns as text, for files under ``prefix``."""
    if prefix is not None:
        events = under_prefix(events, prefix)
    return as_text(events, EVENT_STAGE_COLUMNS)


def stage_songs(songs: DataFrame) -> DataFrame:
    """Song staging rows: the 10 song columns as text, every record kept."""
    return as_text(songs, SONG_STAGE_COLUMNS)


def stage_event_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """The dated files of the loaded month as event staging rows."""
    return stage_events(tables.listen_events(spark, data_dir))


def stage_song_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every catalog record as a song staging row."""
    return stage_songs(tables.song_catalog(spark, data_dir))


def _stored(rows: DataFrame, spec: TableSpec, warehouse: str | None) -> DataFrame:
    path = f"{warehouse or work_dir(rows.sparkSession, 'staging')}/{spec.name}"
    write_table(rows, spec, path, sort=False)
    return rows.sparkSession.read.parquet(path)


def store_event_log(spark: SparkSession, data_dir: str, warehouse: str | None = None) -> DataFrame:
    """Store the month's events as the event staging table, below ``warehouse`` if given, and read it back."""
    return _stored(stage_event_log(spark, data_dir), EVENT_STAGE, warehouse)


def store_song_catalog(spark: SparkSession, data_dir: str, warehouse: str | None = None) -> DataFrame:
    """Store all catalog records as the song staging table, below ``warehouse`` if given, and read it back."""
    return _stored(stage_song_catalog(spark, data_dir), SONG_STAGE, warehouse)
