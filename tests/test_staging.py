"""Staging keeps values as text: integers as digits, doubles as text that parses back exactly."""

import tempfile

import pytest
from pyspark.sql import functions as F

from playmart.schemas import EVENT_STAGE_COLUMNS, SONG_STAGE_COLUMNS
from playmart.sources import staging, tables
from tests.helpers import data_dir, normalized


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_event_staging_round_trip(spark, sf):
    folder = data_dir(sf)
    raw = staging.under_prefix(tables.listen_events(spark, folder), "log_data/2018/11/2018")
    stage = staging.stage_event_log(spark, folder)
    assert stage.columns == EVENT_STAGE_COLUMNS
    assert all(t == "string" for _, t in stage.dtypes)
    assert stage.count() == raw.count()
    bad = raw.where(
        ~F.col("length").cast("string").cast("double").eqNullSafe(F.col("length"))
        | ~F.col("registration").cast("string").cast("double").eqNullSafe(F.col("registration"))
        | ~F.col("ts").cast("string").rlike("^-?[0-9]+$")
        | ~F.col("itemInSession").cast("string").rlike("^-?[0-9]+$"))
    assert bad.count() == 0
    assert stage.where(F.col("userId") == "").count() == raw.where(F.col("userId") == "").count()


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_song_staging_round_trip(spark, sf):
    folder = data_dir(sf)
    raw = tables.song_catalog(spark, folder)
    stage = staging.stage_song_catalog(spark, folder)
    assert stage.columns == SONG_STAGE_COLUMNS
    assert stage.count() == raw.count()
    bad = raw.where(~F.col("duration").cast("string").cast("double").eqNullSafe(F.col("duration"))
                    | ~F.col("artist_latitude").cast("string").cast("double").eqNullSafe(F.col("artist_latitude"))
                    | ~F.col("year").cast("string").rlike("^-?[0-9]+$"))
    assert bad.count() == 0
    assert stage.where(F.col("artist_location") == "").count() == raw.where(F.col("artist_location") == "").count()


def test_staging_tables_are_stored(spark):
    folder, warehouse = data_dir("sf0.001"), tempfile.mkdtemp(prefix="staging-", dir="/tmp")
    for job, rows, name in ((staging.store_event_log, staging.stage_event_log, "event_stage"),
                            (staging.store_song_catalog, staging.stage_song_catalog, "song_stage")):
        for _ in range(2):  # storing again replaces the rows
            job(spark, folder, warehouse)
        assert normalized(spark.read.parquet(f"{warehouse}/{name}").collect()) == normalized(rows(spark, folder).collect())
