"""Late rows count, refused loads leave what was stored, and a new warehouse is empty."""

import tempfile

import pytest
from pyspark.sql import functions as F

from playmart.plans import incoming, pipeline
from playmart.schemas import DIM_SONG, LISTEN_EVENTS_SCHEMA, SONG_STAGE
from playmart.sources.warehouse import insert_into, reload_table, replace_rows, stored_rows

KEY = "log_data/2018/11/2018-11-{:02d}-events-000.json"


def event(spark, day: int, file_day: int, session: int):
    """One made-up play."""
    values = {"artist": "A", "song": "S", "page": "NextSong", "userId": "7", "level": "free", "sessionId": session,
              "ts": 1_541_030_400_000 + day * 86_400_000, "source_file": KEY.format(file_day)}
    return spark.createDataFrame([tuple(values.get(f.name) for f in LISTEN_EVENTS_SCHEMA.fields)], LISTEN_EVENTS_SCHEMA)


def test_a_refused_reload_keeps_the_stored_rows(spark):
    root = tempfile.mkdtemp(prefix="refused-", dir="/tmp")
    columns = ", ".join(f"{c} {t.simpleString()}" for c, t in DIM_SONG.columns)
    good = [tuple("1" if t.simpleString() == "string" else None for _, t in DIM_SONG.columns)]
    required = set(DIM_SONG.not_null)
    row = tuple(v if v is not None or c not in required else 1 for v, (c, _) in zip(good[0], DIM_SONG.columns))
    bad = tuple(None if c in required else v for v, (c, _) in zip(row, DIM_SONG.columns))
    reload_table(spark.createDataFrame([row], columns), DIM_SONG, f"{root}/songs")
    spark.createDataFrame([row, bad], columns).write.parquet(f"{root}/given")
    with pytest.raises(Exception, match="NOT NULL violated"):
        reload_table(spark.read.parquet(f"{root}/given"), DIM_SONG, f"{root}/songs")
    assert spark.read.parquet(f"{root}/songs").count() == 1
    assert stored_rows(spark, f"{root}/nothing") is None


def test_a_reload_computes_its_rows_once_and_may_read_the_table_itself(spark):
    path = f"{tempfile.mkdtemp(prefix='reload-', dir='/tmp')}/numbers"
    replace_rows(spark.range(5), path)
    computed = spark.sparkContext.accumulator(0)

    def count(batches):
        for batch in batches:
            computed.add(len(batch))
            yield batch

    replace_rows(spark.read.parquet(path).mapInPandas(count, "id long").where("id > 1"), path)
    assert sorted(r.id for r in spark.read.parquet(path).collect()) == [2, 3, 4] and computed.value == 5
    replace_rows(spark.range(1), path)
    # The spare copy beside the table is no part of the folder that holds both.
    assert [r.id for r in spark.read.option("recursiveFileLookup", True).parquet(path.rpartition("/")[0]).collect()] == [0]


def test_strict_loads_refuse_plays_that_break_a_rule(spark):
    # Made-up log lines; the second play has a space in its user id.
    line = '{{"page":"NextSong","userId":"{}","ts":1,"itemInSession":1,"level":"free","artist":"A","song":"S"}}'
    lines = spark.createDataFrame([("f", 1, line.format("26")), ("f", 2, line.format(" 26"))], "source_file string, line_no long, line string")
    song = {"artist_id": "AR", "artist_name": "A", "song_id": "SO", "title": "S"}
    songs = spark.createDataFrame([tuple(song.get(c) for c in SONG_STAGE.column_names)], ", ".join(f"{c} string" for c in SONG_STAGE.column_names))
    root = tempfile.mkdtemp(prefix="strict-", dir="/tmp")
    with pytest.raises(ValueError, match="userId.*1"):
        incoming.load_incoming_lines(spark, lines, songs, root, quarantine=False)
    assert stored_rows(spark, f"{root}/fact_songplay") is None
    assert incoming.load_incoming_lines(spark, lines, songs, root).count() == 1
    assert incoming.load_incoming_lines(spark, lines.where("line_no = 1"), songs, root, quarantine=False).count() == 1


def test_create_warehouse_again_empties_it(spark):
    location = tempfile.mkdtemp(prefix="reset-", dir="/tmp")
    pipeline.create_warehouse(spark, "playmart_reset", location)
    rows = spark.range(1).select(*[F.lit("1").cast(t).alias(c) for c, t in DIM_SONG.columns])
    insert_into(rows, DIM_SONG, "playmart_reset.dim_song")
    assert spark.table("playmart_reset.dim_song").count() == 1
    pipeline.create_warehouse(spark, "playmart_reset", location)
    assert spark.table("playmart_reset.dim_song").count() == 0
