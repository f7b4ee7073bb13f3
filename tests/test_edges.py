"""Edge cases on small rows built here, the any-key join as a property, and plan shapes."""

import datetime as dt
import os
import tempfile

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from playmart.operators.joins import join_any_key
from playmart.plans import star
from playmart.schemas import EVENT_STAGE_COLUMNS, SONG_STAGE_COLUMNS
from tests.helpers import normalized

# Made-up catalog rows: two songs share a title, one record is repeated, one id is 'None'.
SONGS = [
    {"song_id": "SO1", "title": "One", "artist_id": "AR1", "artist_name": "Alpha", "artist_location": "Oslo",
     "artist_latitude": "59.91273", "artist_longitude": "10.74609", "duration": "218.935", "year": "2004"},
    {"song_id": "SO2", "title": "Two", "artist_id": "AR1", "artist_name": "Alpha", "artist_location": "Bergen",
     "duration": "1.005", "year": "0"},
    {"song_id": "SO3", "title": "One", "artist_id": "AR2", "artist_name": "Beta", "artist_location": "",
     "duration": "200", "year": "1999"},
    {"song_id": "SO3", "title": "One", "artist_id": "AR2", "artist_name": "Beta", "artist_location": "",
     "duration": "200", "year": "1999"},
    {"song_id": "None", "title": "Three", "artist_id": "AR3", "artist_name": "Gamma", "duration": "99.994",
     "year": "2010"},
]
# Made-up plays: a level change, a NULL artist, a match only on a 'None' song, no match, a non-play page.
EVENTS = [
    {"page": "NextSong", "userId": "80", "level": "free", "artist": "Alpha", "song": "One",
     "itemInSession": "0", "sessionId": "11", "ts": "1541106106796"},
    {"page": "NextSong", "userId": "80", "level": "paid", "artist": "Alpha", "song": "Two",
     "itemInSession": "0", "sessionId": "12", "ts": "1541203199999"},
    {"page": "NextSong", "userId": "7", "level": "free", "artist": None, "song": "Two",
     "itemInSession": "1", "sessionId": "13", "ts": "1541203200000"},
    {"page": "NextSong", "userId": "7", "level": "free", "artist": "Gamma", "song": "Three",
     "itemInSession": "2", "sessionId": "14", "ts": "1541289600000"},
    {"page": "NextSong", "userId": "7", "level": "free", "artist": "Nobody", "song": "Nothing",
     "itemInSession": "3", "sessionId": "15", "ts": "1546214400500"},
    {"page": "Home", "userId": "", "level": "free", "artist": "Beta", "song": "One",
     "itemInSession": "0", "sessionId": "16", "ts": "1546214401000"},
]


def _frame(spark, rows, columns):
    return spark.createDataFrame([tuple(r.get(c) for c in columns) for r in rows],
                                 ", ".join(f"`{c}` string" for c in columns))


@pytest.fixture(scope="module")
def stages(spark):
    return _frame(spark, EVENTS, EVENT_STAGE_COLUMNS), _frame(spark, SONGS, SONG_STAGE_COLUMNS)


def test_fact_rows(stages):
    ev, so = stages
    ids = sorted(r.songplay_id for r in star.fact_songplay(ev, so).collect())
    assert ids == sorted(["80SO10", "80SO10", "80SO20", "80SO20", "80SO30", "80SO30", "7SO21"])


def test_left_any_key_join(stages):
    ev, so = stages
    p = ev.where("page = 'NextSong'").select("userId", "artist", "song", "ts")
    s = so.select("song_id", "artist_name", "title")
    rows = join_any_key(p, s, [("artist", "artist_name"), ("song", "title")], how="left").collect()
    assert len(rows) == 9
    assert [r.ts for r in rows if r.song_id is None] == ["1546214400500"]


def test_dimensions(stages):
    ev, so = stages
    users = sorted((r.user_id, r.level) for r in star.dim_user(ev).collect())
    assert users == [(7, "free"), (80, "free"), (80, "paid")]
    songs = sorted((r.song_id, r.duration, r.year) for r in star.dim_song(so).collect())
    assert songs == [("None", 99.99, 2010), ("SO1", 218.94, 2004), ("SO2", 1.01, 0), ("SO3", 200.0, 1999)]
    artists = sorted((r.artist_id, r.location) for r in star.dim_artist(ev, so).collect())
    assert artists == [("AR1", "Bergen"), ("AR1", "Oslo"), ("AR3", None)]


def test_time_dimension(spark, stages):
    ev, _ = stages
    zone = spark.conf.get("spark.sql.session.timeZone")
    for tz in ("UTC", "America/Los_Angeles"):
        spark.conf.set("spark.sql.session.timeZone", tz)
        rows = {r.time_key: r for r in star.dim_time(ev).collect()}
        assert rows[1541106106796].weekday == "yes"
        assert rows[1541203199999].weekday == "yes"
        assert rows[1541203199999].start_time == dt.datetime(2018, 11, 2, 23, 59, 59)
        assert rows[1541203200000].weekday == "no"
        assert rows[1541289600000].weekday == "no"
        last = rows[1546214400500]
        assert (last.weekday, last.week, last.year, last.start_time) == \
            ("yes", 1, 2018, dt.datetime(2018, 12, 31, 0, 0, 0))
    spark.conf.set("spark.sql.session.timeZone", zone)


def test_empty_user_id_on_a_play_fails_the_cast(spark, stages):
    ev, so = stages
    bad = ev.withColumn("userId", F.when(F.col("userId") == "7", F.lit("")).otherwise(F.col("userId")))
    with pytest.raises(Exception):
        star.fact_songplay(bad, so).collect()


_values = st.sampled_from(["a", "b", None])


@settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(left=st.lists(st.tuples(_values, _values), max_size=6),
       right=st.lists(st.tuples(_values, _values), max_size=6))
def test_any_key_join_equals_literal_or_join(spark, left, right):
    lf = spark.createDataFrame(left, "x string, y string") if left else \
        spark.createDataFrame([], "x string, y string")
    rf = spark.createDataFrame(right, "u string, v string") if right else \
        spark.createDataFrame([], "u string, v string")
    for how in ("inner", "left"):
        got = join_any_key(lf, rf, [("x", "u"), ("y", "v")], how=how).collect()
        literal = lf.join(rf, (F.col("x") == F.col("u")) | (F.col("y") == F.col("v")), how).collect()
        assert normalized(got) == normalized(literal)


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_fact_plan_has_no_nested_loop_or_python(stages):
    ev, so = stages
    plan = _plan(star.fact_songplay(ev, so))
    assert "NestedLoop" not in plan and "Cartesian" not in plan
    for build in (star.dim_user(ev), star.dim_song(so), star.dim_artist(ev, so), star.dim_time(ev)):
        text = _plan(build)
        assert "Python" not in text and "NestedLoop" not in text
