"""Calendar and key expressions agree with Python's datetime for any epoch millisecond."""

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from playmart import functions as fx

EPOCH = dt.datetime(1970, 1, 1)


@settings(max_examples=10, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.integers(min_value=-2_000_000_000_000, max_value=4_000_000_000_000), min_size=1, max_size=40))
def test_calendar_parts_match_python(spark, values):
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
    try:
        df = spark.createDataFrame([(v,) for v in values], "ms bigint")
        start = fx.utc_seconds_ntz("ms")
        rows = df.select("ms", fx.utc_date("ms").alias("d"), fx.utc_hour("ms").alias("h"),
                         fx.iso_day_of_week(fx.utc_date("ms")).alias("dow"),
                         fx.iso_week_start(fx.utc_date("ms")).alias("wk"), start.alias("t"),
                         *fx.calendar_parts(start), fx.weekday_flag(start).alias("flag"),
                         fx.floor_div("ms", 1000).alias("sec")).collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    for r in rows:
        t = EPOCH + dt.timedelta(milliseconds=r.ms)
        assert r.d == t.date()
        assert r.h == t.hour
        assert r.dow == t.isoweekday()
        assert r.wk == t.date() - dt.timedelta(days=t.isoweekday() - 1)
        assert r.t == t.replace(microsecond=0)
        assert r.sec == r.ms // 1000
        assert (r.hour, r.day, r.week, r.month, r.year) == (t.hour, t.day, t.isocalendar()[1], t.month, t.year)
        assert r.flag == ("no" if t.isoweekday() >= 6 else "yes")


def test_round_duration_halves_up_from_shortest_spelling(spark):
    values = [1.005, 218.935, 99.994, 200.0, 0.125, 2.675, 1.0049999]
    df = spark.createDataFrame([(v,) for v in values], "x double")
    got = [r.y for r in df.select(fx.round_duration("x").alias("y")).collect()]
    assert got == [1.01, 218.94, 99.99, 200.0, 0.13, 2.68, 1.0]


def test_concat_key_is_null_when_any_part_is(spark):
    df = spark.createDataFrame([("7", "SO1", "0"), ("7", None, "0")], "a string, b string, c string")
    assert [r.k for r in df.select(fx.concat_key("a", "b", "c").alias("k")).collect()] == ["7SO10", None]
    assert df.select(fx.cast_int(F.lit("42")).alias("v")).first().v == 42
