"""Erasing users from stored tables, on rows made up for the tests."""

import glob
import os
from collections import Counter

import pytest

from playmart.plans import erasure
from playmart.plans.pipeline import run_pipeline
from playmart.schemas import DIM_USER, EVENT_STAGE, EVENT_STAGE_COLUMNS, FACT_SONGPLAY, SONG_STAGE_COLUMNS
from playmart.session import work_dir
from tests.helpers import assert_same_bag

USER_TABLES = {t.name: t for t in (DIM_USER, FACT_SONGPLAY, EVENT_STAGE)}


def _stored(spark, warehouse):
    return {n: Counter(map(tuple, spark.read.parquet(f"{warehouse}/{n}").collect())) for n in USER_TABLES}


@pytest.fixture
def warehouse(spark):
    plays = [("1", "NextSong"), ("1", "NextSong"), ("2", "NextSong"), ("2", erasure.CANCELLED_PAGE), ("2", "Home"),
             ("3", erasure.CANCELLED_PAGE), ("", erasure.CANCELLED_PAGE), (None, "Home"), ("12", "NextSong")]
    rows = [{**dict.fromkeys(EVENT_STAGE_COLUMNS), "userId": u, "ts": str(i), "itemInSession": "0", "sessionId": "1", "page": p,
             "level": "free", "artist": "A", "song": "S"} for i, (u, p) in enumerate(plays)]
    text = lambda names: ", ".join(f"{n} string" for n in names)
    events = spark.createDataFrame([tuple(r[c] for c in EVENT_STAGE_COLUMNS) for r in rows], text(EVENT_STAGE_COLUMNS))
    songs = spark.createDataFrame([("AR1", None, "", None, "A", "1.5", "1", "SO1", "S", "2000")], text(SONG_STAGE_COLUMNS))
    folder = work_dir(spark, "test_erasure")
    run_pipeline(spark, events, songs, folder)
    return folder


def _without(tables, users):
    at = {n: t.column_names.index("userId" if n == "event_stage" else "user_id") for n, t in USER_TABLES.items()}
    return {n: Counter({r: c for r, c in rows.items() if str(r[at[n]]) not in users}) for n, rows in tables.items()}


def test_cancelled_users_go_and_all_other_rows_stay(spark, warehouse):
    before = _stored(spark, warehouse)
    report = erasure.erase_cancelled_users(spark, "", warehouse)
    assert {tuple(r) for r in report.collect()} == {
        ("2", "event_stage", 3), ("2", "fact_songplay", 1), ("2", "dim_user", 1),
        ("3", "event_stage", 1), ("3", "fact_songplay", 0), ("3", "dim_user", 0)}
    after = _stored(spark, warehouse)
    assert after == _without(before, {"2", "3"})
    # No earlier copy of the erased rows is left below the warehouse.
    for name, table in USER_TABLES.items():
        for file in glob.glob(f"{warehouse.removeprefix('file:')}/.{name}.spare/*.parquet"):
            assert spark.read.schema(table.schema).parquet(file).count() == 0
    assert erasure.erase_cancelled_users(spark, "", warehouse).count() == 0
    assert _stored(spark, warehouse) == after


def test_a_run_after_a_stop_finishes(spark, warehouse, monkeypatch):
    before, write = _stored(spark, warehouse), erasure.write_table

    def stop_at_fact(rows, table, path):
        if table is FACT_SONGPLAY:
            raise OSError("made-up stop")
        write(rows, table, path)

    monkeypatch.setattr(erasure, "write_table", stop_at_fact)
    with pytest.raises(OSError, match="made-up stop"):
        erasure.erase_cancelled_users(spark, "", warehouse)
    assert _stored(spark, warehouse)["fact_songplay"] == before["fact_songplay"]
    monkeypatch.undo()
    erasure.erase_cancelled_users(spark, "", warehouse)
    assert _stored(spark, warehouse) == _without(before, {"2", "3"})


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_report_equals_its_sql(spark, folder):
    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    assert_same_bag(erasure.erase_cancelled_users(spark, data_dir), erasure.ERASE_CANCELLED_USERS_SQL, data_dir)


def test_kept_rows_are_not_shuffled(spark, warehouse, monkeypatch):
    plans, store = [], erasure.store_table

    def noted(rows, table, path, **how):
        plans.append((how.get("sort"), rows._jdf.queryExecution().toString()))
        store(rows, table, path, **how)

    monkeypatch.setattr(erasure, "store_table", noted)
    erasure.erase_cancelled_users(spark, "", warehouse)
    assert plans and all(sort is False and "rangepartitioning" not in plan for sort, plan in plans)
