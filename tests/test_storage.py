"""Sinks and storage jobs: stored contents, reruns, order, partitions, resumable appends."""

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from playmart.plans import pipeline, star
from playmart.sources import inventory, staging
from playmart.sources import tables as raw
from tests.helpers import assert_same_bag, data_dir, normalized

SF = "sf0.01"


def test_run_star_etl_counts_and_rerun(spark):
    folder = data_dir(SF)
    ev = staging.stage_events(raw.listen_events(spark, folder))
    so = staging.stage_songs(raw.song_catalog(spark, folder))
    warehouse = tempfile.mkdtemp(prefix="wh-", dir="/tmp")
    first = normalized(pipeline.run_pipeline(spark, ev, so, warehouse).collect())
    second = normalized(pipeline.run_pipeline(spark, ev, so, warehouse).collect())
    assert first == second
    assert_same_bag(pipeline.run_star_etl(spark, folder), pipeline.RUN_STAR_ETL_SQL, folder)
    assert_same_bag(spark.read.parquet(f"{warehouse}/fact_songplay"), star.FACT_SONGPLAY_SQL, folder)


def test_not_null_violation_refuses_write(spark):
    from playmart.schemas import DIM_USER
    from playmart.sources.warehouse import write_table
    # A made-up user row whose level is NULL.
    bad = spark.createDataFrame([(1, "A", "B", "F", None)], "user_id int, first_name string, "
                                "last_name string, gender string, level string")
    path = os.path.join(tempfile.mkdtemp(prefix="nn-", dir="/tmp"), "dim_user")
    with pytest.raises(Exception):
        write_table(bad, DIM_USER, path)
    assert not os.path.exists(path) or not [f for f in os.listdir(path) if f.endswith(".parquet")]


def test_width_violation_refuses_staging_write(spark):
    from playmart.schemas import EVENT_STAGE, EVENT_STAGE_COLUMNS
    from playmart.sources.warehouse import write_table
    row = {c: None for c in EVENT_STAGE_COLUMNS}
    row["gender"] = "Femme"  # five bytes, made up for the test
    bad = spark.createDataFrame([tuple(row.values())], ", ".join(f"{c} string" for c in EVENT_STAGE_COLUMNS))
    with pytest.raises(Exception):
        write_table(bad, EVENT_STAGE, os.path.join(tempfile.mkdtemp(dir="/tmp"), "event_stage"), sort=False)


def test_unsorted_files_detected(spark):
    from playmart.sources.warehouse import stored_files_sorted
    path = os.path.join(tempfile.mkdtemp(dir="/tmp"), "t")
    spark.range(0, 1000, 1, 4).select((F.lit(999) - F.col("id")).alias("k")).write.parquet(path)
    assert stored_files_sorted(spark, path, "k").first().sorted is False


def test_inventory_and_new_files(spark):
    folder = data_dir(SF)
    assert_same_bag(inventory.source_file_inventory(spark, folder), inventory.SOURCE_FILE_INVENTORY_SQL, folder)
    assert_same_bag(inventory.new_files_since(spark, folder), inventory.NEW_FILES_SINCE_SQL, folder)
    aware = dt.datetime(2018, 12, 1, tzinfo=dt.timezone.utc)
    assert inventory.files_since(raw.bucket_objects(spark, folder), "log_data/2018/", aware).count() == \
        inventory.new_files_since(spark, folder).count()


def test_create_warehouse(spark):
    out = pipeline.create_warehouse(spark, "playmart_test", tempfile.mkdtemp(dir="/tmp"))
    cols = {(r.table_name, r.column_name): r.data_type for r in out.collect()}
    assert cols[("dim_time", "start_time")] == "timestamp_ntz"
    assert cols[("fact_songplay", "start_time")] == "bigint"
    assert len({t for t, _ in cols}) == 7


@pytest.mark.parametrize("limit", [None, 0])
def test_stored_fact_in_time_order(spark, limit):
    """Both the broadcast path and the shuffle path store the fact in time order."""
    from playmart.schemas import FACT_SONGPLAY
    from playmart.sources.warehouse import stored_files_sorted, write_table
    folder = data_dir(SF)
    ev, so = staging.stage_event_log(spark, folder), staging.stage_song_catalog(spark, folder)
    kwargs = {} if limit is None else {"broadcast_limit": limit}
    path = os.path.join(tempfile.mkdtemp(dir="/tmp"), "fact")
    write_table(star.fact_songplay_in_time_order(ev, so, **kwargs), FACT_SONGPLAY, path, sort=False)
    check = stored_files_sorted(spark, path, "start_time").first()
    assert check.sorted
    assert_same_bag(spark.read.parquet(path), star.FACT_SONGPLAY_SQL, folder)


def test_pipeline_from_raw_json_files(spark):
    """Raw JSON files in the source layout to stored tables, equal to the table-based load."""
    folder = data_dir("sf0.001")
    root = tempfile.mkdtemp(prefix="raw-", dir="/tmp")
    events = raw.listen_events(spark, folder)
    songs = raw.song_catalog(spark, folder)
    # Lay the rows out as files named like the raw log (one folder per file key, flattened).
    month = staging.under_prefix(events, "log_data/2018/11/2018")
    month.drop("source_file").coalesce(1).write.json(f"{root}/log_data/2018/11/2018-11-all")
    events.where(~F.col("source_file").startswith("log_data/2018/11/2018")).drop("source_file") \
        .coalesce(1).write.json(f"{root}/log_data/2018/11/other")
    songs.drop("source_file").coalesce(1).write.json(f"{root}/song_data/A/B/C")
    out = pipeline.run_pipeline_from_files(spark, f"{root}/log_data/2018/11/2018", f"{root}/song_data",
                                           f"{root}/warehouse")
    expected = pipeline.run_pipeline(spark, staging.stage_events(events), staging.stage_songs(songs),
                                     f"{root}/warehouse2")
    assert normalized(out.collect()) == normalized(expected.collect())


def test_catalog_insert_append_and_overwrite(spark):
    from playmart.schemas import DIM_SONG
    from playmart.sources.warehouse import insert_into
    pipeline.create_warehouse(spark, "playmart_ins", tempfile.mkdtemp(dir="/tmp"))
    songs = star.dim_song(staging.stage_song_catalog(spark, data_dir("sf0.001")))
    n = songs.count()
    insert_into(songs, DIM_SONG, "playmart_ins.dim_song")
    insert_into(songs, DIM_SONG, "playmart_ins.dim_song")
    assert spark.table("playmart_ins.dim_song").count() == 2 * n
    insert_into(songs, DIM_SONG, "playmart_ins.dim_song", overwrite=True)
    assert normalized(spark.table("playmart_ins.dim_song").collect()) == normalized(songs.collect())


def test_bucketed_star_joins_without_shuffle(spark):
    from playmart.plans import reports
    folder = data_dir(SF)
    ev, so = staging.stage_event_log(spark, folder), staging.stage_song_catalog(spark, folder)
    pipeline.store_star_bucketed(spark, ev, so, "playmart_bucketed", tempfile.mkdtemp(dir="/tmp"), buckets=8)
    # Without broadcasts, as when both tables are large: the join must still not shuffle.
    keys = ["spark.sql.autoBroadcastJoinThreshold", "spark.sql.adaptive.autoBroadcastJoinThreshold"]
    before = {k: spark.conf.get(k, None) for k in keys}
    for k in keys:
        spark.conf.set(k, "-1")
    try:
        out = pipeline.plays_by_weekday_flag_from_tables(spark, "playmart_bucketed")
        assert_same_bag(out, reports.STAR_PLAYS_BY_WEEKDAY_FLAG_SQL, folder)
        plan = out._jdf.queryExecution().executedPlan().toString()
    finally:
        for k, v in before.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)
    assert "SortMergeJoin" in plan, plan
    assert "hashpartitioning(start_time" not in plan and "hashpartitioning(time_key" not in plan, plan
    assert_same_bag(spark.table("playmart_bucketed.fact_songplay"), star.FACT_SONGPLAY_SQL, folder)


def test_fan_out_rows_are_not_sorted_again(spark):
    folder = data_dir("sf0.001")
    fact = star.fact_songplay_in_time_order(staging.stage_event_log(spark, folder), staging.stage_song_catalog(spark, folder))
    plan = fact._jdf.queryExecution().executedPlan().toString()
    # The plan lists the last step first: plays are sorted before the join makes several rows of each.
    assert 0 < plan.index("BroadcastHashJoin") < plan.index("Sort [")
