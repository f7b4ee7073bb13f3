"""How the larger jobs deal out their work: what is shuffled, and by how many tasks."""

from playmart.plans import quality, star, star_reports, suggestions
from playmart.plans.reports import month_plays
from playmart.session import work_dir
from playmart.sources import staging, tables
from tests.helpers import assert_same_bag, data_dir


def plan(df):
    return df._jdf.queryExecution().toString()


def test_weekly_report_looks_up_times_before_plays_meet_the_catalog(spark):
    report = star_reports.star_weekly_artist_report(spark, data_dir("sf0.001"))
    assert "hashpartitioning(start_time" not in plan(report)


def test_quality_checks_copy_a_small_catalog(spark):
    setting = "spark.sql.autoBroadcastJoinThreshold"
    spark.conf.set(setting, "-1")
    try:
        assert "BroadcastHashJoin" in plan(quality.StarFrames(spark, data_dir("sf0.001")).fact)
    finally:
        spark.conf.unset(setting)


def test_sessions_are_paired_by_as_many_tasks_as_they_need(spark, monkeypatch):
    monkeypatch.setattr(suggestions, "PAIRED_ROWS", 100)
    folder = data_dir("sf0.01")
    together = suggestions.played_together(month_plays(tables.listen_events(spark, folder)), work_dir(spark, "pairs"))
    tasks = spark.read.parquet(together.inputFiles()[0].rpartition("/")[0].replace("/songs", "/heard")).count() // 100 + 1
    assert tasks > 8 and f", {tasks}), REPARTITION_BY_NUM" in plan(together)
    assert assert_same_bag(together, suggestions.SONGS_PLAYED_TOGETHER_SQL, folder) > 0


def test_plays_are_sorted_by_as_many_tasks_as_they_need(spark, monkeypatch):
    monkeypatch.setattr(star, "SORTED_PLAYS", 100)
    folder = data_dir("sf0.01")
    events = staging.stage_event_log(spark, folder)
    tasks = star.plays(events).count() // 100 + 1
    fact = star.fact_songplay_in_time_order(events, staging.stage_song_catalog(spark, folder))
    assert tasks > 8 and f", {tasks}), REPARTITION_BY_NUM" in plan(fact)
    assert assert_same_bag(fact, star.FACT_SONGPLAY_SQL, folder) > 0


def test_played_pairs_are_looked_up_by_as_many_tasks_as_they_need(spark, monkeypatch):
    monkeypatch.setattr(suggestions, "COUNTED_PLAYS", 100)
    folder = data_dir("sf0.01")
    plays = month_plays(tables.listen_events(spark, folder))
    tasks = plays.where("artist IS NOT NULL AND song IS NOT NULL").count() // 100 + 1
    near = suggestions.near_misses(plays, tables.song_catalog(spark, folder))
    assert tasks > 8 and f", {tasks}), REPARTITION_BY_NUM" in plan(near)
    assert assert_same_bag(near, suggestions.LINK_NEAR_MISS_PLAYS_SQL, folder) > 0
