"""Quality checks, inspection queries and catalog diagnostics match their reference SQL."""

import pytest

from playmart.plans import catalog as c
from playmart.plans import quality as q
from playmart.schemas import EVENT_STAGE_COLUMNS
from tests.helpers import assert_same_bag, data_dir

CASES = {
    "qa_user_duplicates": (q.qa_user_duplicates, q.QA_USER_DUPLICATES_SQL),
    "qa_user_level_duplicates": (q.qa_user_level_duplicates, q.QA_USER_LEVEL_DUPLICATES_SQL),
    "qa_song_duplicates": (q.qa_song_duplicates, q.QA_SONG_DUPLICATES_SQL),
    "qa_artist_duplicates": (q.qa_artist_duplicates, q.QA_ARTIST_DUPLICATES_SQL),
    "qa_time_duplicates": (q.qa_time_duplicates, q.QA_TIME_DUPLICATES_SQL),
    "qa_checks_report": (q.qa_checks_report, q.QA_CHECKS_REPORT_SQL),
    "qa_row_counts": (q.qa_row_counts, q.QA_ROW_COUNTS_SQL),
    "qa_not_null": (q.qa_not_null, q.QA_NOT_NULL_SQL),
    "qa_max_length": (q.qa_max_length, q.QA_MAX_LENGTH_SQL),
    "qa_primary_keys": (q.qa_primary_keys, q.QA_PRIMARY_KEYS_SQL),
    "qa_unmatched_plays": (q.qa_unmatched_plays, q.QA_UNMATCHED_PLAYS_SQL),
    "qa_fact_orphan_artists": (q.qa_fact_orphan_artists, q.QA_FACT_ORPHAN_ARTISTS_SQL),
    "lookup_user_rows": (q.lookup_user_rows, q.LOOKUP_USER_ROWS_SQL),
    "search_song_title": (q.search_song_title, q.SEARCH_SONG_TITLE_SQL),
    "plays_join_all_keys": (q.plays_join_all_keys, q.PLAYS_JOIN_ALL_KEYS_SQL),
    "plays_join_any_key_left": (q.plays_join_any_key_left, q.PLAYS_JOIN_ANY_KEY_LEFT_SQL),
    "validate_song_catalog": (c.validate_song_catalog_job, c.VALIDATE_SONG_CATALOG_SQL),
    "artist_attribute_conflicts": (c.artist_attribute_conflicts_job, c.ARTIST_ATTRIBUTE_CONFLICTS_SQL),
    "title_collisions": (c.title_collisions_job, c.TITLE_COLLISIONS_SQL),
    "fact_fanout_per_play": (c.fact_fanout_per_play_job, c.FACT_FANOUT_PER_PLAY_SQL),
    "catalog_match_coverage": (c.catalog_match_coverage_job, c.CATALOG_MATCH_COVERAGE_SQL),
    "dedupe_event_log": (c.dedupe_event_log_job, c.DEDUPE_EVENT_LOG_SQL),
}


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_check_matches_sql(spark, name, sf):
    job, sql = CASES[name]
    folder = data_dir(sf)
    assert_same_bag(job(spark, folder), sql, folder)


def test_column_profile(spark):
    folder = data_dir("odd")
    rows = q.qa_column_profile(spark, folder).orderBy("position").collect()
    df = spark.read.parquet(f"{folder}/listen_events.parquet")
    assert [r.column_name for r in rows] == df.columns
    assert [r.data_type for r in rows][:5] == ["string", "string", "string", "string", "bigint"]
    total = df.count()
    for r in rows:
        assert r.row_count == total
        assert r.non_null == df.where(df[r.column_name].isNotNull()).count()


def test_preview_rows_are_staging_rows(spark):
    folder = data_dir("sf0.01")
    rows = q.preview_staging_rows(spark, folder).collect()
    assert len(rows) == 5
    assert list(rows[0].asDict()) == EVENT_STAGE_COLUMNS
    from playmart.sources import staging
    stage = staging.stage_event_log(spark, folder)
    for r in rows:
        assert stage.where(" AND ".join(
            f"{k} <=> {repr(v) if v is not None else 'NULL'}" for k, v in r.asDict().items())).count() >= 1
