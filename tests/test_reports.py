"""Listening reports match their reference SQL, on regular and odd tables."""

import pytest

from playmart.plans import reports as r
from tests.helpers import assert_same_bag, data_dir

CASES = {
    "plays_by_user_agent": (r.plays_by_user_agent_job, r.PLAYS_BY_USER_AGENT_SQL),
    "artist_listeners": (r.artist_listeners_job, r.ARTIST_LISTENERS_SQL),
    "plays_by_level": (r.plays_by_level_job, r.PLAYS_BY_LEVEL_SQL),
    "plays_by_location": (r.plays_by_location_job, r.PLAYS_BY_LOCATION_SQL),
    "page_event_mix": (r.page_event_mix_job, r.PAGE_EVENT_MIX_SQL),
    "plays_per_day": (r.plays_per_day_job, r.PLAYS_PER_DAY_SQL),
    "error_rate_by_day": (r.error_rate_by_day_job, r.ERROR_RATE_BY_DAY_SQL),
    "plays_by_hour_weekday": (r.plays_by_hour_weekday_job, r.PLAYS_BY_HOUR_WEEKDAY_SQL),
    "weekly_active_users": (r.weekly_active_users_job, r.WEEKLY_ACTIVE_USERS_SQL),
    "top_played_songs": (r.top_played_songs_job, r.TOP_PLAYED_SONGS_SQL),
    "top_artists_by_plays": (r.top_artists_by_plays_job, r.TOP_ARTISTS_BY_PLAYS_SQL),
    "repeat_listens": (r.repeat_listens_job, r.REPEAT_LISTENS_SQL),
    "user_level_changes": (r.user_level_changes_job, r.USER_LEVEL_CHANGES_SQL),
    "session_summary": (r.session_summary_job, r.SESSION_SUMMARY_SQL),
    "user_listening_profile": (r.user_listening_profile_job, r.USER_LISTENING_PROFILE_SQL),
    "user_registration_cohorts": (r.user_registration_cohorts_job, r.USER_REGISTRATION_COHORTS_SQL),
    "cancellation_events": (r.cancellation_events_job, r.CANCELLATION_EVENTS_SQL),
    "late_event_report": (r.late_event_report_job, r.LATE_EVENT_REPORT_SQL),
    "song_duration_by_year": (r.song_duration_by_year_job, r.SONG_DURATION_BY_YEAR_SQL),
    "star_plays_by_weekday_flag": (r.star_plays_by_weekday_flag_job, r.STAR_PLAYS_BY_WEEKDAY_FLAG_SQL),
}


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_report_matches_sql(spark, name, sf):
    job, sql = CASES[name]
    folder = data_dir(sf)
    assert_same_bag(job(spark, folder), sql, folder)


def test_reports_ignore_session_time_zone(spark):
    folder = data_dir("sf0.001")
    before = sorted(r.plays_by_hour_weekday_job(spark, folder).collect())
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "Pacific/Kiritimati")
    try:
        after = sorted(r.plays_by_hour_weekday_job(spark, folder).collect())
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert before == after
