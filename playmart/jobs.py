"""Named batch jobs over a data folder, for the command line.

Each job is a function ``(spark, data_dir) -> DataFrame`` that reads the raw
tables of ``data_dir`` (``listen_events``, ``song_catalog``, ``log_lines``,
``bucket_objects``, each as ``<name>.parquet``). ``load_raw_warehouse`` takes the
folder of the raw JSON files instead.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from playmart.plans import (
    adverts,
    catalog,
    conversion,
    erasure,
    estimates,
    incoming,
    listeners,
    pipeline,
    quality,
    reports,
    star,
    star_reports,
    storage,
    suggestions,
    user_history,
)
from playmart.sources import inventory, log_lines, staging

Job = Callable[[SparkSession, str], DataFrame]

JOBS: dict[str, Job] = {
    # load
    "stage_event_log": staging.store_event_log,
    "stage_song_catalog": staging.store_song_catalog,
    "fact_songplay": star.fact_songplay_job,
    "dim_user": star.dim_user_job,
    "dim_song": star.dim_song_job,
    "dim_artist": star.dim_artist_job,
    "dim_time": star.dim_time_job,
    "run_star_etl": pipeline.run_star_etl,
    "erase_cancelled_users": erasure.erase_cancelled_users,
    "overwrite_reload_table": storage.overwrite_reload_table,
    "write_sorted_dimensions": storage.write_sorted_dimensions,
    "write_fact_partitioned_by_day": storage.write_fact_partitioned_by_day,
    "incremental_fact_append": storage.incremental_fact_append,
    "merge_dim_user_incremental": storage.merge_dim_user_incremental,
    # incoming raw lines and files
    "parse_log_lines": log_lines.parse_log_lines,
    "infer_log_schema": log_lines.infer_log_schema,
    "validate_event_lines": log_lines.validate_event_lines,
    "quarantine_bad_plays": log_lines.quarantine_bad_plays,
    "load_incoming_week_fact": incoming.load_incoming_week_fact,
    "source_file_inventory": inventory.source_file_inventory,
    "new_files_since": inventory.new_files_since,
    # quality
    "qa_row_counts": quality.qa_row_counts,
    "qa_checks_report": quality.qa_checks_report,
    "qa_user_duplicates": quality.qa_user_duplicates,
    "qa_user_level_duplicates": quality.qa_user_level_duplicates,
    "qa_song_duplicates": quality.qa_song_duplicates,
    "qa_artist_duplicates": quality.qa_artist_duplicates,
    "qa_time_duplicates": quality.qa_time_duplicates,
    "qa_column_profile": quality.qa_column_profile,
    "qa_not_null": quality.qa_not_null,
    "qa_max_length": quality.qa_max_length,
    "qa_primary_keys": quality.qa_primary_keys,
    "qa_unmatched_plays": quality.qa_unmatched_plays,
    "qa_fact_orphan_artists": quality.qa_fact_orphan_artists,
    "preview_staging_rows": quality.preview_staging_rows,
    "lookup_user_rows": quality.lookup_user_rows,
    "search_song_title": quality.search_song_title,
    "plays_join_all_keys": quality.plays_join_all_keys,
    "plays_join_any_key_left": quality.plays_join_any_key_left,
    # catalog
    "validate_song_catalog": catalog.validate_song_catalog_job,
    "artist_attribute_conflicts": catalog.artist_attribute_conflicts_job,
    "title_collisions": catalog.title_collisions_job,
    "fact_fanout_per_play": catalog.fact_fanout_per_play_job,
    "catalog_match_coverage": catalog.catalog_match_coverage_job,
    "dedupe_event_log": catalog.dedupe_event_log_job,
    "artist_identity_groups": estimates.artist_identity_groups,
    # reports
    "plays_by_user_agent": reports.plays_by_user_agent_job,
    "artist_listeners": reports.artist_listeners_job,
    "plays_by_level": reports.plays_by_level_job,
    "plays_by_location": reports.plays_by_location_job,
    "page_event_mix": reports.page_event_mix_job,
    "plays_per_day": reports.plays_per_day_job,
    "error_rate_by_day": reports.error_rate_by_day_job,
    "plays_by_hour_weekday": reports.plays_by_hour_weekday_job,
    "weekly_active_users": reports.weekly_active_users_job,
    "top_played_songs": reports.top_played_songs_job,
    "top_artists_by_plays": reports.top_artists_by_plays_job,
    "repeat_listens": reports.repeat_listens_job,
    "user_level_changes": reports.user_level_changes_job,
    "session_summary": reports.session_summary_job,
    "user_listening_profile": reports.user_listening_profile_job,
    "user_registration_cohorts": reports.user_registration_cohorts_job,
    "cancellation_events": reports.cancellation_events_job,
    "late_event_report": reports.late_event_report_job,
    "song_duration_by_year": reports.song_duration_by_year_job,
    "star_plays_by_weekday_flag": reports.star_plays_by_weekday_flag_job,
    "dim_user_history": user_history.dim_user_history,
    "star_weekly_artist_report": star_reports.star_weekly_artist_report,
    "link_near_miss_plays": suggestions.link_near_miss_plays,
    "songs_played_together": suggestions.songs_played_together,
    "link_misspelled_plays": suggestions.link_misspelled_plays,
    "last_advert_before_play": adverts.last_advert_before_play,
    "advert_to_paid_funnel": adverts.advert_to_paid_funnel,
    "rank_all_listeners": listeners.rank_all_listeners,
    "rolling_active_listeners": listeners.rolling_active_listeners,
    "overlapping_sessions": listeners.overlapping_sessions,
    "weekly_listening_cube": listeners.weekly_listening_cube,
    # raw files under a folder of object keys
    "load_raw_warehouse": pipeline.load_raw_warehouse,
    # estimates and models
    "approx_distinct_users_per_day": estimates.approx_distinct_users_per_day,
    "approx_play_length_quantiles": estimates.approx_play_length_quantiles,
    "approx_top_titles": estimates.approx_top_titles,
    "approx_key_cardinality": estimates.approx_key_cardinality,
    "predict_paid_conversion": conversion.predict_paid_conversion,
}
