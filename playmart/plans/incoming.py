"""The incoming week's raw log lines, loaded end to end.

Lines are parsed once and stored by status. Lines that are not one JSON object
are quarantined, plays breaking a typing rule are quarantined with the rules they
break, and the remaining plays are paired with the catalog exactly as the
song-play fact defines and stored in the fact table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playmart.plans import star
from playmart.schemas import FACT_SONGPLAY
from playmart.session import work_dir
from playmart.sources import log_lines, staging, tables
from playmart.sources.warehouse import write_table


def load_incoming_lines(spark: SparkSession, lines: DataFrame, songs_stage: DataFrame, root: str,
                        load: str = "first", quarantine: bool = True) -> DataFrame:
    """Parse, quarantine and store fact rows below ``root``; returns the fact rows of all loads.

    Each load has folders of its own in every table, named by ``load``. Running one again
    replaces its rows and leaves those of the others, quarantined ones included. With
    ``quarantine`` off, a load in which any play breaks a typing rule fails and stores no fact rows.
    """
    stored = log_lines.store_parsed(spark, lines, f"{root}/lines/load={load}")
    rows = log_lines.good_rows(stored.where(F.col("line_status") == "good"))
    if not quarantine:
        log_lines.require_rules(rows)
    log_lines.failed_rules(rows).write.mode("overwrite").parquet(f"{root}/quarantined_plays/load={load}")
    fact = star.fact_songplay(log_lines.passing_plays(rows), songs_stage)
    write_table(fact, FACT_SONGPLAY, f"{root}/fact_songplay/load={load}", sort=False)
    return spark.read.parquet(f"{root}/fact_songplay").select(*FACT_SONGPLAY.column_names)


def load_incoming_week_fact(spark: SparkSession, data_dir: str, warehouse: str | None = None,
                            load: str = "first", quarantine: bool = True) -> DataFrame:
    """Load the incoming week's lines end to end; ``warehouse`` names a lasting target."""
    return load_incoming_lines(spark, tables.log_lines(spark, data_dir), staging.stage_song_catalog(spark, data_dir),
                               warehouse or work_dir(spark, "incoming_week"), load, bool(quarantine))


# Reference SQL (DuckDB): lines that are one JSON object, their fields as text.
_LINE_FIELDS_SQL = """
SELECT source_file, line_no, j,
       json_extract_string(j, '$.userId') AS userId, json_extract_string(j, '$.ts') AS ts,
       json_extract_string(j, '$.itemInSession') AS itemInSession, json_extract_string(j, '$.level') AS level,
       json_extract_string(j, '$.gender') AS gender, json_extract_string(j, '$.page') AS page,
       json_extract_string(j, '$.artist') AS artist, json_extract_string(j, '$.song') AS song,
       json_extract_string(j, '$.location') AS location, json_extract_string(j, '$.userAgent') AS userAgent
FROM (SELECT source_file, line_no, trim(line, ' ' || chr(9) || chr(13) || chr(10)) AS j FROM log_lines)
WHERE json_valid(j) AND json_type(j) = 'OBJECT'
"""

_RULES_SQL = f"""
WITH g AS ({_LINE_FIELDS_SQL})
SELECT *,
  NOT coalesce(regexp_full_match(userId, '-?[0-9]+') AND TRY_CAST(userId AS INTEGER) IS NOT NULL, false) AS bad_user,
  NOT coalesce(regexp_full_match(ts, '-?[0-9]+') AND TRY_CAST(ts AS BIGINT) IS NOT NULL, false) AS bad_ts,
  NOT coalesce(regexp_full_match(itemInSession, '-?[0-9]+')
               AND TRY_CAST(itemInSession AS BIGINT) IS NOT NULL, false) AS bad_item,
  level IS NULL AS bad_level,
  coalesce(strlen(gender) > 4, false) AS bad_gender
FROM g WHERE page = 'NextSong'
"""

VALIDATE_EVENT_LINES_SQL = f"""
WITH r AS ({_RULES_SQL})
SELECT 'userId' AS rule, count(*) FILTER (WHERE bad_user) AS violations, count(*) AS checked FROM r
UNION ALL SELECT 'ts', count(*) FILTER (WHERE bad_ts), count(*) FROM r
UNION ALL SELECT 'itemInSession', count(*) FILTER (WHERE bad_item), count(*) FROM r
UNION ALL SELECT 'level', count(*) FILTER (WHERE bad_level), count(*) FROM r
UNION ALL SELECT 'gender', count(*) FILTER (WHERE bad_gender), count(*) FROM r
"""

QUARANTINE_BAD_PLAYS_SQL = f"""
WITH r AS ({_RULES_SQL})
SELECT source_file, line_no,
       list_sort(list_filter([CASE WHEN bad_user THEN 'userId' END, CASE WHEN bad_ts THEN 'ts' END,
                              CASE WHEN bad_item THEN 'itemInSession' END,
                              CASE WHEN bad_level THEN 'level' END,
                              CASE WHEN bad_gender THEN 'gender' END], lambda x: x IS NOT NULL)) AS rules
FROM r WHERE bad_user OR bad_ts OR bad_item OR bad_level OR bad_gender
"""

LOAD_INCOMING_WEEK_FACT_SQL = f"""
WITH r AS ({_RULES_SQL}),
p AS (SELECT * FROM r WHERE NOT (bad_user OR bad_ts OR bad_item OR bad_level OR bad_gender))
SELECT p.userId || s.song_id || p.itemInSession AS songplay_id, CAST(p.ts AS BIGINT) AS start_time,
       CAST(p.userId AS INTEGER) AS user_id, p.level, s.song_id, s.artist_id,
       CAST(p.itemInSession AS INTEGER) AS session_id, p.location, p.userAgent AS user_agent
FROM p JOIN song_catalog s ON (p.artist = s.artist_name OR p.song = s.title)
WHERE s.song_id <> 'None'
"""
