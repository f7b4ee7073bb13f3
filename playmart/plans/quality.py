"""Quality checks of the staged and star tables, and inspection queries.

The checks follow the load's rules: NOT NULL columns, the staging width of
``gender``, the declared (unenforced) primary keys, repeated dimension groups,
and played titles missing from the catalog. Star tables are built lazily from
the raw tables, so each check is one plan that Spark runs end to end.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playmart.operators import quality as q
from playmart.operators.aggregates import count_rows, preview_rows, top_k_groups
from playmart.operators.filters import lookup_rows, search_like
from playmart.operators.joins import join_all_keys, join_any_key
from playmart.plans import reports, star
from playmart.schemas import (
    DIM_ARTIST,
    DIM_SONG,
    DIM_TIME,
    DIM_USER,
    EVENT_STAGE,
    FACT_SONGPLAY,
    SONG_STAGE,
)
from playmart.sources import staging, tables


class StarFrames:
    """Lazy staged and star frames over one data folder."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.stage_events = staging.stage_event_log(spark, data_dir)
        self.stage_songs = staging.stage_song_catalog(spark, data_dir)

    @property
    def fact(self) -> DataFrame:
        return star.fact_songplay(self.stage_events, star.copied_if_small(self.stage_songs))

    @property
    def user(self) -> DataFrame:
        return star.dim_user(self.stage_events)

    @property
    def song(self) -> DataFrame:
        return star.dim_song(self.stage_songs)

    @property
    def artist(self) -> DataFrame:
        return star.dim_artist(self.stage_events, self.stage_songs)

    @property
    def time(self) -> DataFrame:
        return star.dim_time(self.stage_events)

    def by_name(self) -> dict[str, DataFrame]:
        return {"song_stage": self.stage_songs, "fact_songplay": self.fact, "dim_user": self.user,
                "dim_song": self.song, "dim_artist": self.artist, "dim_time": self.time}


# Groups whose repetition each dimension check looks for.
DUPLICATE_CHECK_KEYS = {
    "dim_user": ["user_id", "first_name", "last_name", "level"],
    "dim_song": ["song_id", "title"],
    "dim_artist": ["artist_id", "name"],
    "dim_time": ["time_key"],
}


# --- largest groups per dimension --------------------------------------------

def qa_user_duplicates(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """The k largest (user_id, first_name, last_name, level) groups of the user dimension."""
    return top_k_groups(StarFrames(spark, data_dir).user, DUPLICATE_CHECK_KEYS["dim_user"], k)


def qa_user_level_duplicates(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The k largest (user_id, first_name, last_name) groups: users stored at both levels."""
    return top_k_groups(StarFrames(spark, data_dir).user, ["user_id", "first_name", "last_name"], k)


def qa_song_duplicates(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """The k largest (song_id, title) groups of the song dimension."""
    return top_k_groups(StarFrames(spark, data_dir).song, DUPLICATE_CHECK_KEYS["dim_song"], k)


def qa_artist_duplicates(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """The k largest (artist_id, name) groups of the artist dimension."""
    return top_k_groups(StarFrames(spark, data_dir).artist, DUPLICATE_CHECK_KEYS["dim_artist"], k)


def qa_time_duplicates(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """The k largest time_key groups of the time dimension."""
    return top_k_groups(StarFrames(spark, data_dir).time, DUPLICATE_CHECK_KEYS["dim_time"], k)


def _top_sql(source_sql: str, keys: list[str], k: int) -> str:
    cols = ", ".join(keys)
    order = ", ".join(f"{c} ASC NULLS FIRST" for c in keys)
    return (f"WITH d AS ({source_sql}) SELECT {cols}, count(*) AS count FROM d "
            f"GROUP BY {cols} ORDER BY count DESC, {order} LIMIT {k}")


QA_USER_DUPLICATES_SQL = _top_sql(star.DIM_USER_SQL, DUPLICATE_CHECK_KEYS["dim_user"], 5)
QA_USER_LEVEL_DUPLICATES_SQL = _top_sql(star.DIM_USER_SQL, ["user_id", "first_name", "last_name"], 10)
QA_SONG_DUPLICATES_SQL = _top_sql(star.DIM_SONG_SQL, DUPLICATE_CHECK_KEYS["dim_song"], 5)
QA_ARTIST_DUPLICATES_SQL = _top_sql(star.DIM_ARTIST_SQL, DUPLICATE_CHECK_KEYS["dim_artist"], 5)
QA_TIME_DUPLICATES_SQL = _top_sql(star.DIM_TIME_SQL, DUPLICATE_CHECK_KEYS["dim_time"], 5)


# --- table-wide checks --------------------------------------------------------

def qa_checks_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row counts of the five star tables and, per dimension, repeated check groups."""
    s = StarFrames(spark, data_dir)
    return q.union_all([
        q.duplicate_verdict(s.fact, "fact_songplay", None),
        q.duplicate_verdict(s.user, "dim_user", DUPLICATE_CHECK_KEYS["dim_user"]),
        q.duplicate_verdict(s.song, "dim_song", DUPLICATE_CHECK_KEYS["dim_song"]),
        q.duplicate_verdict(s.artist, "dim_artist", DUPLICATE_CHECK_KEYS["dim_artist"]),
        q.duplicate_verdict(s.time, "dim_time", DUPLICATE_CHECK_KEYS["dim_time"]),
    ])


def _verdict_sql(table: str, source_sql: str, keys: list[str] | None) -> str:
    if keys is None:
        return (f"SELECT '{table}' AS table_name, count(*) AS row_count, CAST(NULL AS BIGINT) "
                f"AS duplicate_groups, CAST(NULL AS BOOLEAN) AS has_duplicates FROM ({source_sql})")
    cols = ", ".join(keys)
    return (f"SELECT '{table}' AS table_name, CAST(coalesce(sum(n), 0) AS BIGINT) AS row_count, "
            f"count(*) FILTER (WHERE n > 1) AS duplicate_groups, "
            f"count(*) FILTER (WHERE n > 1) > 0 AS has_duplicates "
            f"FROM (SELECT {cols}, count(*) AS n FROM ({source_sql}) GROUP BY {cols})")


QA_CHECKS_REPORT_SQL = " UNION ALL ".join([
    _verdict_sql("fact_songplay", star.FACT_SONGPLAY_SQL, None),
    _verdict_sql("dim_user", star.DIM_USER_SQL, DUPLICATE_CHECK_KEYS["dim_user"]),
    _verdict_sql("dim_song", star.DIM_SONG_SQL, DUPLICATE_CHECK_KEYS["dim_song"]),
    _verdict_sql("dim_artist", star.DIM_ARTIST_SQL, DUPLICATE_CHECK_KEYS["dim_artist"]),
    _verdict_sql("dim_time", star.DIM_TIME_SQL, DUPLICATE_CHECK_KEYS["dim_time"]),
])


def qa_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row counts of the five star tables."""
    s = StarFrames(spark, data_dir)
    frames = [("fact_songplay", s.fact), ("dim_user", s.user), ("dim_song", s.song),
              ("dim_artist", s.artist), ("dim_time", s.time)]
    return q.union_all([count_rows(df, "row_count").select(F.lit(n).alias("table_name"), "row_count")
                        for n, df in frames])


QA_ROW_COUNTS_SQL = " UNION ALL ".join(
    f"SELECT '{n}' AS table_name, count(*) AS row_count FROM ({sql})"
    for n, sql in [("fact_songplay", star.FACT_SONGPLAY_SQL), ("dim_user", star.DIM_USER_SQL),
                   ("dim_song", star.DIM_SONG_SQL), ("dim_artist", star.DIM_ARTIST_SQL),
                   ("dim_time", star.DIM_TIME_SQL)])


def qa_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Type and filled-row count of every column of the raw event log."""
    return q.column_profile(tables.listen_events(spark, data_dir))


def qa_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """NULL counts of every NOT NULL column of the staged song table and the star tables."""
    frames = StarFrames(spark, data_dir).by_name()
    specs = [SONG_STAGE, FACT_SONGPLAY, DIM_USER, DIM_SONG, DIM_ARTIST, DIM_TIME]
    return q.union_all([q.null_violations(frames[s.name], s.name, s.not_null) for s in specs])


_STAGE_SONGS_SQL = "SELECT * FROM song_catalog"
_SOURCES_SQL = {"song_stage": _STAGE_SONGS_SQL, "fact_songplay": star.FACT_SONGPLAY_SQL,
                "dim_user": star.DIM_USER_SQL, "dim_song": star.DIM_SONG_SQL,
                "dim_artist": star.DIM_ARTIST_SQL, "dim_time": star.DIM_TIME_SQL}

QA_NOT_NULL_SQL = " UNION ALL ".join(
    f"SELECT '{s.name}' AS table_name, '{c}' AS column_name, "
    f"count(*) FILTER (WHERE {c} IS NULL) AS violations FROM ({_SOURCES_SQL[s.name]})"
    for s in [SONG_STAGE, FACT_SONGPLAY, DIM_USER, DIM_SONG, DIM_ARTIST, DIM_TIME] for c in s.not_null)


def qa_max_length(spark: SparkSession, data_dir: str) -> DataFrame:
    """Byte width check of the staged event gender values (declared width 4)."""
    return q.width_violations(staging.stage_event_log(spark, data_dir), EVENT_STAGE.widths)


QA_MAX_LENGTH_SQL = """
SELECT 'gender' AS column_name, 4 AS width, CAST(max(strlen(gender)) AS INTEGER) AS max_bytes,
       count(*) FILTER (WHERE strlen(gender) > 4) AS violations
FROM listen_events WHERE starts_with(source_file, 'log_data/2018/11/2018')
"""


def qa_primary_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repeated values of the six declared primary keys."""
    frames = StarFrames(spark, data_dir).by_name()
    specs = [SONG_STAGE, FACT_SONGPLAY, DIM_USER, DIM_SONG, DIM_ARTIST, DIM_TIME]
    return q.union_all([q.key_duplicates(frames[s.name], s.name, s.primary_key) for s in specs])


QA_PRIMARY_KEYS_SQL = " UNION ALL ".join(
    f"SELECT '{s.name}' AS table_name, '{s.primary_key}' AS key_column, "
    f"count(*) FILTER (WHERE n > 1) AS duplicate_keys, "
    f"CAST(coalesce(sum(n - 1) FILTER (WHERE n > 1), 0) AS BIGINT) AS excess_rows "
    f"FROM (SELECT {s.primary_key}, count(*) AS n FROM ({_SOURCES_SQL[s.name]}) GROUP BY {s.primary_key})"
    for s in [SONG_STAGE, FACT_SONGPLAY, DIM_USER, DIM_SONG, DIM_ARTIST, DIM_TIME])


def qa_unmatched_plays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Played (artist, title) pairs whose title is missing from the catalog, with play counts.

    Plays are reduced to per-pair counts before the anti-join with the catalog
    titles, so the join sees one row per distinct pair.
    """
    pairs = (reports.month_plays(tables.listen_events(spark, data_dir))
             .groupBy("artist", "song").agg(F.count(F.lit(1)).alias("plays")))
    titles = tables.song_catalog(spark, data_dir).select(F.col("title").alias("c_title"))
    return pairs.join(titles, F.col("song") == F.col("c_title"), "left_anti")


QA_UNMATCHED_PLAYS_SQL = f"""
WITH plays AS ({star.PLAYS_SQL})
SELECT artist, song, count(*) AS plays FROM plays p
WHERE NOT EXISTS (SELECT 1 FROM song_catalog s WHERE s.title = p.song)
GROUP BY artist, song
"""


def qa_fact_orphan_artists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Artist ids of the fact without an artist-dimension row, with their fact rows."""
    s = StarFrames(spark, data_dir)
    counts = (s.fact.where(F.col("artist_id").isNotNull()).groupBy("artist_id")
              .agg(F.count(F.lit(1)).alias("fact_rows")))
    known = s.artist.select(F.col("artist_id").alias("d_artist_id"))
    return counts.join(known, F.col("artist_id") == F.col("d_artist_id"), "left_anti")


QA_FACT_ORPHAN_ARTISTS_SQL = f"""
WITH f AS ({star.FACT_SONGPLAY_SQL}), d AS ({star.DIM_ARTIST_SQL})
SELECT artist_id, count(*) AS fact_rows FROM f
WHERE artist_id IS NOT NULL AND artist_id NOT IN (SELECT artist_id FROM d WHERE artist_id IS NOT NULL)
GROUP BY artist_id
"""


# --- inspection ---------------------------------------------------------------

def preview_staging_rows(spark: SparkSession, data_dir: str, n: int = 5) -> DataFrame:
    """A handful of event staging rows."""
    return preview_rows(staging.stage_event_log(spark, data_dir), n)


def lookup_user_rows(spark: SparkSession, data_dir: str, user_id: int = 26) -> DataFrame:
    """Every user-dimension row of one user id."""
    return lookup_rows(StarFrames(spark, data_dir).user, "user_id", user_id)


LOOKUP_USER_ROWS_SQL = f"SELECT * FROM ({star.DIM_USER_SQL}) WHERE user_id = 26"


def search_song_title(spark: SparkSession, data_dir: str, pattern: str = "%Dream%") -> DataFrame:
    """Catalog records whose title matches a LIKE pattern."""
    return search_like(tables.song_catalog(spark, data_dir), "title", pattern)


SEARCH_SONG_TITLE_SQL = "SELECT * FROM song_catalog WHERE title LIKE '%Dream%'"


def plays_join_all_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each play paired with every catalog song matching both its artist and its title."""
    p = (reports.month_plays(tables.listen_events(spark, data_dir))
         .select("userId", "ts", "itemInSession", "artist", "song"))
    s = tables.song_catalog(spark, data_dir).select("artist_name", "title", "song_id", "artist_id",
                                                    "artist_location", "artist_latitude",
                                                    "artist_longitude")
    return (join_all_keys(p, s, star.ANY_KEY_PAIRS, how="inner")
            .select("userId", "ts", "itemInSession", "artist", "song", "song_id", "artist_id",
                    "artist_location", "artist_latitude", "artist_longitude"))


PLAYS_JOIN_ALL_KEYS_SQL = f"""
WITH plays AS ({star.PLAYS_SQL})
SELECT p.userId, p.ts, p.itemInSession, p.artist, p.song, s.song_id, s.artist_id,
       s.artist_location, s.artist_latitude, s.artist_longitude
FROM plays p JOIN song_catalog s ON p.artist = s.artist_name AND p.song = s.title
"""


def plays_join_any_key_left(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every play paired with each song sharing its artist or title; unmatched plays once."""
    p = (reports.month_plays(tables.listen_events(spark, data_dir))
         .select("userId", "ts", "itemInSession", "artist", "song"))
    s = tables.song_catalog(spark, data_dir).select("song_id", "artist_id", "artist_name", "title")
    return join_any_key(p, s, star.ANY_KEY_PAIRS, how="left")


PLAYS_JOIN_ANY_KEY_LEFT_SQL = f"""
WITH plays AS ({star.PLAYS_SQL})
SELECT p.userId, p.ts, p.itemInSession, p.artist, p.song, s.song_id, s.artist_id,
       s.artist_name, s.title
FROM plays p LEFT JOIN song_catalog s ON (p.artist = s.artist_name OR p.song = s.title)
"""
