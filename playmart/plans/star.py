"""The star schema: one song-play fact table and four dimensions.

Every builder takes all-text staging frames (see ``playmart.sources.staging``)
and applies the casts of the stored types, so the same code serves rows staged
from typed tables and rows loaded from raw JSON files.

- fact: each play paired with every catalog song sharing its artist name *or*
  its title (``join_any_key``), minus songs whose id is the text ``None``.
- user: distinct (id, names, gender, level) tuples of plays; a user who played
  at two levels keeps two rows.
- song: distinct catalog tuples with integer years and durations rounded to
  hundredths.
- artist: distinct artist tuples of songs that some play matches on artist name
  *and* title.
- time: one row per distinct play millisecond with UTC calendar parts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playmart.functions import (
    calendar_parts,
    cast_coordinate,
    cast_int,
    cast_long,
    concat_key,
    round_duration,
    utc_seconds_ntz,
    weekday_flag,
)
from playmart.operators.aggregates import distinct_rows
from playmart.operators.filters import filter_plays, filter_sentinel, project_rename
from playmart.operators.joins import fits_broadcast, join_all_keys, join_any_key
from playmart.schemas import (
    DIM_ARTIST,
    DIM_SONG,
    DIM_TIME,
    DIM_USER,
    FACT_SONGPLAY,
    SONG_ID_SENTINEL,
    TableSpec,
)
from playmart.session import work_dir
from playmart.sources import staging, tables
from playmart.sources.warehouse import sorted_for_storage, write_table

# Play-to-song key pairs of the fact join (matched when either is equal).
ANY_KEY_PAIRS = [("artist", "artist_name"), ("song", "title")]


# Largest catalog side (bytes of its values) copied to every executor for the fact join.
FACT_BROADCAST_LIMIT = 64 * 1024 * 1024

# Plays that one task sorts by time. Their names, places and browsers take some 300 bytes each in memory.
SORTED_PLAYS = 200_000


def plays(stage_events: DataFrame) -> DataFrame:
    """Staged events that are song plays."""
    return filter_plays(stage_events)


def _fact_sides(stage_events: DataFrame, stage_songs: DataFrame,
                carry: tuple[str, ...] = ()) -> tuple[DataFrame, DataFrame]:
    p = plays(stage_events).select("artist", "song", "userId", "itemInSession", "ts", "level",
                                   "location", "userAgent", *carry)
    s = filter_sentinel(stage_songs.select("artist_name", "title", "song_id", "artist_id"),
                        "song_id", SONG_ID_SENTINEL)
    return p, s


def copied_if_small(stage_songs: DataFrame, broadcast_limit: int = FACT_BROADCAST_LIMIT) -> DataFrame:
    """The catalog, marked for a broadcast join if each executor can hold a copy of its fact columns.

    Plays then meet it where they are, without a shuffle. Measures the catalog once, so pass
    the result to every fact that is built from it.
    """
    used = stage_songs.select("artist_name", "title", "song_id", "artist_id")
    return F.broadcast(stage_songs) if fits_broadcast(used, broadcast_limit) else stage_songs


def _fact_columns(pairs: DataFrame, carry: tuple[str, ...] = ()) -> DataFrame:
    return pairs.select(
        concat_key("userId", "song_id", "itemInSession").alias("songplay_id"),
        cast_long("ts").alias("start_time"),
        cast_int("userId").alias("user_id"),
        F.col("level"),
        F.col("song_id"),
        F.col("artist_id"),
        cast_int("itemInSession").alias("session_id"),
        F.col("location"),
        F.col("userAgent").alias("user_agent"),
        *carry,
    )


def fact_songplay(stage_events: DataFrame, stage_songs: DataFrame, carry: tuple[str, ...] = ()) -> DataFrame:
    """Fact rows: (play, song) pairs sharing the artist name or the title.

    ``carry`` names extra play columns passed through after the fact columns.
    """
    p, s = _fact_sides(stage_events, stage_songs, carry)
    return _fact_columns(join_any_key(p, s, ANY_KEY_PAIRS, how="inner"), carry)



def _matched_plays(p: DataFrame, s: DataFrame) -> DataFrame:
    """The plays that share their artist or their title with a song, each once; copies the songs' names to the executors."""
    for column, (play_key, song_key) in zip(("_artist", "_title"), ANY_KEY_PAIRS):
        names = s.select(F.col(song_key).alias(column)).distinct()
        p = p.join(F.broadcast(names), F.col(play_key) == F.col(column), "left")
    return p.where("_artist IS NOT NULL OR _title IS NOT NULL").drop("_artist", "_title")


def fact_songplay_in_time_order(stage_events: DataFrame, stage_songs: DataFrame,
                                broadcast_limit: int = FACT_BROADCAST_LIMIT) -> DataFrame:
    """Fact rows range-partitioned and sorted by start_time, ready to store.

    When the catalog side passes the size check, the plays are range-partitioned
    on their time and sorted *before* a broadcast join, which passes the streamed
    side's rows on in their order: the fan-out rows, several times as many, need
    neither a sort nor a second shuffle. Plays without any song are dropped before
    the shuffle, and there are as many ranges as the plays need, so that no task
    has to spill its sort to disk.
    A larger catalog takes the shuffle join, then a range sort of the fact.
    """
    p, s = _fact_sides(stage_events, stage_songs)
    if not fits_broadcast(s, broadcast_limit):
        fact = _fact_columns(join_any_key(p, s, ANY_KEY_PAIRS, how="inner"))
        return sorted_for_storage(fact, ["start_time"], spread=["songplay_id"])
    t = cast_long("ts")
    # The play's user and position spread a millisecond shared by many plays over
    # several ranges; files still hold non-decreasing times.
    ranges = max(p.count() // SORTED_PLAYS + 1, p.sparkSession.sparkContext.defaultParallelism)
    ranged = (_matched_plays(p, s).repartitionByRange(ranges, t.asc_nulls_first(), F.col("userId"), F.col("itemInSession"))
              .sortWithinPartitions(t.asc_nulls_first()))
    return _fact_columns(join_any_key(ranged, F.broadcast(s), ANY_KEY_PAIRS, how="inner"))


def dim_user(stage_events: DataFrame) -> DataFrame:
    """Distinct user tuples of plays."""
    return distinct_rows(plays(stage_events), [
        cast_int("userId").alias("user_id"),
        F.col("firstName").alias("first_name"),
        F.col("lastName").alias("last_name"),
        F.col("gender"),
        F.col("level"),
    ])


def dim_song(stage_songs: DataFrame) -> DataFrame:
    """Distinct song tuples over the whole catalog after the casts."""
    return distinct_rows(stage_songs, [
        F.col("song_id"),
        F.col("title"),
        F.col("artist_id"),
        cast_int("year").alias("year"),
        round_duration(F.col("duration").cast("double")).alias("duration"),
    ])


def dim_artist(stage_events: DataFrame, stage_songs: DataFrame) -> DataFrame:
    """Distinct artist tuples of songs that a play matches on artist and title.

    The plays are first reduced to their distinct (artist, title) pairs with a
    map-side partial aggregation, so the semi-join meets one row per pair
    instead of one per play. Pairs that the catalog lacks, which are most of them,
    leave first; Spark does that before the shuffle if it can copy the catalog's names.
    """
    played = distinct_rows(project_rename(plays(stage_events), {"artist": "p_artist", "song": "p_song"}))
    known = project_rename(stage_songs, {"artist_name": "s_artist", "title": "s_song"}).distinct()
    played = join_all_keys(played, known, [("p_artist", "s_artist"), ("p_song", "s_song")], how="left_semi")
    matched = join_all_keys(stage_songs, played,
                            [("artist_name", "p_artist"), ("title", "p_song")], how="left_semi")
    return distinct_rows(matched, [
        F.col("artist_id"),
        F.col("artist_name").alias("name"),
        F.col("artist_location").alias("location"),
        cast_coordinate("artist_latitude").alias("latitude"),
        cast_coordinate("artist_longitude").alias("longitude"),
    ])


def dim_time(stage_events: DataFrame) -> DataFrame:
    """One row per distinct play millisecond with UTC calendar parts."""
    keys = distinct_rows(plays(stage_events), [cast_long("ts").alias("time_key")])
    start = utc_seconds_ntz(F.col("time_key"))
    return keys.select(
        F.col("time_key"),
        start.alias("start_time"),
        *calendar_parts(start),
        weekday_flag(start).alias("weekday"),
    )


def _stages(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    return staging.stage_event_log(spark, data_dir), staging.stage_song_catalog(spark, data_dir)


def _store(spark: SparkSession, df: DataFrame, spec: TableSpec) -> DataFrame:
    path = f"{work_dir(spark, 'star')}/{spec.name}"
    write_table(df, spec, path, mode="overwrite", sort=True)
    return spark.read.parquet(path)


def fact_songplay_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the fact, refuse NULLs in its required columns, store it by start_time."""
    ev, so = _stages(spark, data_dir)
    path = f"{work_dir(spark, 'star')}/{FACT_SONGPLAY.name}"
    write_table(fact_songplay_in_time_order(ev, so), FACT_SONGPLAY, path, mode="overwrite", sort=False)
    return spark.read.parquet(path)


def dim_user_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and store the user dimension sorted by user_id."""
    ev, _ = _stages(spark, data_dir)
    return _store(spark, dim_user(ev), DIM_USER)


def dim_song_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and store the song dimension sorted by song_id."""
    _, so = _stages(spark, data_dir)
    return _store(spark, dim_song(so), DIM_SONG)


def dim_artist_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and store the artist dimension sorted by artist_id."""
    ev, so = _stages(spark, data_dir)
    return _store(spark, dim_artist(ev, so), DIM_ARTIST)


def dim_time_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and store the time dimension sorted by time_key."""
    ev, _ = _stages(spark, data_dir)
    return _store(spark, dim_time(ev), DIM_TIME)


def fact_songplay_frame(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fact as a lazy frame over the raw tables, for reports and checks."""
    ev, so = _stages(spark, data_dir)
    return fact_songplay(ev, so)


# Reference SQL (DuckDB) over the raw tables, used by the tests. The literal OR
# join is kept here on purpose: it checks the rewritten join independently.
PLAYS_SQL = """
SELECT * FROM listen_events
WHERE starts_with(source_file, 'log_data/2018/11/2018') AND page = 'NextSong'
"""

FACT_SONGPLAY_SQL = f"""
WITH plays AS ({PLAYS_SQL})
SELECT p.userId || s.song_id || CAST(p.itemInSession AS VARCHAR) AS songplay_id,
       p.ts AS start_time, CAST(p.userId AS INTEGER) AS user_id, p.level,
       s.song_id, s.artist_id, CAST(p.itemInSession AS INTEGER) AS session_id,
       p.location, p.userAgent AS user_agent
FROM plays p JOIN song_catalog s ON (p.artist = s.artist_name OR p.song = s.title)
WHERE s.song_id <> 'None'
"""

DIM_USER_SQL = f"""
WITH plays AS ({PLAYS_SQL})
SELECT DISTINCT CAST(userId AS INTEGER) AS user_id, firstName AS first_name,
       lastName AS last_name, gender, level
FROM plays
"""

DIM_SONG_SQL = """
SELECT DISTINCT song_id, title, artist_id, CAST(year AS INTEGER) AS year,
       CAST(CAST(CAST(duration AS VARCHAR) AS DECIMAL(8, 2)) AS DOUBLE) AS duration
FROM song_catalog
"""

DIM_ARTIST_SQL = f"""
WITH plays AS ({PLAYS_SQL})
SELECT DISTINCT s.artist_id, s.artist_name AS name, s.artist_location AS location,
       s.artist_latitude AS latitude, s.artist_longitude AS longitude
FROM song_catalog s
WHERE EXISTS (SELECT 1 FROM plays p WHERE p.artist = s.artist_name AND p.song = s.title)
"""

DIM_TIME_SQL = f"""
WITH plays AS ({PLAYS_SQL}),
keys AS (SELECT DISTINCT ts AS time_key, make_timestamp((ts // 1000) * 1000000) AS t FROM plays)
SELECT time_key, t AS start_time, CAST(hour(t) AS INTEGER) AS hour,
       CAST(day(t) AS INTEGER) AS day, CAST(week(t) AS INTEGER) AS week,
       CAST(month(t) AS INTEGER) AS month, CAST(year(t) AS INTEGER) AS year,
       CASE WHEN dayofweek(t) IN (0, 6) THEN 'no' ELSE 'yes' END AS weekday
FROM keys
"""
