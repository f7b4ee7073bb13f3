"""Listening reports over the month's event log.

Each report reads the typed event table, keeps the dated files of the month
(the prefix filter reaches the Parquet scan) and, for play reports, the
``NextSong`` rows; a repeated row counts as a repeated play. Aggregations are
partial on the map side, so a hot user or artist contributes one partial row
per input partition. Distinct counts are exact (Spark plans them as a two-level
aggregation). Calendar values are UTC and never depend on the session zone.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from playmart.functions import cast_int, iso_day_of_week, iso_week_start, utc_date, utc_hour
from playmart.operators.filters import filter_plays
from playmart.plans import star
from playmart.schemas import MONTH_PREFIX
from playmart.sources import staging, tables


def month_events(events: DataFrame, prefix: str = MONTH_PREFIX) -> DataFrame:
    """Event rows of the dated log files under ``prefix``."""
    return staging.under_prefix(events, prefix)


def month_plays(events: DataFrame, prefix: str = MONTH_PREFIX) -> DataFrame:
    """Song plays of the dated log files under ``prefix``."""
    return filter_plays(month_events(events, prefix))


def _plays(spark: SparkSession, data_dir: str) -> DataFrame:
    return month_plays(tables.listen_events(spark, data_dir))


def _users() -> F.Column:
    return F.count_distinct("userId")


def _ranked(df: DataFrame, order: list[F.Column], k: int) -> DataFrame:
    """The first k rows in ``order`` with a 1-based rank (the window sees only k rows)."""
    top = df.orderBy(*order).limit(k)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"), "*")


_PLAYS = star.PLAYS_SQL
_EVENTS = "SELECT * FROM listen_events WHERE starts_with(source_file, 'log_data/2018/11/2018')"


# --- listening by attribute -------------------------------------------------

def plays_by_user_agent(events: DataFrame) -> DataFrame:
    """Plays and listeners per exact user-agent text (NULL is its own group)."""
    return (month_plays(events).groupBy(F.col("userAgent").alias("user_agent"))
            .agg(F.count(F.lit(1)).alias("plays"), _users().alias("users")))


PLAYS_BY_USER_AGENT_SQL = f"""
WITH plays AS ({_PLAYS})
SELECT userAgent AS user_agent, count(*) AS plays, count(DISTINCT userId) AS users
FROM plays GROUP BY userAgent
"""


def artist_listeners(events: DataFrame) -> DataFrame:
    """Plays, listeners and paid plays per played artist name."""
    return (month_plays(events).where(F.col("artist").isNotNull()).groupBy("artist")
            .agg(F.count(F.lit(1)).alias("plays"), _users().alias("users"),
                 F.count_if(F.col("level") == "paid").alias("paid_plays")))


ARTIST_LISTENERS_SQL = f"""
WITH plays AS ({_PLAYS})
SELECT artist, count(*) AS plays, count(DISTINCT userId) AS users,
       count(*) FILTER (WHERE level = 'paid') AS paid_plays
FROM plays WHERE artist IS NOT NULL GROUP BY artist
"""


def plays_by_level(events: DataFrame) -> DataFrame:
    """Plays, listeners and listening seconds per subscription level."""
    return (month_plays(events).groupBy("level")
            .agg(F.count(F.lit(1)).alias("plays"), _users().alias("users"),
                 F.sum("length").alias("seconds")))


PLAYS_BY_LEVEL_SQL = f"""
WITH plays AS ({_PLAYS})
SELECT level, count(*) AS plays, count(DISTINCT userId) AS users, sum(length) AS seconds
FROM plays GROUP BY level
"""


def plays_by_location(events: DataFrame) -> DataFrame:
    """Plays, listeners and share of paid plays per exact location text."""
    return (month_plays(events).groupBy("location")
            .agg(F.count(F.lit(1)).alias("plays"), _users().alias("users"),
                 F.count_if(F.col("level") == "paid").alias("paid"))
            .select("location", "plays", "users",
                    (F.col("paid") / F.col("plays")).alias("paid_share")))


PLAYS_BY_LOCATION_SQL = f"""
WITH plays AS ({_PLAYS})
SELECT location, count(*) AS plays, count(DISTINCT userId) AS users,
       (count(*) FILTER (WHERE level = 'paid')) / count(*) AS paid_share
FROM plays GROUP BY location
"""


def page_event_mix(events: DataFrame) -> DataFrame:
    """Events and distinct user ids per (page, auth, method, status)."""
    return (month_events(events).groupBy("page", "auth", "method", "status")
            .agg(F.count(F.lit(1)).alias("events"), _users().alias("users")))


PAGE_EVENT_MIX_SQL = f"""
WITH ev AS ({_EVENTS})
SELECT page, auth, method, status, count(*) AS events, count(DISTINCT userId) AS users
FROM ev GROUP BY page, auth, method, status
"""


# --- listening over time -----------------------------------------------------

def plays_per_day(events: DataFrame) -> DataFrame:
    """Plays, listeners and sessions per UTC day."""
    return (month_plays(events).groupBy(utc_date("ts").alias("play_date"))
            .agg(F.count(F.lit(1)).alias("plays"), _users().alias("users"),
                 F.count_distinct("sessionId").alias("sessions")))


_DAY = "(DATE '1970-01-01' + CAST(floor(ts / 86400000) AS INTEGER))"

PLAYS_PER_DAY_SQL = f"""
WITH plays AS ({_PLAYS})
SELECT {_DAY} AS play_date, count(*) AS plays, count(DISTINCT userId) AS users,
       count(DISTINCT sessionId) AS sessions
FROM plays GROUP BY 1
"""


def error_rate_by_day(events: DataFrame) -> DataFrame:
    """Share of events per UTC day that returned status 404."""
    return (month_events(events).groupBy(utc_date("ts").alias("event_date"))
            .agg(F.count(F.lit(1)).alias("events"), F.count_if(F.col("status") == 404).alias("errors"))
            .withColumn("error_rate", F.col("errors") / F.col("events")))


ERROR_RATE_BY_DAY_SQL = f"""
WITH ev AS ({_EVENTS})
SELECT {_DAY} AS event_date, count(*) AS events,
       count(*) FILTER (WHERE status = 404) AS errors,
       (count(*) FILTER (WHERE status = 404)) / count(*) AS error_rate
FROM ev GROUP BY 1
"""


def plays_by_hour_weekday(events: DataFrame) -> DataFrame:
    """Plays and listeners per ISO day of week (Monday = 1) and UTC hour."""
    p = month_plays(events)
    return (p.groupBy(iso_day_of_week(utc_date("ts")).alias("day_of_week"), utc_hour("ts").alias("hour"))
            .agg(F.count(F.lit(1)).alias("plays"), _users().alias("users")))


PLAYS_BY_HOUR_WEEKDAY_SQL = f"""
WITH plays AS ({_PLAYS})
SELECT CAST(isodow({_DAY}) AS INTEGER) AS day_of_week,
       CAST((ts // 3600000) % 24 AS INTEGER) AS hour,
       count(*) AS plays, count(DISTINCT userId) AS users
FROM plays GROUP BY 1, 2
"""


def weekly_active_users(events: DataFrame) -> DataFrame:
    """Active listeners per ISO week, split into new and returning users.

    Plays shrink to distinct (user, week) rows first; a user's earliest week is
    then found over that user's few week rows.
    """
    weeks = (month_plays(events).select("userId", iso_week_start(utc_date("ts")).alias("week_start"))
             .distinct())
    first = F.min("week_start").over(Window.partitionBy("userId"))
    return (weeks.withColumn("first_week", first).groupBy("week_start")
            .agg(F.count(F.lit(1)).alias("active"),
                 F.count_if(F.col("week_start") == F.col("first_week")).alias("new_users"))
            .withColumn("returning", F.col("active") - F.col("new_users")))


WEEKLY_ACTIVE_USERS_SQL = f"""
WITH plays AS ({_PLAYS}),
uw AS (SELECT DISTINCT userId, {_DAY} - CAST(isodow({_DAY}) - 1 AS INTEGER) AS week_start FROM plays),
fw AS (SELECT userId, min(week_start) AS first_week FROM uw GROUP BY userId)
SELECT uw.week_start, count(*) AS active,
       count(*) FILTER (WHERE uw.week_start = fw.first_week) AS new_users,
       count(*) - count(*) FILTER (WHERE uw.week_start = fw.first_week) AS returning
FROM uw JOIN fw USING (userId) GROUP BY uw.week_start
"""


# --- top-k ------------------------------------------------------------------

def top_played_songs(events: DataFrame, k: int = 20) -> DataFrame:
    """The k most played (artist, title) pairs with their listener counts."""
    groups = (month_plays(events).where(F.col("artist").isNotNull() & F.col("song").isNotNull())
              .groupBy("artist", "song").agg(F.count(F.lit(1)).alias("plays"), _users().alias("users")))
    return _ranked(groups, [F.col("plays").desc(), F.col("artist").asc(), F.col("song").asc()], k)


TOP_PLAYED_SONGS_SQL = f"""
WITH plays AS ({_PLAYS}),
g AS (SELECT artist, song, count(*) AS plays, count(DISTINCT userId) AS users
      FROM plays WHERE artist IS NOT NULL AND song IS NOT NULL GROUP BY artist, song)
SELECT CAST(row_number() OVER (ORDER BY plays DESC, artist, song) AS INTEGER) AS rank,
       artist, song, plays, users
FROM g QUALIFY rank <= 20
"""


def top_artists_by_plays(events: DataFrame, k: int = 20) -> DataFrame:
    """The k most played artist names with listeners and paid plays."""
    groups = artist_listeners(events)
    return _ranked(groups, [F.col("plays").desc(), F.col("artist").asc()], k)


TOP_ARTISTS_BY_PLAYS_SQL = f"""
WITH g AS ({ARTIST_LISTENERS_SQL})
SELECT CAST(row_number() OVER (ORDER BY plays DESC, artist) AS INTEGER) AS rank,
       artist, plays, users, paid_plays
FROM g QUALIFY rank <= 20
"""


# --- per user and per session ------------------------------------------------

def repeat_listens(events: DataFrame) -> DataFrame:
    """(user, artist, title) groups played at least twice, with first and last play time."""
    return (month_plays(events).where(F.col("artist").isNotNull() & F.col("song").isNotNull())
            .groupBy("userId", "artist", "song")
            .agg(F.count(F.lit(1)).alias("plays"), F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts"))
            .where(F.col("plays") >= 2)
            .select(cast_int("userId").alias("user_id"), "artist", "song", "plays", "first_ts", "last_ts"))


REPEAT_LISTENS_SQL = f"""
WITH plays AS ({_PLAYS})
SELECT CAST(userId AS INTEGER) AS user_id, artist, song, count(*) AS plays,
       min(ts) AS first_ts, max(ts) AS last_ts
FROM plays WHERE artist IS NOT NULL AND song IS NOT NULL
GROUP BY userId, artist, song HAVING count(*) >= 2
"""


def user_level_changes(events: DataFrame) -> DataFrame:
    """Users with plays at both levels: last free play, first paid play, upgraded flag."""
    return (month_plays(events).groupBy("userId")
            .agg(F.max(F.when(F.col("level") == "free", F.col("ts"))).alias("last_free_ts"),
                 F.min(F.when(F.col("level") == "paid", F.col("ts"))).alias("first_paid_ts"))
            .where(F.col("last_free_ts").isNotNull() & F.col("first_paid_ts").isNotNull())
            .select(cast_int("userId").alias("user_id"), "last_free_ts", "first_paid_ts",
                    (F.col("last_free_ts") < F.col("first_paid_ts")).alias("upgraded")))


USER_LEVEL_CHANGES_SQL = f"""
WITH plays AS ({_PLAYS}),
g AS (SELECT userId, max(ts) FILTER (WHERE level = 'free') AS last_free_ts,
             min(ts) FILTER (WHERE level = 'paid') AS first_paid_ts
      FROM plays GROUP BY userId)
SELECT CAST(userId AS INTEGER) AS user_id, last_free_ts, first_paid_ts,
       last_free_ts < first_paid_ts AS upgraded
FROM g WHERE last_free_ts IS NOT NULL AND first_paid_ts IS NOT NULL
"""


def session_summary(events: DataFrame) -> DataFrame:
    """Per (session, user id): time span, events, plays and distinct played songs."""
    is_play = F.col("page") == "NextSong"
    return (month_events(events).groupBy("sessionId", "userId")
            .agg(F.min("ts").alias("start_ts"), F.max("ts").alias("end_ts"),
                 F.count(F.lit(1)).alias("events"), F.count_if(is_play).alias("plays"),
                 F.count_distinct(F.when(is_play, F.col("artist")), F.when(is_play, F.col("song")))
                 .alias("songs"))
            .select(F.col("sessionId").alias("session_id"), F.col("userId").alias("user_id"),
                    "start_ts", "end_ts", "events", "plays", "songs"))


SESSION_SUMMARY_SQL = f"""
WITH ev AS ({_EVENTS})
SELECT sessionId AS session_id, userId AS user_id, min(ts) AS start_ts, max(ts) AS end_ts,
       count(*) AS events, count(*) FILTER (WHERE page = 'NextSong') AS plays,
       count(DISTINCT CASE WHEN page = 'NextSong' AND artist IS NOT NULL AND song IS NOT NULL
                           THEN {{'a': artist, 's': song}} END) AS songs
FROM ev GROUP BY sessionId, userId
"""


def user_listening_profile(events: DataFrame) -> DataFrame:
    """Per user: plays, distinct songs and artists, seconds, sessions and active span."""
    return (month_plays(events).groupBy("userId")
            .agg(F.count(F.lit(1)).alias("plays"),
                 F.count_distinct("artist", "song").alias("songs"),
                 F.count_distinct("artist").alias("artists"),
                 F.sum("length").alias("seconds"),
                 F.count_distinct("sessionId").alias("sessions"),
                 F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts"))
            .select(cast_int("userId").alias("user_id"), "plays", "songs", "artists", "seconds",
                    "sessions", "first_ts", "last_ts"))


USER_LISTENING_PROFILE_SQL = f"""
WITH plays AS ({_PLAYS})
SELECT CAST(userId AS INTEGER) AS user_id, count(*) AS plays,
       count(DISTINCT CASE WHEN artist IS NOT NULL AND song IS NOT NULL
                           THEN {{'a': artist, 's': song}} END) AS songs,
       count(DISTINCT artist) AS artists, sum(length) AS seconds,
       count(DISTINCT sessionId) AS sessions, min(ts) AS first_ts, max(ts) AS last_ts
FROM plays GROUP BY userId
"""


def user_registration_cohorts(events: DataFrame) -> DataFrame:
    """Listeners and plays per registration month (taken from each user's first play)."""
    per_user = (month_plays(events).where(F.col("registration").isNotNull()).groupBy("userId")
                .agg(F.count(F.lit(1)).alias("plays"),
                     F.min(F.struct("ts", "registration")).alias("first")))
    reg_ms = F.floor(F.col("first.registration")).cast("bigint")
    return (per_user.groupBy(F.date_format(utc_date(reg_ms), "yyyy-MM").alias("cohort_month"))
            .agg(F.count(F.lit(1)).alias("users"), F.sum("plays").alias("plays")))


USER_REGISTRATION_COHORTS_SQL = f"""
WITH plays AS ({_PLAYS}),
r AS (SELECT userId, registration,
             row_number() OVER (PARTITION BY userId ORDER BY ts, registration) AS rn,
             count(*) OVER (PARTITION BY userId) AS n
      FROM plays WHERE registration IS NOT NULL)
SELECT strftime(DATE '1970-01-01' + CAST(floor(floor(registration) / 86400000) AS INTEGER), '%Y-%m')
         AS cohort_month,
       count(*) AS users, CAST(sum(n) AS BIGINT) AS plays
FROM r WHERE rn = 1 GROUP BY 1
"""


def cancellation_events(events: DataFrame) -> DataFrame:
    """Users who confirmed a cancellation: when, at what level, plays before it."""
    ev = month_events(events)
    cancels = (ev.where(F.col("page") == "Cancellation Confirmation").groupBy("userId")
               .agg(F.min(F.struct("ts", "level")).alias("c"))
               .select("userId", F.col("c.ts").alias("cancel_ts"), F.col("c.level").alias("level")))
    before = (filter_plays(ev).select("userId", "ts")
              .join(cancels.select(F.col("userId").alias("c_user"), "cancel_ts"),
                    F.col("userId") == F.col("c_user"))
              .where(F.col("ts") < F.col("cancel_ts"))
              .groupBy("c_user").agg(F.count(F.lit(1)).alias("plays_before")))
    return (cancels.join(before, cancels["userId"] == before["c_user"], "left")
            .select(F.col("userId").alias("user_id"), "cancel_ts", "level",
                    F.coalesce(F.col("plays_before"), F.lit(0)).cast("bigint").alias("plays_before")))


CANCELLATION_EVENTS_SQL = f"""
WITH ev AS ({_EVENTS}),
c AS (SELECT userId, min(ts) AS cancel_ts FROM ev WHERE page = 'Cancellation Confirmation' GROUP BY userId),
cl AS (SELECT c.userId, c.cancel_ts, min(e.level) AS level FROM c
       JOIN ev e ON e.userId = c.userId AND e.ts = c.cancel_ts AND e.page = 'Cancellation Confirmation'
       GROUP BY c.userId, c.cancel_ts)
SELECT cl.userId AS user_id, cl.cancel_ts, cl.level,
       (SELECT count(*) FROM ev p WHERE p.page = 'NextSong' AND p.userId = cl.userId
                                   AND p.ts < cl.cancel_ts) AS plays_before
FROM cl
"""


def late_event_report(events: DataFrame) -> DataFrame:
    """Log files holding events dated before the file's own date."""
    name_date = F.regexp_extract("source_file", r"(?:^|/)(\d{4}-\d{2}-\d{2})-events-[^/]*\.json$", 1)
    dated = (events.select("source_file", "ts")
             .withColumn("file_date", F.try_to_timestamp(F.nullif(name_date, F.lit("")),
                                                         F.lit("yyyy-MM-dd")).cast("date"))
             .where(F.col("file_date").isNotNull())
             .withColumn("event_date", utc_date("ts")))
    late = F.col("event_date") < F.col("file_date")
    return (dated.groupBy("source_file", "file_date")
            .agg(F.count_if(late).alias("late_rows"), F.count(F.lit(1)).alias("rows"),
                 F.min(F.when(late, F.col("event_date"))).alias("earliest_date"))
            .where(F.col("late_rows") > 0))


LATE_EVENT_REPORT_SQL = f"""
WITH d AS (
  SELECT source_file, ts,
         TRY_CAST(regexp_extract(source_file, '(?:^|/)(\\d{{4}}-\\d{{2}}-\\d{{2}})-events-[^/]*\\.json$', 1) AS DATE)
           AS file_date,
         {_DAY} AS event_date
  FROM listen_events)
SELECT source_file, file_date, count(*) FILTER (WHERE event_date < file_date) AS late_rows,
       count(*) AS rows, min(event_date) FILTER (WHERE event_date < file_date) AS earliest_date
FROM d WHERE file_date IS NOT NULL GROUP BY source_file, file_date
HAVING count(*) FILTER (WHERE event_date < file_date) > 0
"""


# --- jobs over a data folder ----------------------------------------------------

def _job(builder):
    def run(spark: SparkSession, data_dir: str, **params) -> DataFrame:
        return builder(tables.listen_events(spark, data_dir), **params)
    run.__name__ = builder.__name__ + "_job"
    run.__doc__ = builder.__doc__
    return run


plays_by_user_agent_job = _job(plays_by_user_agent)
artist_listeners_job = _job(artist_listeners)
plays_by_level_job = _job(plays_by_level)
plays_by_location_job = _job(plays_by_location)
page_event_mix_job = _job(page_event_mix)
plays_per_day_job = _job(plays_per_day)
error_rate_by_day_job = _job(error_rate_by_day)
plays_by_hour_weekday_job = _job(plays_by_hour_weekday)
weekly_active_users_job = _job(weekly_active_users)
top_played_songs_job = _job(top_played_songs)
top_artists_by_plays_job = _job(top_artists_by_plays)
repeat_listens_job = _job(repeat_listens)
user_level_changes_job = _job(user_level_changes)
session_summary_job = _job(session_summary)
user_listening_profile_job = _job(user_listening_profile)
user_registration_cohorts_job = _job(user_registration_cohorts)
cancellation_events_job = _job(cancellation_events)
late_event_report_job = _job(late_event_report)


def song_duration_by_year_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Duration statistics per release year over the song dimension."""
    songs = star.dim_song(staging.stage_song_catalog(spark, data_dir))
    return (songs.groupBy("year")
            .agg(F.count(F.lit(1)).alias("songs"), F.min("duration").alias("min_duration"),
                 F.max("duration").alias("max_duration"), F.avg("duration").alias("avg_duration")))


SONG_DURATION_BY_YEAR_SQL = f"""
WITH d AS ({star.DIM_SONG_SQL})
SELECT year, count(*) AS songs, min(duration) AS min_duration, max(duration) AS max_duration,
       avg(duration) AS avg_duration
FROM d GROUP BY year
"""


def star_plays_by_weekday_flag_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fact rows, listeners and songs per (weekday flag, hour), joining fact and time."""
    ev = staging.stage_event_log(spark, data_dir)
    fact = star.fact_songplay(ev, staging.stage_song_catalog(spark, data_dir))
    time = star.dim_time(ev)
    return (fact.join(time, fact["start_time"] == time["time_key"])
            .groupBy("weekday", "hour")
            .agg(F.count(F.lit(1)).alias("fact_rows"), F.count_distinct("user_id").alias("users"),
                 F.count_distinct("song_id").alias("songs")))


STAR_PLAYS_BY_WEEKDAY_FLAG_SQL = f"""
WITH f AS ({star.FACT_SONGPLAY_SQL}), t AS ({star.DIM_TIME_SQL})
SELECT t.weekday, t.hour, count(*) AS fact_rows, count(DISTINCT f.user_id) AS users,
       count(DISTINCT f.song_id) AS songs
FROM f JOIN t ON f.start_time = t.time_key GROUP BY t.weekday, t.hour
"""
