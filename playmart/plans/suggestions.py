"""Suggestions drawn from what was played: catalog songs for near misses, and what to play next."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from playmart.operators.near_text import join_near
from playmart.plans.reports import month_plays
from playmart.plans.star import PLAYS_SQL
from playmart.schemas import SONG_ID_SENTINEL
from playmart.session import work_dir
from playmart.sources import tables


def plain_text(column: str) -> F.Column:
    """The text in lower case, white space trimmed and single, without one leading 'the '."""
    spaced = F.btrim(F.regexp_replace(F.col(column), r"[ \t\r\n]+", " "), F.lit(" "))
    return F.regexp_replace(F.lower(spaced), "^the ", "")


# Plays that one task counts by artist and title. It then compares their pairs with the catalog, which takes far longer.
COUNTED_PLAYS = 50_000


def missing_pairs(plays: DataFrame, songs: DataFrame) -> DataFrame:
    """Played pairs of artist and song that the catalog doesn't hold exactly, with their plays.

    Plays are counted per pair first, so later joins meet one row per pair, however often it was played.
    They are dealt to as many tasks as they need, so that the pairs of one task stay few in any month.
    """
    named = plays.where("artist IS NOT NULL AND song IS NOT NULL").select("artist", "song")
    played = (named.repartition(named.count() // COUNTED_PLAYS + 1, "artist", "song")
              .groupBy("artist", "song").agg(F.count("*").alias("plays")))
    exact = songs.select(F.col("artist_name").alias("artist"), F.col("title").alias("song")).distinct()
    return played.join(exact, ["artist", "song"], "left_anti")


def near_misses(plays: DataFrame, songs: DataFrame) -> DataFrame:
    """Catalog songs whose artist and title differ from a played pair only in case, spacing or 'The'.

    Pairs that the catalog holds exactly are left out.
    """
    missed = (missing_pairs(plays, songs)
              .withColumn("plain_artist", plain_text("artist")).withColumn("plain_song", plain_text("song")))
    offered = (songs.where(F.col("song_id") != SONG_ID_SENTINEL)
               .select(plain_text("artist_name").alias("plain_artist"), plain_text("title").alias("plain_song"),
                       "song_id", "artist_id").distinct())
    return (missed.join(offered, ["plain_artist", "plain_song"])
            .select("artist", "song", "song_id", "artist_id", "plays"))


def link_near_miss_plays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Catalog songs proposed for the month's played pairs that narrowly miss the catalog."""
    return near_misses(month_plays(tables.listen_events(spark, data_dir)), tables.song_catalog(spark, data_dir))


def misspelled(plays: DataFrame, songs: DataFrame, edits: int = 2) -> DataFrame:
    """Catalog songs whose artist and title are together at most ``edits`` typing mistakes from a played pair."""
    offered = (songs.where(F.col("song_id") != SONG_ID_SENTINEL)
               .select("artist_name", "title", "song_id", "artist_id").distinct())
    return (join_near(missing_pairs(plays, songs), offered, [("artist", "artist_name"), ("song", "title")], edits)
            .groupBy("artist", "song", "song_id", "artist_id").agg(F.min("edits").alias("edits"), F.first("plays").alias("plays")))


def link_misspelled_plays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Catalog songs proposed for the month's played pairs that miss the catalog by a typing mistake or two."""
    return misspelled(month_plays(tables.listen_events(spark, data_dir)), tables.song_catalog(spark, data_dir))


# Songs heard in sessions that one task pairs. Each is in about ten pairs, far more in long sessions.
PAIRED_ROWS = 200_000


def played_together(plays: DataFrame, folder: str, k: int = 10, least_sessions: int = 2) -> DataFrame:
    """For every song the ``k`` others heard in most of the same sessions.

    Songs are numbered once, in a table stored below ``folder``, so that the pairs of a session
    are pairs of numbers. Songs heard in fewer than ``least_sessions`` sessions can't be in any
    result and leave before pairs are made, and each pair is counted in one direction only.
    Sessions are dealt to as many tasks as their songs need, since pairs are many more than songs.
    """
    spark = plays.sparkSession
    heard = plays.where("artist IS NOT NULL AND song IS NOT NULL").select("sessionId", "userId", "artist", "song").distinct()
    (heard.groupBy("artist", "song").agg(F.count("*").alias("n")).where(F.col("n") >= least_sessions)
     .select(F.monotonically_increasing_id().alias("id"), "artist", "song").write.parquet(f"{folder}/songs"))
    songs = spark.read.parquet(f"{folder}/songs")
    heard.join(songs, ["artist", "song"]).select("sessionId", "userId", "id").write.parquet(f"{folder}/heard")
    heard = spark.read.parquet(f"{folder}/heard")
    heard = heard.repartition(heard.count() // PAIRED_ROWS + 1, "sessionId", "userId")
    pairs = (heard.withColumnRenamed("id", "a").join(heard.withColumnRenamed("id", "b"), ["sessionId", "userId"])
             .where("a < b").groupBy("a", "b").agg(F.count("*").alias("sessions"))
             .where(F.col("sessions") >= least_sessions))
    both = pairs.select(F.inline(F.array(F.struct(F.col("a").alias("id"), F.col("b").alias("other"), "sessions"),
                                         F.struct(F.col("b").alias("id"), F.col("a").alias("other"), "sessions"))))
    others = songs.select(F.col("id").alias("other"), F.col("artist").alias("other_artist"), F.col("song").alias("other_song"))
    best = Window.partitionBy("id").orderBy(F.desc("sessions"), "other_artist", "other_song")
    return (both.join(others, "other").withColumn("position", F.row_number().over(best)).where(F.col("position") <= k)
            .join(songs, "id").select("artist", "song", "position", "other_artist", "other_song", "sessions"))


def songs_played_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every song of the month, the ten others most often heard in the same sessions."""
    return played_together(month_plays(tables.listen_events(spark, data_dir)), work_dir(spark, "played_together"))


def _plain_sql(column: str) -> str:
    spaced = f"lower(trim(regexp_replace({column}, '[ \\t\\r\\n]+', ' ', 'g'), ' '))"
    return f"regexp_replace({spaced}, '^the ', '')"


LINK_NEAR_MISS_PLAYS_SQL = f"""
WITH played AS (SELECT artist, song, count(*) AS plays FROM ({PLAYS_SQL})
                WHERE artist IS NOT NULL AND song IS NOT NULL GROUP BY ALL)
SELECT DISTINCT p.artist, p.song, s.song_id, s.artist_id, p.plays
FROM played p JOIN song_catalog s
  ON {_plain_sql('p.artist')} = {_plain_sql('s.artist_name')} AND {_plain_sql('p.song')} = {_plain_sql('s.title')}
WHERE s.song_id <> 'None'
  AND NOT EXISTS (SELECT 1 FROM song_catalog e WHERE e.artist_name = p.artist AND e.title = p.song)
"""

SONGS_PLAYED_TOGETHER_SQL = f"""
WITH heard AS (SELECT DISTINCT sessionId, userId, artist, song FROM ({PLAYS_SQL})
               WHERE artist IS NOT NULL AND song IS NOT NULL),
pairs AS (SELECT a.artist, a.song, b.artist AS other_artist, b.song AS other_song, count(*) AS sessions
          FROM heard a JOIN heard b ON a.sessionId = b.sessionId AND a.userId = b.userId
            AND (a.artist <> b.artist OR a.song <> b.song)
          GROUP BY ALL HAVING count(*) > 1),
ranked AS (SELECT *, CAST(row_number() OVER (PARTITION BY artist, song
             ORDER BY sessions DESC, other_artist, other_song) AS INTEGER) AS position FROM pairs)
SELECT artist, song, position, other_artist, other_song, sessions FROM ranked WHERE position <= 10
"""
