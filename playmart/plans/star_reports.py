"""Dashboard extracts that join the fact to every dimension."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playmart.functions import cast_int, cast_long
from playmart.plans import star
from playmart.schemas import PLAY_PAGE
from playmart.session import work_dir
from playmart.sources import staging, tables

GROUP = ["year", "week", "artist_id", "level", "gender"]


def looked_up_plays(stage_events: DataFrame, users: DataFrame, times: DataFrame) -> DataFrame:
    """Staged plays with the ``year``, ``week`` and ``gender`` that the dimensions hold for them.

    A user may have several spellings, so each dimension is reduced to one row per key first and
    a play stays one row.
    """
    weeks = times.groupBy("time_key").agg(F.min("year").alias("year"), F.min("week").alias("week"))
    genders = (users.groupBy(F.col("user_id").alias("gender_of"), F.col("level").alias("gender_at"))
               .agg(F.min("gender").alias("gender")))
    plays = star.plays(stage_events).select("artist", "song", "userId", "itemInSession", "ts", "level", "location", "userAgent")
    # There is about one time for every play, too many to copy to each executor.
    return (plays.join(weeks.hint("merge"), cast_long("ts") == F.col("time_key"), "left")
            .join(genders, (cast_int("userId") == F.col("gender_of")) & (F.col("level") == F.col("gender_at")), "left")
            .select(*plays.columns, "year", "week", "gender"))


def weekly_artist_report(fact: DataFrame, songs: DataFrame, artists: DataFrame) -> DataFrame:
    """Fact rows, listeners and titles per week, artist, level and listener's gender.

    ``fact`` carries the year, week and gender of its plays. Listeners and songs are each reduced
    to one row per group before they are counted, so a fact row is counted once, whatever
    spellings and titles the dimensions hold.
    """
    listened = (fact.groupBy(*GROUP, "user_id").agg(F.count("*").alias("fact_rows"))
                .groupBy(*GROUP).agg(F.sum("fact_rows").alias("fact_rows"), F.count("user_id").alias("listeners")))
    titles = songs.where("title IS NOT NULL").select("song_id", "title").distinct()
    titled = (fact.select(*GROUP, "song_id").distinct().join(titles, "song_id").select(*GROUP, "title").distinct()
              .groupBy(*GROUP).agg(F.count("*").alias("titles")))
    # Both hold one row per group at most, NULLs being groups too.
    counted = (listened.withColumn("titles", F.lit(0).cast("bigint"))
               .unionByName(titled.select(*GROUP, F.lit(0).cast("bigint").alias("fact_rows"), F.lit(0).cast("bigint").alias("listeners"), "titles"))
               .groupBy(*GROUP).agg(*[F.sum(c).alias(c) for c in ("fact_rows", "listeners", "titles")]))
    names = artists.groupBy("artist_id").agg(F.min("name").alias("artist_name"))
    return (counted.join(names, "artist_id", "left")
            .select("year", "week", "artist_id", "artist_name", "level", "gender", "fact_rows", "listeners", "titles"))


def star_weekly_artist_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekly listening per artist, level and gender over the month's star tables.

    The plays look up their time and user before they meet the catalog, which makes several fact
    rows of each. They are stored, for listeners and titles are counted from them apart.
    """
    ev, so = staging.stage_event_log(spark, data_dir), staging.stage_song_catalog(spark, data_dir)
    path = f"{work_dir(spark, 'weekly_report')}/plays"
    (looked_up_plays(ev, star.dim_user(ev), star.dim_time(ev)).drop("location", "userAgent")
     .write.option("compression", "zstd").parquet(path))
    plays = (tables.read_in_small_tasks(spark, path)
             .select("*", F.lit(PLAY_PAGE).alias("page"), *[F.lit(None).cast("string").alias(c) for c in ("location", "userAgent")]))
    fact = star.fact_songplay(plays, star.copied_if_small(so), carry=("year", "week", "gender"))
    return weekly_artist_report(fact, star.dim_song(so), star.dim_artist(ev, so))


STAR_WEEKLY_ARTIST_REPORT_SQL = f"""
WITH f AS (SELECT row_number() OVER () AS n, * FROM ({star.FACT_SONGPLAY_SQL})),
looked_up AS (
  SELECT f.*, t.year, t.week,
         (SELECT min(u.gender) FROM ({star.DIM_USER_SQL}) u WHERE u.user_id = f.user_id AND u.level = f.level) AS gender,
         (SELECT min(a.name) FROM ({star.DIM_ARTIST_SQL}) a WHERE a.artist_id = f.artist_id) AS artist_name
  FROM f LEFT JOIN ({star.DIM_TIME_SQL}) t ON t.time_key = f.start_time)
SELECT l.year, l.week, l.artist_id, l.artist_name, l.level, l.gender, count(DISTINCT l.n) AS fact_rows,
       count(DISTINCT l.user_id) AS listeners, count(DISTINCT s.title) AS titles
FROM looked_up l LEFT JOIN ({star.DIM_SONG_SQL}) s ON s.song_id = l.song_id
GROUP BY ALL
"""
