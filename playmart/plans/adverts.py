"""How adverts affect listening: the advert before each play, and the way from an advert to a paid play."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playmart.functions import cast_int
from playmart.operators.filters import filter_plays
from playmart.operators.sequences import first_in_order
from playmart.operators.time_joins import join_latest_before
from playmart.plans.reports import month_events
from playmart.plans.star import PLAYS_SQL
from playmart.schemas import ADVERT_PAGE, PLAY_PAGE
from playmart.sources import tables


def plays_with_last_advert(events: DataFrame) -> DataFrame:
    """Each play with the latest advert that its user was shown before it, in whatever session."""
    plays = filter_plays(events).select("userId", "sessionId", "ts", "level", "artist", "song")
    adverts = events.where(F.col("page") == ADVERT_PAGE).select("userId", "ts", F.col("sessionId").alias("advert_session"))
    found = join_latest_before(plays, adverts, ["userId"], "ts", {"ts": "advert_ts", "advert_session": "advert_session_id"}, ["advert_session"])
    return found.select(cast_int("userId").alias("user_id"), F.col("sessionId").alias("session_id"), "ts", "level", "artist", "song",
                        "advert_ts", "advert_session_id")


def last_advert_before_play(spark: SparkSession, data_dir: str) -> DataFrame:
    """The month's plays with the latest advert shown before each."""
    return plays_with_last_advert(month_events(tables.listen_events(spark, data_dir)))


def advert_funnel(events: DataFrame) -> DataFrame:
    """When each listener first saw an advert, then opened the upgrade page, then played as a paying user."""
    page, level = F.col("page"), F.col("level")
    steps = {"advert_ts": (page == ADVERT_PAGE) & (level == "free"), "upgrade_ts": page == "Upgrade",
             "paid_play_ts": (page == PLAY_PAGE) & (level == "paid")}
    return first_in_order(events, "userId", "ts", steps).withColumnRenamed("userId", "user_id")


def advert_to_paid_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """The way of the summer's new listeners from an advert to their first paid play."""
    return advert_funnel(tables.read_table(spark, data_dir, "new_listener_events"))


LAST_ADVERT_BEFORE_PLAY_SQL = f"""
WITH adverts AS (SELECT userId AS u, ts AS advert_ts, min(sessionId) AS advert_session_id FROM listen_events
                 WHERE starts_with(source_file, 'log_data/2018/11/2018') AND page = 'Roll Advert' GROUP BY ALL)
SELECT CAST(userId AS INTEGER) AS user_id, sessionId AS session_id, ts, level, artist, song, advert_ts, advert_session_id
FROM ({PLAYS_SQL}) p ASOF LEFT JOIN adverts a ON p.userId = a.u AND p.ts > a.advert_ts
"""

ADVERT_TO_PAID_FUNNEL_SQL = """
WITH adverts AS (SELECT userId AS user_id, min(ts) AS advert_ts FROM new_listener_events
                 WHERE page = 'Roll Advert' AND level = 'free' GROUP BY ALL),
upgrades AS (SELECT user_id, advert_ts, min(ts) AS upgrade_ts FROM adverts LEFT JOIN new_listener_events
               ON userId = user_id AND page = 'Upgrade' AND ts > advert_ts GROUP BY ALL)
SELECT user_id, advert_ts, upgrade_ts, min(ts) AS paid_play_ts FROM upgrades LEFT JOIN new_listener_events
  ON userId = user_id AND page = 'NextSong' AND level = 'paid' AND ts > upgrade_ts GROUP BY ALL
"""
