"""The user dimension with validity periods.

``dim_user`` holds one row per level a user ever played at, so a join on the user id alone
can match twice. Here every stretch of plays with unchanged names, gender and level is one
row that is valid from its first play until the next stretch starts; a play belongs to the
one row whose period holds its time.

Stretches are found within each user's days first and joined across days afterwards. A user
with a large part of the log is therefore spread over as many tasks as they have days.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from playmart.functions import cast_int, floor_div
from playmart.plans.reports import month_plays
from playmart.plans.star import PLAYS_SQL
from playmart.session import work_dir
from playmart.sources import tables
from playmart.sources.warehouse import sorted_for_storage

VERSION = ["first_name", "last_name", "gender", "level"]
_DAY_MS = 86_400_000


def _stretches(rows: DataFrame, within: list[str]) -> DataFrame:
    """Merge neighbouring rows of equal version; rows are ordered by time, then by version."""
    order = Window.partitionBy(*within).orderBy("valid_from", *VERSION)
    version = F.struct(*VERSION)
    starts = F.when(F.row_number().over(order) == 1, 1).otherwise(
        F.when(version.eqNullSafe(F.lag(version).over(order)), 0).otherwise(1))
    numbered = (rows.withColumn("starts", starts)
                .withColumn("stretch", F.sum("starts").over(order.rowsBetween(Window.unboundedPreceding, 0))))
    return (numbered.groupBy(*within, "stretch", *VERSION)
            .agg(F.min("valid_from").alias("valid_from"), F.sum("plays").alias("plays")).drop("stretch"))


def user_history(plays: DataFrame) -> DataFrame:
    """One row per stretch of a user's plays with the same version; the last has no end."""
    moments = (plays.groupBy(cast_int("userId").alias("user_id"), F.col("firstName").alias("first_name"),
                             F.col("lastName").alias("last_name"), "gender", "level",
                             F.col("ts").cast("bigint").alias("valid_from"))
               .agg(F.count("*").alias("plays"))
               .withColumn("day", floor_div("valid_from", _DAY_MS)))
    periods = _stretches(_stretches(moments, ["user_id", "day"]), ["user_id"])
    following = Window.partitionBy("user_id").orderBy("valid_from", *VERSION)
    # Two stretches can start in one millisecond; which of them comes first follows the same order.
    return periods.select("user_id", *VERSION, "valid_from",
                          F.lead("valid_from").over(following).alias("valid_to"), "plays")


def dim_user_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the dimension from the month's plays and store it sorted by user and start."""
    path = f"{work_dir(spark, 'star')}/dim_user_history"
    history = user_history(month_plays(tables.listen_events(spark, data_dir)))
    sorted_for_storage(history, ["user_id", "valid_from"]).write.parquet(path)
    return spark.read.parquet(path)


DIM_USER_HISTORY_SQL = f"""
WITH plays AS (
  SELECT CAST(userId AS INTEGER) AS user_id, firstName AS first_name, lastName AS last_name, gender, level, ts
  FROM ({PLAYS_SQL})),
ordered AS (
  SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY ts, first_name NULLS FIRST, last_name NULLS FIRST,
                               gender NULLS FIRST, level NULLS FIRST) AS n FROM plays),
changes AS (
  SELECT *, CASE WHEN n > 1 AND (first_name, last_name, gender, level) IS NOT DISTINCT FROM
                      lag((first_name, last_name, gender, level)) OVER (PARTITION BY user_id ORDER BY n)
                 THEN 0 ELSE 1 END AS change FROM ordered),
runs AS (SELECT *, sum(change) OVER (PARTITION BY user_id ORDER BY n) AS run FROM changes),
periods AS (
  SELECT user_id, first_name, last_name, gender, level, run, min(ts) AS valid_from, count(*) AS plays
  FROM runs GROUP BY ALL)
SELECT user_id, first_name, last_name, gender, level, valid_from,
       lead(valid_from) OVER (PARTITION BY user_id ORDER BY run) AS valid_to, plays
FROM periods
"""
