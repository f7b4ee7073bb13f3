"""Exact distinct counts over windows of days that slide by a day."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def rolling_distinct(rows: DataFrame, who: str, day: str, lengths: dict[str, int]) -> DataFrame:
    """``day`` and for each of ``lengths`` the distinct ``who`` seen in that many days up to this one.

    Has every day from the first to the last, those without rows included. NULLs in either
    column don't count, and repeated rows change nothing.

    No window is ever gathered. Someone seen on a day is counted from then on until the window
    has passed or they are seen again, whichever comes first. So each day on which someone was
    seen adds one to the count on that day and takes one off later, and the counts are running
    sums of these changes: one row per day and length, whatever the number of rows.
    """
    seen = rows.select(F.col(who).alias("who"), F.col(day).alias("day")).dropna().distinct()
    again = F.lead("day").over(Window.partitionBy("who").orderBy("day"))
    changes = seen.withColumn("again", again).select("day", F.explode(F.array(*[
        F.struct(F.lit(name).alias("name"), F.least("again", F.date_add("day", days)).alias("gone")) for name, days in lengths.items()])).alias("count"))
    steps = changes.select("count.name", F.inline(F.array(F.struct(F.col("day").alias("at"), F.lit(1).alias("step")),
                                                          F.struct(F.col("count.gone").alias("at"), F.lit(-1).alias("step")))))
    days = seen.agg(F.min("day").alias("first"), F.max("day").alias("last")).select(F.explode(F.sequence("first", "last")).alias("at"))
    calendar = days.select(F.explode(F.array(*map(F.lit, lengths))).alias("name"), "at", F.lit(0).alias("step"))
    so_far = F.sum("step").over(Window.partitionBy("name").orderBy("at"))
    return (steps.unionByName(calendar).groupBy("name", "at").agg(F.sum("step").alias("step")).withColumn("active", so_far)
            .join(days, "at", "left_semi").groupBy(F.col("at").alias(day))
            .agg(*[F.max(F.when(F.col("name") == name, F.col("active"))).alias(name) for name in lengths]))
