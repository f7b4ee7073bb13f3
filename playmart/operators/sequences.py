"""Finds ordered patterns of events, one step after another, in histories of any length."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playmart.functions import floor_div


def first_in_order(events: DataFrame, by: str, time: str, steps: dict[str, Column], slice_length: int = 600_000) -> DataFrame:
    """For each ``by`` with the first step: when each of ``steps`` was first reached, in columns of their names.

    A step is reached by its first event after (not at) the time of the step before; other events
    may lie in between. Steps not reached are NULL. Times are whole numbers; events with a NULL
    ``by`` or time don't count, and repeated events change nothing.

    The search is an automaton that waits for one step after another. Each slice of time is run
    for every step that it may have to begin with, all slices at once. What they found is then
    strung together: the steps reached so far say which run of the next slice holds. A slice
    holds one entry per moment at most, and a history one entry per slice.
    """
    n = len(steps)
    hits = sum(F.when(condition, F.lit(1 << i)).otherwise(0) for i, condition in enumerate(steps.values()))
    moments = (events.select(F.col(by).alias("by"), F.col(time).cast("long").alias("at"), hits.alias("hits"))
               .where("hits > 0").dropna().groupBy("by", "at").agg(F.bit_or("hits").alias("hits")))
    none = F.array().cast("array<long>")

    def run(first: int) -> Column:
        def go_on(reached: Column, moment: Column) -> Column:
            hit = F.getbit(moment["hits"], F.size(reached) + first) == 1
            return F.when(hit, F.concat(reached, F.array(moment["at"]))).otherwise(reached)
        return F.aggregate("moments", none, go_on)

    slices = (moments.groupBy("by", floor_div("at", slice_length).alias("slice"))
              .agg(F.array_sort(F.collect_list(F.struct("at", "hits"))).alias("moments"))
              .select("by", "slice", F.array(*[run(i) for i in range(n)], none).alias("runs")))
    strung = F.aggregate(F.array_sort(F.collect_list(F.struct("slice", "runs"))), none,
                         lambda reached, s: F.concat(reached, F.element_at(s["runs"], F.size(reached) + 1)))
    reached = slices.groupBy("by").agg(strung.alias("reached")).where(F.size("reached") > 0)
    return reached.select(F.col("by").alias(by), *[F.get("reached", F.lit(i)).alias(name) for i, name in enumerate(steps)])
