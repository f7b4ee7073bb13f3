"""Joins on time: the latest earlier row of another table, and intervals that overlap.

Both cut time into pieces, so that the rows of one busy key spread over many tasks, and both
send each row to a bounded number of them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from playmart.functions import floor_div

HOUR_MS = 3_600_000
# Intervals of up to 2**17 ms (two minutes) share the smallest cells; each further level is 8 times longer.
LEVELS = range(17, 63, 3)


def join_latest_before(left: DataFrame, right: DataFrame, by: list[str], time: str, taken: dict[str, str],
                       ties: list[str], or_equal: bool = False, slice_length: int = HOUR_MS) -> DataFrame:
    """Each row of ``left`` with the columns ``taken`` from the latest earlier row of ``right``.

    Rows belong together if they agree in the columns ``by``; ``time`` is a whole number on both
    sides. ``taken`` maps columns of ``right`` to their new names; they are NULL where no row is
    earlier. Of several rows at the same time, that with the smallest ``ties`` counts. With
    ``or_equal`` a row at the same time is early enough. A NULL key or time matches nothing.
    Every row of ``left`` appears exactly once, repeated ones too.

    Time is cut into slices. Within one, both sides pass by in order of time. Of each slice only
    its last row of ``right`` goes on to later ones, so a key that holds much of the data is
    handled by as many tasks as it has slices.
    """
    found = F.struct(*[F.col(c).alias(n) for c, n in taken.items()])
    usable = right.where(F.col(time).isNotNull()).dropna(subset=by)
    offered = (usable.groupBy(*by, time).agg(F.min_by(found, F.struct(*ties)).alias("_found"))
               .withColumn("_slice", floor_div(time, slice_length)))
    rows = left.select(*by, time, F.struct(*left.columns).alias("_row")).withColumn("_slice", floor_div(time, slice_length))

    last_in_slice = offered.groupBy(*by, "_slice").agg(F.max_by("_found", time).alias("_last"))
    wanted = rows.select(*by, "_slice").dropna().distinct()
    earlier = Window.partitionBy(*by).orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    carried = (wanted.join(last_in_slice, [*by, "_slice"], "full")
               .withColumn("_carried", F.last("_last", ignorenulls=True).over(earlier)).drop("_last"))

    passed = Window.partitionBy(*by, "_slice").orderBy(time).rangeBetween(Window.unboundedPreceding, 0 if or_equal else -1)
    both = rows.unionByName(offered, allowMissingColumns=True).withColumn("_latest", F.last("_found", ignorenulls=True).over(passed))
    latest = F.coalesce("_latest", "_carried")
    return (both.where(F.col("_row").isNotNull()).join(carried, [*by, "_slice"], "left")
            .select("_row.*", *[latest[n].alias(n) for n in taken.values()]))


def overlapping_pairs(intervals: DataFrame, by: str, name: str, start: str, end: str) -> DataFrame:
    """``by, a, b, start, end``: all pairs of intervals of one ``by`` that share a moment, and which they share.

    An interval lasts from ``start`` to ``end``, both included, and ``name`` is unique within
    ``by``; ``a`` is the smaller of the two names. Intervals with a NULL in any of these columns
    pair with nothing.

    An interval lies in one or two cells of the smallest level whose cells are no shorter than it
    is. It meets those of its own level there, and looks for longer ones in the cells of each
    higher level. So short intervals are only compared with near ones, and long ones aren't
    copied into many cells. Of two cells that a pair shares, the first counts.
    """
    level = F.coalesce(*[F.when(F.col("end") - F.col("start") < 1 << n, n) for n in LEVELS], F.lit(LEVELS[-1]))
    given = (intervals.select(F.col(by).alias("by"), F.col(name).alias("name"), F.col(start).alias("start"), F.col(end).alias("end"))
             .dropna().withColumn("own", level))
    # Only levels that some interval has are searched.
    highest = given.agg(F.max("own")).first()[0] or LEVELS[0]
    cells = lambda n: F.sequence(F.shiftright("start", n), F.shiftright("end", n))
    searched = F.array(*[F.struct(F.lit(n).alias("level"), cells(n).alias("cells")) for n in LEVELS if n <= highest])
    spread = (given.select("*", F.explode(F.filter(searched, lambda s: s["level"] >= F.col("own"))).alias("at"))
              .select("by", "name", "start", "end", "own", "at.level", F.explode("at.cells").alias("cell")))
    names = {c: f"{c}_2" for c in ("name", "start", "end", "own")}
    homes = spread.where("level = own").withColumnsRenamed(names)
    first_shared = F.greatest(*[F.expr(f"shiftright({c}, level)") for c in ("start", "start_2")])
    return (spread.join(homes, ["by", "level", "cell"])
            .where("(own < level OR name < name_2) AND start <= end_2 AND start_2 <= end").where(F.col("cell") == first_shared)
            .select(F.col("by").alias(by), F.least("name", "name_2").alias("a"), F.greatest("name", "name_2").alias("b"),
                    F.greatest("start", "start_2").alias("start"), F.least("end", "end_2").alias("end")))
