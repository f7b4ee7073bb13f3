"""Places of rows in a global order, counted without a sort or a window in one task.

Rows are range-partitioned by the order and stored once. Each stored partition then needs only
the number of rows in the partitions before it, and those counts are one row per partition
(and group), however many rows there are. A value or group that holds a large part of the rows
spreads over many partitions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def stored_in_order(rows: DataFrame, order: list[str], folder: str) -> DataFrame:
    """``rows`` with ``part`` and ``place``, stored below ``folder`` in ascending order (NULLs first).

    ``place`` ascends with the order over the whole table and has no gaps within a ``part``.
    """
    keys = [F.col(c).asc_nulls_first() for c in order]
    (rows.repartitionByRange(*keys).sortWithinPartitions(*keys)
     .select("*", F.spark_partition_id().alias("part"), F.monotonically_increasing_id().alias("place"))
     .write.option("compression", "zstd").parquet(folder))
    return rows.sparkSession.read.parquet(folder)


def numbered_within(rows: DataFrame, groups: list[str], order: list[str], folder: str) -> DataFrame:
    """``rows`` with ``number``, the place within the group from 0, and ``in_group``, its rows in all.

    NULL is a group like any other. Rows that agree in all of ``order`` may take either's number.
    """
    stored = stored_in_order(rows, [*groups, *order], folder)
    whole = Window.partitionBy(*groups)
    earlier = whole.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    shifts = (stored.groupBy(*groups, "part").agg(F.count("*").alias("n"), F.min("place").alias("first"))
              .select(F.struct(*groups, "part").alias("key"), (F.coalesce(F.sum("n").over(earlier), F.lit(0)) - F.col("first")).alias("shift"),
                      F.sum("n").over(whole).alias("in_group")))
    return (stored.join(shifts, F.struct(*groups, "part").eqNullSafe(F.col("key")))
            .select(*rows.columns, (F.col("place") + F.col("shift")).alias("number"), "in_group"))


def running_totals(rows: DataFrame, order: str, sums: list[str], folder: str) -> DataFrame:
    """``order`` and ``sums`` with, for each row, the totals up to it (``<sum>_so_far``) and of all rows (``<sum>_in_all``).

    ``order`` is unique. Totals within a stored part are added to those of the parts before it.
    """
    stored = stored_in_order(rows.select(order, *sums), [order], folder)
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    # One row per part; Spark warns that this small window has one partition.
    parts = (stored.groupBy("part").agg(*[F.sum(c).alias(c) for c in sums])
             .select("part", *[F.coalesce(F.sum(c).over(before), F.lit(0)).alias(f"{c}_before") for c in sums],
                     *[F.sum(c).over(Window.partitionBy()).alias(f"{c}_in_all") for c in sums]))
    within = Window.partitionBy("part").orderBy("place").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (stored.join(parts, "part")
            .select(order, *sums, *[(F.sum(c).over(within) + F.col(f"{c}_before")).alias(f"{c}_so_far") for c in sums],
                    *[f"{c}_in_all" for c in sums]))
