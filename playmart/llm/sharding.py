"""Deals documents into shards that all hold the same mixture of sources.

Proportional stratified interleaving: the rows of each source are shuffled by a seeded
hash and ranked, each rank becomes a fraction of its source, and all rows are sorted by
that fraction. Any stretch of this order holds every source in its share of the whole, so
cutting it into equal parts gives shards with the mixture of the corpus and row counts that
differ by at most one.

No source or sort is ever handled by one task. Ranks within a source are counted in slices
of the hash, and places in the order in slices of the fraction; both are even in size
whatever the sources are. Only row counts per slice are added up in a running sum.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from playmart.session import work_dir

# Slices of a source's hash range, and of the sorted order.
SLICES = 1024


def _before(counts: DataFrame, slices: str, *groups: str) -> DataFrame:
    """Adds ``before``, the rows in all earlier slices, and ``in_all`` to counted slices."""
    whole = Window.partitionBy(*groups)
    earlier = whole.orderBy(slices).rowsBetween(Window.unboundedPreceding, -1)
    return counts.select(*groups, slices, F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"),
                         F.sum("n").over(whole).alias("in_all"))


def interleave(rows: DataFrame, source_col: str, shards: int, seed: int = 0, slices: int = SLICES) -> DataFrame:
    """``rows`` with ``shard`` (from 0) and ``slot``, the gapless place in it (from 0).

    The order depends on the seed and the values of the rows alone, not on how they are
    stored; pass only columns that identify a row and join or write the rest afterwards. Rows
    that agree in every column are interchangeable. A NULL source is a source like any other.
    Columns of ``rows`` named like the two new ones are replaced. With fewer rows than shards
    some shards stay empty; an empty table gives no rows. The rows are stored once in the shared
    folder, so that ``rows`` is computed only once.
    """
    given = F.struct(*[F.col(f"`{c}`") for c in rows.columns])
    stored = work_dir(rows.sparkSession, "interleave")
    (rows.select(given.alias("row"), F.coalesce(F.concat(F.lit("="), F.col(f"`{source_col}`").cast("string")), F.lit("")).alias("source"),
                 F.xxhash64(F.lit(seed), F.to_json(given)).alias("order"))
     .withColumn("slice", F.pmod("order", F.lit(slices)).cast("int")).write.parquet(stored))
    shuffled = rows.sparkSession.read.parquet(stored)

    counted = _before(shuffled.groupBy("source", "slice").agg(F.count("*").alias("n")), "slice", "source")
    rank = F.row_number().over(Window.partitionBy("source", "slice").orderBy("order"))
    ranked = (shuffled.withColumn("rank", rank).join(counted, ["source", "slice"])
              .withColumn("fraction", (F.col("before") + F.col("rank") - 0.5) / F.col("in_all"))
              .select("row", "source", "order", "fraction", F.floor(F.col("fraction") * slices).cast("int").alias("part")))

    parts = _before(ranked.groupBy("part").agg(F.count("*").alias("n")), "part")
    place = F.row_number().over(Window.partitionBy("part").orderBy("fraction", "source", "order"))
    # At most ``slices`` rows are broadcast.
    placed = (ranked.withColumn("place", place).join(F.broadcast(parts), "part")
              .withColumn("place", F.col("before") + F.col("place") - 1)
              .withColumn("shard", F.expr(f"place * {shards} div in_all")))
    return placed.select(*[F.col("row").getField(c).alias(c) for c in rows.columns if c.lower() not in ("shard", "slot")],
                         F.col("shard").cast("int").alias("shard"),
                         F.expr(f"place - (shard * in_all + {shards - 1}) div {shards}").alias("slot"))
