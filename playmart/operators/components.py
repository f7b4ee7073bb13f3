"""Connected components of any graph, in a number of rounds that grows with its logarithm.

Each round first hangs every node's larger neighbours on its least neighbour, then every
node and its smaller neighbours on the least of them. Long chains halve and halve again,
until each component is a star around its least node. All steps are grouped minimums
(partly done before the shuffle) and equi-joins against one row per node, so adaptive
execution can split a hub with very many edges. The edges are written to the shared folder
after every round; a lost executor costs at most that round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playmart.session import work_dir


def _least(edges: DataFrame, node: str, other: str) -> DataFrame:
    return edges.groupBy(node).agg(F.min(other).alias("least"))


def connected_components(edges: DataFrame, left: str, right: str) -> DataFrame:
    """``node, component`` for every node with an edge; a component is named by its least node.

    Both columns must have one type with an order. Edges with a NULL end are ignored, loops
    and repeated edges do no harm, and no edges give no rows.
    """
    spark, root = edges.sparkSession, work_dir(edges.sparkSession, "components")

    def stored(frame: DataFrame, name: str) -> tuple[DataFrame, tuple]:
        frame.write.parquet(f"{root}/{name}")
        kept = spark.read.parquet(f"{root}/{name}")
        # Rows are distinct, so their count and two sums of hashes tell whether they changed.
        state = kept.agg(F.count("*"), F.sum(F.xxhash64("hi", "lo").cast("decimal(38,0)")),
                         F.sum(F.hash("lo", "hi").cast("long"))).first()
        return kept, tuple(state)

    ends = edges.select(F.col(left).alias("a"), F.col(right).alias("b")).where("a IS NOT NULL AND b IS NOT NULL")
    given, state = stored(ends.select(F.greatest("a", "b").alias("hi"), F.least("a", "b").alias("lo")).distinct(), "links")
    links, before, turn = given.where("hi != lo"), None, 0
    while state != before:
        both = links.select(F.col("hi").alias("node"), F.col("lo").alias("near")).unionByName(
            links.select(F.col("lo").alias("node"), F.col("hi").alias("near")))
        least = _least(both, "node", "near").withColumn("least", F.least("node", "least"))
        large = (both.where("near > node").join(least, "node")
                 .select(F.col("near").alias("hi"), F.col("least").alias("lo")).distinct())
        least = _least(large, "hi", "lo")
        small = (large.join(least, "hi").where("lo != least").select(F.col("lo").alias("hi"), F.col("least").alias("lo"))
                 .unionByName(least.select("hi", F.col("least").alias("lo"))).distinct())
        turn += 1
        before = state
        links, state = stored(small, f"round_{turn}")
    found = links.select(F.col("hi").alias("node"), F.col("lo").alias("component"))
    return (found.unionByName(found.select(F.col("component").alias("node"), "component"))
            .unionByName(given.where("hi = lo").select(F.col("hi").alias("node"), F.col("lo").alias("component")))
            .groupBy("node").agg(F.min("component").alias("component")))
