"""A Merkle tree over a dataset, and what its root becomes when a single row changes.

The rows of each group hang, in order, below nodes of three children each, up to one root per
group; the groups' roots hang in order of the groups below the root of the dataset. Every node
is the hash of its children, so the root vouches for every row.

The tree is persistent: a changed row makes a new version that shares all other nodes and
copies only the changed row's ancestors. Tasks build the tree in aligned blocks of some
thousand rows, first upwards to find each block's top, then downwards again with the path from
that top to the root. Versions begin within a block and go on along that path. A group of any
size is many blocks, and each further storey of blocks is thousands of times smaller.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import groupby
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playmart.operators.ranking import numbered_within
from playmart.session import work_dir

CHILDREN, STOREYS = 3, 7
BLOCK = CHILDREN**STOREYS
NODES = "grp string, number long, in_group long, hash string, changed string"


def record_hash(*columns: str | Column) -> Column:
    """SHA-256 of a row's values, each preceded by its length so that no two rows read alike."""
    text = [(F.col(c) if isinstance(c, str) else c).cast("string") for c in columns]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in text]), 256)


class Node(NamedTuple):
    """A node that never changes; its children are shared by all versions of the tree."""

    hash: str
    children: tuple[Node, ...] = ()


def _above(children: tuple[Node, ...]) -> Node:
    return Node(hashlib.sha256("".join(c.hash for c in children).encode()).hexdigest(), children)


def build(hashes: list[str], whole: bool) -> tuple[Node, int]:
    """The top of a block and the storeys below it: all of them, or if it is ``whole`` up to a single node."""
    nodes, storeys = [Node(h) for h in hashes], 0
    while len(nodes) > 1 or not whole and storeys < STOREYS:
        nodes = [_above(tuple(nodes[i:i + CHILDREN])) for i in range(0, len(nodes), CHILDREN)]
        storeys += 1
    return nodes[0], storeys


def replaced(top: Node, storeys: int, number: int, new: str) -> Node:
    """The version of a block in which leaf ``number`` is ``new``: copies that leaf's ancestors only."""
    if not storeys:
        return Node(new)
    at, below = divmod(number, CHILDREN**(storeys - 1))
    return _above((*top.children[:at], replaced(top.children[at], storeys - 1, below, new), *top.children[at + 1:]))


def path_down(top: Node, storeys: int, number: int) -> list[str]:
    """The siblings at each step from leaf ``number`` up to the top, as ``earlier.later``."""
    path = []
    for storey in range(storeys - 1, -1, -1):
        at, number = divmod(number, CHILDREN**storey)
        path.append("".join(c.hash for c in top.children[:at]) + "." + "".join(c.hash for c in top.children[at + 1:]))
        top = top.children[at]
    return path[::-1]


def climb(start: str, path: str) -> str:
    """The root that a node's hash and its path lead to."""
    for step in path.split():
        earlier, later = step.split(".")
        start = hashlib.sha256(f"{earlier}{start}{later}".encode()).hexdigest()
    return start


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    """Group, block number and rows of each block; the rows come sorted."""
    def rows():
        for batch in batches:
            yield from zip(*[batch[c].to_pylist() for c in batch.schema.names])
    for (group, block), found in groupby(rows(), key=lambda r: (r[0], r[1])):
        yield group, block, [r[2:] for r in found]


def _in_batches(rows: Iterator[tuple], schema: pa.Schema, size: int = 2_000) -> Iterator[pa.RecordBatch]:
    held = []
    for row in rows:
        held.append(row)
        if len(held) == size:
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*held), schema.types)], schema=schema)
            held = []
    if held:
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*held), schema.types)], schema=schema)


TOPS = pa.schema([("grp", pa.string()), ("number", pa.int64()), ("in_group", pa.int64()), ("hash", pa.string())])
PLACED = pa.schema([("grp", pa.string()), ("number", pa.int64()), ("hash", pa.string()), ("path", pa.string()),
                    ("version", pa.string()), ("id", pa.int64())])


def _tops(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def tops():
        for group, block, rows in _blocks(batches):
            in_group = rows[0][1]
            top, _ = build([r[2] for r in rows], in_group <= BLOCK)
            yield group, block, -(-in_group // BLOCK), top.hash
    return _in_batches(tops(), TOPS)


def _placed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Every node's path to the root; a block's first row holds the path of its top."""
    def placed():
        for group, block, ((_, _, _, _, _, above), *rows) in _blocks(batches):
            top, storeys = build([r[2] for r in rows], rows[0][1] <= BLOCK)
            for at, (number, _, own, changed, row_id, _) in enumerate(rows):
                version = climb(replaced(top, storeys, at, changed).hash, above) if changed else None
                yield group, number, own, " ".join([*path_down(top, storeys, at), *above.split()]), version, row_id
    return _in_batches(placed(), PLACED)


def _sorted_blocks(nodes: DataFrame) -> DataFrame:
    return nodes.repartition("grp", "block").sortWithinPartitions("grp", "block", "number")


class _Tree:
    """The trees of all groups of ``nodes``: ``grp, number, in_group, hash, changed, id``."""

    def __init__(self, nodes: DataFrame, folder: str):
        self.floors, self.folder, spark = [nodes], folder, nodes.sparkSession
        while True:
            floor = self.floors[-1].select("grp", F.expr(f"number div {BLOCK}").alias("block"), "number", "in_group", "hash")
            path = f"{folder}/floor{len(self.floors)}"
            _sorted_blocks(floor).mapInArrow(_tops, "grp string, number long, in_group long, hash string").write.parquet(path)
            self.floors.append(spark.read.parquet(path))
            if self.floors[-1].where("in_group > 1").isEmpty():
                break
        self.roots = self.floors.pop().select("grp", "hash")

    def placed(self, above: DataFrame) -> DataFrame:
        """All nodes with their paths, given those of the groups' roots: ``grp, number, path``."""
        for floor in reversed(self.floors):
            lower = floor is self.floors[0]
            rows = floor.select("grp", F.expr(f"number div {BLOCK}").alias("block"), "number", "in_group", "hash",
                                *[F.col(c) if lower else F.lit(None).cast(t).alias(c) for c, t in (("changed", "string"), ("id", "long"))],
                                F.lit(None).cast("string").alias("path"))
            heads = above.select("grp", F.col("number").alias("block"), F.lit(-1).cast("long"), F.lit(0).cast("long"),
                                 *[F.lit(None)] * 3, "path")
            above = _sorted_blocks(rows.union(heads)).mapInArrow(_placed, "grp string, number long, hash string, path string, version string, id long")
        return above


def manifest(rows: DataFrame) -> DataFrame:
    """Every row's place in the tree: ``doc_id, leaf, subroot, root, path, version``.

    ``rows`` has ``source, doc_id, leaf`` and ``received``: the group, the order in it, the
    row's hash by ``record_hash``, and its hash as it arrived elsewhere, or NULL to leave the
    row out of the comparison. ``subroot`` is the root of the source. ``path`` lists the
    siblings on the way to ``root``, one step after another as ``earlier.later``. ``version``
    is the root of the tree in which only this row is as received; the row arrived intact if it
    equals ``root``.

    Sources are ordered by their bytes, a NULL source first. A NULL ``doc_id`` comes before
    all others, and rows that share one are ordered by their hash. Other columns aren't read.
    An empty table gives no rows.
    """
    spark, folder = rows.sparkSession, work_dir(rows.sparkSession, "manifest")
    # The groups' names are told from a missing one by their first letter.
    named = rows.select(F.coalesce(F.concat(F.lit("="), F.col("source").cast("string")), F.lit("")).alias("grp"),
                        F.col("doc_id").cast("long").alias("id"), F.col("leaf").alias("hash"), F.col("received").alias("changed"))
    leaves = _Tree(numbered_within(named, ["grp"], ["id", "hash"], f"{folder}/leaves"), folder)
    subroots = numbered_within(leaves.roots.select(F.lit("").alias("all"), F.col("grp").alias("name"), "hash"),
                               ["all"], ["name"], f"{folder}/subroots")
    tops = _Tree(subroots.select(F.col("all").alias("grp"), "number", "in_group", "hash", F.lit(None).cast("string").alias("changed"),
                                 F.lit(None).cast("long").alias("id")), f"{folder}/sources")
    root = tops.roots.first()
    if root is None:
        return spark.createDataFrame([], "doc_id long, leaf string, subroot string, root string, path string, version string")
    start = spark.range(1).select(F.lit("").alias("grp"), F.lit(0).cast("long").alias("number"), F.lit("").alias("path"))
    above = (tops.placed(start).join(subroots.select("number", "name"), "number")
             .select(F.col("name").alias("grp"), F.lit(0).cast("long").alias("number"), "path", F.col("hash").alias("subroot")))
    above.write.parquet(f"{folder}/paths")
    above = spark.read.parquet(f"{folder}/paths")
    return (leaves.placed(above.select("grp", "number", "path")).join(above.select("grp", "subroot"), "grp")
            .select(F.col("id").alias("doc_id"), F.col("hash").alias("leaf"), "subroot", F.lit(root.hash).alias("root"), "path", "version"))
