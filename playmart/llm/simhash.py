"""Near-duplicate documents by SimHash fingerprints and a join of binary tries.

A fingerprint has 64 bits, each set if it is set in most hashes of the text's word
shingles. Documents are linked if their fingerprints differ in at most three bits, and
linked documents form groups.

All distinct fingerprints, sorted, are the leaves of a binary trie. The join walks the trie
against itself: it starts from the pair of roots, steps to the pairs of their children, adds
one to a pair's difference where the two branches part, and drops a pair as soon as the
difference exceeds the limit. The top of the trie is cut into subtrees of bounded size, and
each pair of subtrees that may still hold links is joined by a task of its own. A subtree
that holds very many similar documents is cut deeper. As fingerprints are distinct and have
only some 40,000 neighbours within three bits, a task's work stays in proportion to its rows.
Tasks return just enough links to connect what belongs together, never all pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from playmart.operators.components import connected_components
from playmart.session import work_dir

SHINGLE_WORDS, MAX_BITS = 3, 3
# Least and most fingerprints of a subtree that one task joins with another.
SUBTREE, LARGEST_SUBTREE = 1 << 12, 1 << 22
# Node pairs that a walk holds at a time for each level.
FRONTIER = 1 << 19


def fingerprint(text: bytes | None, width: int = SHINGLE_WORDS) -> int:
    """SimHash of the lower-cased text's word shingles; zero for a text without words."""
    import xxhash

    # On bytes, lower() changes A-Z alone and split() cuts at ASCII white space.
    words = (text or b"").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    begins = np.append(0, ends[:-1] + 1)
    n = max(1, len(words) - width + 1)
    hashed = xxhash.xxh64_intdigest
    hashes = np.fromiter((hashed(joined[a:b], 42) for a, b in zip(begins[:n].tolist(), ends[-n:].tolist())), np.uint64, n)
    ones = np.zeros(64, np.int64)
    for first in range(0, n, 1 << 16):
        ones += np.unpackbits(hashes[first:first + (1 << 16)].astype(">u8").view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > n).tobytes(), "big")


def differing_bits(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return np.bitwise_count(a ^ b)


def _child_bounds(values: np.ndarray, ones: np.ndarray, low: np.ndarray, high: np.ndarray) -> np.ndarray:
    """Where the branch of set bits begins in each node; values are sorted."""
    return high - (ones[high] - ones[low])


def trie_links(left: np.ndarray, right: np.ndarray | None, limit: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Places of all pairs within ``limit`` differing bits; ``right`` None joins ``left`` with itself.

    Both hold distinct sorted fingerprints. A node is a stretch of them that shares its
    leading bits.
    """
    own = right is None
    right = left if own else right
    if not len(left) or not len(right):
        return
    counts: dict[int, tuple[np.ndarray, np.ndarray]] = {}

    def ones(depth: int) -> tuple[np.ndarray, np.ndarray]:
        if depth not in counts:
            counts[depth] = tuple(np.append(0, np.cumsum((v >> np.uint64(63 - depth)) & np.uint64(1), dtype=np.int64))
                                  for v in ((left,) if own else (left, right)))
        return counts[depth][0], counts[depth][-1]

    stack = [(0, np.array([[0], [len(left)], [0], [len(right)], [0]], np.int64))]
    while stack:
        depth, nodes = stack.pop()
        if nodes.shape[1] > FRONTIER:
            half = nodes.shape[1] // 2
            stack += [(depth, nodes[:, :half]), (depth, nodes[:, half:])]
            continue
        a, a_end, b, b_end, bits = nodes
        single = (a_end - a == 1) & (b_end - b == 1)
        if single.any():
            i, j = a[single], b[single]
            near = differing_bits(left[i], right[j]) <= limit
            if own:
                near &= i != j
            yield i[near], j[near]
            a, a_end, b, b_end, bits = nodes[:, ~single]
        if not len(a) or depth == 64:
            continue
        ones_left, ones_right = ones(depth)
        a_mid, b_mid = _child_bounds(left, ones_left, a, a_end), _child_bounds(right, ones_right, b, b_end)
        same = (a == b) & (a_end == b_end) if own else np.zeros(len(a), bool)
        children = np.concatenate([
            np.stack([a, a_mid, b, b_mid, bits]), np.stack([a_mid, a_end, b_mid, b_end, bits]),
            np.stack([a, a_mid, b_mid, b_end, bits + 1]),
            # A node paired with itself meets each pair of different branches once.
            np.stack([a_mid, a_end, b, b_mid, bits + 1])[:, ~same]], axis=1)
        alive = (children[1] > children[0]) & (children[3] > children[2]) & (children[4] <= limit)
        if alive.any():
            stack.append((depth + 1, children[:, alive]))


def join_roots(roots: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The least member of each member's group, after joining the groups of ``a`` and ``b``."""
    while True:
        x, y = roots[a], roots[b]
        apart = x != y
        if not apart.any():
            return roots
        a, b, x, y = a[apart], b[apart], x[apart], y[apart]
        np.minimum.at(roots, np.maximum(x, y), np.minimum(x, y))
        while (roots[roots] != roots).any():
            roots = roots[roots]


def _subtrees(prints: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """First fingerprint and depth of each subtree; they cover all 64-bit numbers.

    Counts by leading byte, then by the next byte of crowded subtrees alone, until none is too
    large. About sixteen subtrees are enough for up to some fifty million fingerprints, so each
    is sent to few tasks; beyond that, their number grows with the data and their size doesn't.
    """
    total = prints.count()
    most = min(max(SUBTREE, total // 12), LARGEST_SUBTREE)
    done, crowded, depth = [], None, 0
    while crowded is None or crowded:
        depth += 8
        lead = F.shiftrightunsigned("print", 64 - depth)
        inside = prints if crowded is None else prints.where(F.shiftrightunsigned("print", 72 - depth).isin(crowded))
        counts = {r[0]: r[1] for r in inside.groupBy(lead).count().collect()}
        parents, crowded = [0] if crowded is None else crowded, []
        for parent in parents:
            # Halve a node until its parts are small enough or its bits are used up.
            nodes = [(parent << 8, 8)]
            while nodes:
                first, free = nodes.pop()
                rows = sum(counts.get(first + i, 0) for i in range(1 << free))
                if rows > most and free:
                    nodes += [(first, free - 1), (first + (1 << free - 1), free - 1)]
                elif rows > most and depth < 64:
                    crowded.append(first)
                else:
                    done.append((first << (64 - depth), depth - free))
    done.sort()
    return np.array([d[0] for d in done], np.uint64), np.array([d[1] for d in done], np.int64)


def _subtree_pairs(firsts: np.ndarray, depths: np.ndarray, limit: int) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of subtrees whose shared leading bits differ in at most ``limit`` places."""
    pairs = []
    for i in range(len(firsts)):
        rest = np.minimum(depths[i], depths[i:])
        apart = (firsts[i] ^ firsts[i:]) >> np.minimum(64 - rest, 63).astype(np.uint64)
        near = np.flatnonzero((np.bitwise_count(apart) <= limit) | (rest == 0)) + i
        pairs.append(np.stack([np.full(len(near), i), near]))
    return tuple(np.concatenate(pairs, axis=1))


def near_links(prints: DataFrame, limit: int = MAX_BITS) -> DataFrame:
    """``a, b``: links that connect all fingerprints within ``limit`` bits of each other.

    ``prints`` holds distinct ones in a long column ``print``.
    """
    firsts, depths = _subtrees(prints)
    one, other = _subtree_pairs(firsts, depths, limit)
    # For each subtree the pairs it belongs to, and whether as the second of two.
    members = np.concatenate([np.stack([one, np.arange(len(one)), np.zeros_like(one)]),
                              np.stack([other, np.arange(len(one)), np.ones_like(one)])[:, one != other]], axis=1)
    members = members[:, np.argsort(members[0], kind="stable")]
    begins = np.searchsorted(members[0], np.arange(len(firsts) + 1))

    def route(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = batch["print"].to_numpy()
            for some in np.array_split(values, len(values) // 10_000 + 1):
                subtree = np.searchsorted(firsts, some.view(np.uint64), "right") - 1
                times = begins[subtree + 1] - begins[subtree]
                at = np.repeat(begins[subtree] - np.cumsum(times) + times, times) + np.arange(times.sum())
                yield pa.RecordBatch.from_pydict({"pair": members[1][at].astype(np.int32), "second": members[2][at].astype(bool),
                                                  "print": np.repeat(some, times)})

    def join(table: pa.Table) -> pa.Table:
        values, second = table["print"].to_numpy().view(np.uint64), table["second"].to_numpy()
        left, right = np.sort(values[~second]), np.sort(values[second])
        own = one[table["pair"][0].as_py()] == other[table["pair"][0].as_py()]
        nodes = left if own else np.concatenate([left, right])
        roots = np.arange(len(nodes))
        for a, b in trie_links(left, None if own else right, limit):
            roots = join_roots(roots, a, b if own else b + len(left))
        linked = np.flatnonzero(roots != np.arange(len(nodes)))
        return pa.table({"a": nodes[linked].view(np.int64), "b": nodes[roots[linked]].view(np.int64)})

    return (prints.mapInArrow(route, "pair int, second boolean, print long")
            .groupBy("pair").applyInArrow(join, "a long, b long"))


class NearDuplicates:
    """Groups of near-duplicate documents, with their stored rows.

    ``groups`` has a row per document: ``row_id, doc_id, fingerprint`` (a long),
    ``component_id`` (the smallest id in its group) and ``chosen``, true for one document of
    each group: that with the smallest id, and of rows that share it the first stored.
    Texts without words share the fingerprint zero and so form one group with whatever lies
    near it. A NULL id counts as larger than any other; a group without ids has a NULL
    ``component_id``. An empty table gives no rows.
    """

    def __init__(self, docs: DataFrame, carry: list[str], id_col: str = "doc_id", text_col: str = "text",
                 width: int = SHINGLE_WORDS, limit: int = MAX_BITS):
        def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                prints = np.fromiter((fingerprint(t.as_py(), width) for t in batch["text"]), np.uint64, batch.num_rows)
                yield pa.RecordBatch.from_arrays([batch["row"], batch["doc_id"], pa.array(prints.view(np.int64))],
                                                 ["row", "doc_id", "print"])

        spark = docs.sparkSession
        given = docs.select(F.struct(*[F.col(f"`{c}`") for c in carry]).alias("row"), F.col(id_col).cast("long").alias("doc_id"),
                            F.col(text_col).cast("string").cast("binary").alias("text"))
        schema = StructType([given.schema["row"], given.schema["doc_id"]]).add("print", "long")
        path = work_dir(spark, "simhash")
        given.mapInArrow(hashed, schema).withColumn("row_id", F.monotonically_increasing_id()).write.option("compression", "zstd").parquet(f"{path}/rows")
        self.rows = spark.read.parquet(f"{path}/rows")

        place = F.struct(F.col("doc_id").isNull().alias("last"), "doc_id", "row_id")
        self.rows.groupBy("print").agg(F.min(place).alias("first")).write.parquet(f"{path}/prints")
        prints = spark.read.parquet(f"{path}/prints")
        labels = connected_components(near_links(prints.select("print"), limit), "a", "b")
        grouped = (prints.join(labels, prints["print"] == labels["node"], "left")
                   .select("print", F.coalesce("component", "print").alias("component"), "first"))
        firsts = grouped.groupBy("component").agg(F.min("first").alias("chosen"))
        named = grouped.join(firsts, "component").select("print", "chosen")
        self.groups = self.rows.select("row_id", "doc_id", "print").join(named, "print").select(
            "row_id", "doc_id", F.col("print").alias("fingerprint"), F.col("chosen.doc_id").alias("component_id"),
            (F.col("row_id") == F.col("chosen.row_id")).alias("chosen"))
        self._chosen = firsts.select(F.col("chosen.row_id").alias("row_id"))

    def one_of_each(self) -> DataFrame:
        """The carried columns of one document per group."""
        # Row numbers are hashed in the tasks, so the documents needn't be sorted.
        return self.rows.join(self._chosen.hint("shuffle_hash"), "row_id", "left_semi").select("row.*")
