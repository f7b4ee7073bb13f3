"""Exact top-k search by inner product with bounds from segment statistics.

A vector is cut into equal segments. The means of its segments and the lengths of what is
left around them bound how close two vectors can be: within a segment of n components, the
inner product is at most n times the product of the means plus the product of the two
lengths. Few long segments give a rough bound that is cheap for every pair; more and
shorter ones tighten it. For each query the search goes from coarse to fine, drops every
vector whose bound is below the k-th best score known so far, and computes the exact score
only for the survivors. Nothing is approximate: a vector is dropped only if it can't be
among the k best.

Vectors are stored once as blocks of a fixed number of rows. Each block of queries meets
each block of candidates in a task, so neither side has to fit in memory, and only the k
best of a pair of blocks leave the task.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from playmart.session import work_dir

BLOCK_ROWS, QUERY_ROWS = 4096, 1024
SPREAD = 16
SEGMENTS = (4, 16)

# Whole numbers from here on may not fit a double.
EXACT = 2.0**53

BLOCKS = "block long, dims int, ids binary, rows binary, vectors binary"


def segment_features(vectors: np.ndarray, segments: int) -> np.ndarray:
    """Numbers whose inner product bounds that of the vectors from above.

    Per segment: its mean times the root of its length, and the length of the deviation.
    """
    parts = np.array_split(vectors, min(segments, vectors.shape[1]), axis=1)
    means = [p.mean(axis=1) for p in parts]
    deviations = [np.linalg.norm(p - m[:, None], axis=1) for p, m in zip(parts, means)]
    return np.stack([m * np.sqrt(p.shape[1]) for p, m in zip(parts, means)] + deviations, axis=1)


def exact_scores(queries: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    """Inner products of whole-number vectors, exact also where a double can't hold them."""
    scores = queries @ vectors.T
    unsure = np.outer(np.abs(queries).max(axis=1), np.abs(vectors).max(axis=1)) * queries.shape[1] >= EXACT
    if not unsure.any():
        return scores.astype(np.int64)
    exact = np.where(unsure, 0, scores).astype(np.int64).astype(object)
    for q, v in zip(*np.nonzero(unsure)):
        exact[q, v] = sum(int(a) * int(b) for a, b in zip(queries[q], vectors[v]))
    return exact


def best_pairs(queries: np.ndarray, vectors: np.ndarray, own: np.ndarray, ids: np.ndarray, k: int,
               segments: tuple[int, ...] = SEGMENTS) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Query places, vector places and exact scores that hold each query's ``k`` best.

    ``own`` is the place of the query itself among the vectors, or -1. Whole-number vectors are
    expected, so scores are exact and a bound may be rounded by half without losing a tie.
    """
    if not len(vectors):
        return (np.zeros(0, np.int64),) * 3
    features = [(segment_features(queries, s), segment_features(vectors, s)) for s in segments]
    # What rounding can take off a bound: half a unit, more where numbers are very large.
    slack = 0.5 + 1e-12 * np.outer(np.linalg.norm(queries, axis=1), np.linalg.norm(vectors, axis=1))
    bounds = features[0][0] @ features[0][1].T + slack
    has_own = np.flatnonzero(own >= 0)
    bounds[has_own, own[has_own]] = -np.inf
    # The k vectors with the highest rough bounds give a first k-th best score to beat.
    first = np.argpartition(-bounds, min(k, len(vectors)) - 1, axis=1)[:, :k]
    scores = np.einsum("qd,qkd->qk", queries, vectors[first]) - np.take_along_axis(slack, first, 1)
    scores[np.take_along_axis(bounds, first, 1) == -np.inf] = -np.inf
    beaten = scores.min(axis=1) if first.shape[1] == k else np.full(len(queries), -np.inf)
    alive = (bounds >= beaten[:, None]) & (bounds > -np.inf)
    for fine_queries, fine_vectors in features[1:]:
        # Vectors that no query of the block needs any more are left out of the finer sums.
        some = np.flatnonzero(alive.any(axis=0))
        alive[:, some] &= fine_queries @ fine_vectors[some].T + slack[:, some] >= beaten[:, None]
    some = np.flatnonzero(alive.any(axis=0))
    found, alive = exact_scores(queries, vectors[some]), alive[:, some]
    if len(some) > k:
        # Only scores that reach the k-th best need sorting; rounding can't change which do.
        rough = np.where(alive, found.astype(np.float64), -np.inf)
        least = -np.partition(-rough, k - 1, axis=1)[:, k - 1]
        alive &= rough >= (least - 1e-12 * np.abs(np.where(np.isfinite(least), least, 0)))[:, None]
    query, vector = np.nonzero(alive)
    exact, vector = found[query, vector], some[vector]
    order = np.lexsort((ids[vector], -exact, query)) if exact.dtype != object else np.array(
        sorted(range(len(query)), key=lambda i: (query[i], -exact[i], ids[vector[i]])), np.int64)
    query, vector, exact = query[order], vector[order], exact[order]
    rank = np.arange(len(query)) - np.searchsorted(query, query)
    within = np.clip(exact[rank < k], -2**63, 2**63 - 1) if exact.dtype == object else exact[rank < k]
    return query[rank < k], vector[rank < k], within.astype(np.int64)


def _blocks(rows: DataFrame, size: int) -> DataFrame:
    """Pack ``id, row_id, vector`` into blocks of up to ``size`` vectors with the same number of components."""
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        made, open_blocks = TaskContext.get().partitionId() << 32, {}

        def block(dims: int) -> pa.RecordBatch:
            nonlocal made
            ids, numbers, vectors = zip(*open_blocks.pop(dims))
            made += 1
            return pa.RecordBatch.from_pydict({
                "block": [made - 1], "dims": pa.array([dims], pa.int32()), "ids": [np.array(ids, "<i8").tobytes()],
                "rows": [np.array(numbers, "<i8").tobytes()], "vectors": [np.stack(vectors).astype("<f8").tobytes()]})

        for batch in batches:
            for vec_id, number, vector in zip(*(batch[c].to_pylist() for c in ("id", "row_id", "vector"))):
                waiting = open_blocks.setdefault(len(vector), [])
                waiting.append((vec_id, number, np.array(vector, np.float64)))
                if len(waiting) == size:
                    yield block(len(vector))
        for dims in list(open_blocks):
            yield block(dims)

    return rows.mapInArrow(pack, BLOCKS)


def top_k(vectors: DataFrame, is_query: str, k: int = 5, id_col: str = "vec_id", vector_col: str = "embedding",
          scale: int = 256) -> DataFrame:
    """``query_id, rank, vec_id, score``: the ``k`` highest inner products of every query row.

    Components become ``floor(scale * x)``, so scores are whole numbers. ``is_query`` is a
    condition on ``id`` that selects the queries; every other row is a candidate, also one
    that repeats the query's id or vector, and ties go to the smaller id. With fewer
    candidates than ``k``, all are returned. Rows without an id, and vectors that are NULL,
    empty or hold a component that is missing or not finite, take no part; vectors are
    compared with those of the same length. Components may be of any size; a score beyond 64 bits
    counts in full for the rank and is returned as the nearest 64-bit number. Other columns aren't read.
    """
    spark, path = vectors.sparkSession, work_dir(vectors.sparkSession, "vectors")
    # Doubles of 2**52 and more are whole numbers already.
    floor = lambda x: F.when(F.abs(x) < 2.0**52, F.floor(x).cast("double")).otherwise(x)
    whole = F.transform(F.col(vector_col), lambda x: floor(x.cast("double") * scale))
    usable = F.forall(F.col(vector_col), lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    (vectors.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col))
     .where(F.col("id").isNotNull() & (F.size(vector_col) > 0) & usable)
     .select("id", whole.alias("vector"), F.monotonically_increasing_id().alias("row_id")).write.parquet(f"{path}/rows"))
    rows = spark.read.parquet(f"{path}/rows")
    _blocks(rows, BLOCK_ROWS).write.parquet(f"{path}/vectors")
    queries = rows.where(F.expr(is_query))
    _blocks(queries.repartition(max(1, queries.count() // QUERY_ROWS)), QUERY_ROWS).write.parquet(f"{path}/queries")

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def matrix(row: dict, side: str) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
            ids, numbers = (np.frombuffer(row[f"{side}_{c}"], "<i8") for c in ("ids", "rows"))
            return ids, numbers, np.frombuffer(row[f"{side}_vectors"], "<f8").reshape(len(ids), -1)

        for batch in batches:
            for at in range(batch.num_rows):
                row = batch.slice(at, 1).to_pylist()[0]
                (query_ids, query_rows, wanted), (ids, numbers, held) = matrix(row, "q"), matrix(row, "v")
                order = np.argsort(numbers)
                place = order[np.minimum(np.searchsorted(numbers, query_rows, sorter=order), len(numbers) - 1)]
                own = np.where(numbers[place] == query_rows, place, -1)
                query, vector, score = best_pairs(wanted, held, own, ids, k)
                yield pa.RecordBatch.from_pydict({"query_row": query_rows[query], "query_id": query_ids[query],
                                                  "vec_id": ids[vector], "score": score})

    def side(name: str, prefix: str) -> DataFrame:
        return spark.read.parquet(f"{path}/{name}").select("dims", "block", *[F.col(c).alias(f"{prefix}_{c}") for c in ("ids", "rows", "vectors")])

    asked, held = side("queries", "q"), side("vectors", "v")
    # Block numbers alone tell which blocks meet; SPREAD tasks share the vectors for one block of queries.
    meets = asked.groupBy("dims").agg(F.collect_list("block").alias("query_block"))
    pairs = (held.join(meets, "dims").withColumn("part", F.pmod(F.xxhash64("block"), F.lit(SPREAD)))
             .withColumn("query_block", F.explode("query_block")).drop("dims", "block")
             .join(asked.select(F.col("block").alias("query_block"), F.explode(F.sequence(F.lit(0).cast("long"), F.lit(SPREAD - 1).cast("long"))).alias("part"),
                                "q_ids", "q_rows", "q_vectors"), ["query_block", "part"]))
    found = pairs.mapInArrow(search, "query_row long, query_id long, vec_id long, score long")
    best = Window.partitionBy("query_row").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
