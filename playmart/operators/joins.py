"""Joins on several key pairs.

``join_any_key`` matches a row pair when *any* key pair is equal. Written as one
join condition with ``OR``, Spark can only run it as a nested-loop join, which
compares every left row with every right row. Here each side is expanded into
one row per key pair, tagged with the pair's position, and joined on
``(position, key)``: a single equi-join that Spark can hash or sort-merge, that
reads each input once, and whose hot keys adaptive execution can split. A pair
of rows that matches on several key pairs is kept only under the first of them,
so the result equals the ``OR`` join as a bag: repeated input rows stay repeated
and nothing is de-duplicated.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_KIND = "_any_key_position"
_KEY = "_any_key_value"
_TAGS = "_any_key_tags"


def _tagged(df: DataFrame, cols: list[str], prefix: str) -> DataFrame:
    """One row per non-NULL key: the input row plus (position, key)."""
    tags = F.array(*[F.struct(F.lit(i).alias("p"), F.col(c).alias("k")) for i, c in enumerate(cols)])
    return (df.withColumn(_TAGS, F.explode(tags))
              .select("*", F.col(f"{_TAGS}.p").alias(prefix + _KIND), F.col(f"{_TAGS}.k").alias(prefix + _KEY))
              .drop(_TAGS)
              .where(F.col(prefix + _KEY).isNotNull()))


def _eq(a: str, b: str) -> Column:
    return F.coalesce(F.col(a) == F.col(b), F.lit(False))


def _check_disjoint(left: DataFrame, right: DataFrame) -> None:
    overlap = set(left.columns) & set(right.columns)
    if overlap:
        raise ValueError(f"left and right share column names {sorted(overlap)}; rename them first")


def join_any_key(left: DataFrame, right: DataFrame, key_pairs: list[tuple[str, str]],
                 how: str = "inner") -> DataFrame:
    """Pair rows where ``left[a] = right[b]`` for any ``(a, b)`` in ``key_pairs``.

    NULL keys match nothing. ``how`` is ``inner`` or ``left``; with ``left`` a
    left row without any match appears once with NULL right columns.
    """
    if how not in ("inner", "left"):
        raise ValueError("how must be 'inner' or 'left'")
    _check_disjoint(left, right)
    lcols = [a for a, _ in key_pairs]
    rcols = [b for _, b in key_pairs]
    lt = _tagged(left, lcols, "l")
    rt = _tagged(right, rcols, "r")
    joined = lt.join(rt, (F.col("l" + _KIND) == F.col("r" + _KIND)) & (F.col("l" + _KEY) == F.col("r" + _KEY)))
    # Keep a pair under the first key position it matches on.
    keep = reduce(lambda acc, i: acc | ((F.col("l" + _KIND) == F.lit(i)) &
                                        ~reduce(lambda x, y: x | y,
                                                [_eq(lcols[j], rcols[j]) for j in range(i)], F.lit(False))),
                  range(len(key_pairs)), F.lit(False))
    matched = joined.where(keep).select(*left.columns, *right.columns)
    if how == "inner":
        return matched
    unmatched = left
    for a, b in key_pairs:
        keys = right.select(F.col(b).alias(_KEY)).where(F.col(_KEY).isNotNull())
        unmatched = unmatched.join(keys, F.col(a) == F.col(_KEY), "left_anti")
    padded = unmatched.select(*left.columns,
                              *[F.lit(None).cast(right.schema[c].dataType).alias(c) for c in right.columns])
    return matched.unionByName(padded)


def join_all_keys(left: DataFrame, right: DataFrame, key_pairs: list[tuple[str, str]],
                  how: str = "inner") -> DataFrame:
    """Equi-join where every key pair is equal; NULL keys match nothing."""
    _check_disjoint(left, right)
    cond = reduce(lambda x, y: x & y, [F.col(a) == F.col(b) for a, b in key_pairs])
    return left.join(right, cond, how)


def estimated_bytes(df: DataFrame) -> int:
    """Bytes of a frame's values: UTF-8 text lengths plus 8 per other value, 16 per row.

    Exact for text (one scan of the frame), so a broadcast decision based on it
    holds however the table grows.
    """
    parts = [F.count(F.lit(1)) * F.lit(16)]
    for f in df.schema.fields:
        if f.dataType.simpleString() == "string":
            parts.append(F.coalesce(F.sum(F.octet_length(F.col(f.name))), F.lit(0)))
        else:
            parts.append(F.count(F.lit(1)) * F.lit(8))
    total = reduce(lambda a, b: a + b, parts)
    return int(df.agg(total.alias("b")).first()["b"] or 0)


def fits_broadcast(df: DataFrame, limit_bytes: int) -> bool:
    """True when every executor can hold a copy of ``df`` within ``limit_bytes``."""
    return estimated_bytes(df) <= limit_bytes
