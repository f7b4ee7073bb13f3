"""Joins on time against brute force, with ties, NULLs, repeated rows and a busy key over many slices."""

import random

import pytest

from playmart.operators.sequences import first_in_order
from playmart.operators.time_joins import join_latest_before, overlapping_pairs
from pyspark.sql import functions as F


@pytest.mark.parametrize("or_equal", [False, True])
def test_latest_before(spark, or_equal):
    # Made-up rows: user "hot" has most of them, over hundreds of slices.
    rng = random.Random(2)
    some = lambda n: [(rng.choice(["hot"] * 5 + ["a", "b", None]), rng.choice([None] + [rng.randrange(-3000, 3000)] * 30), rng.randrange(3)) for _ in range(n)]
    plays, adverts = some(600) + [("hot", 5, 1)] * 3, some(200) + [("hot", 4, 2), ("hot", 5, 0), ("only here", 1, 1)]
    left = spark.createDataFrame(plays, "user string, ts long, n int").repartition(4)
    right = spark.createDataFrame(adverts, "user string, ts long, shown int").repartition(3)
    got = join_latest_before(left, right, ["user"], "ts", {"ts": "at", "shown": "shown"}, ["shown"], or_equal, slice_length=10)
    expected = []
    for user, ts, n in plays:
        earlier = [(-t, s) for u, t, s in adverts if u == user is not None and None not in (t, ts) and (t < ts or or_equal and t == ts)]
        at, shown = min(earlier, default=(None, None))
        expected.append((user, ts, n, None if at is None else -at, shown))
    assert got.columns == ["user", "ts", "n", "at", "shown"]
    assert sorted(map(tuple, got.collect()), key=str) == sorted(expected, key=str)


def test_overlapping_pairs(spark):
    # Made-up intervals from one millisecond to three months, some of them nested or touching.
    rng = random.Random(4)
    rows = []
    for name in range(500):
        start = rng.randrange(-10**9, 9 * 10**9)
        rows.append((rng.choice("aab"), name, start, start + int(10 ** rng.uniform(0, 9.9))))
    rows += [("a", 900, 10, 20), ("a", 901, 20, 20), ("a", 902, 21, 30), ("a", 903, None, 5), (None, 904, 1, 9)]
    got = overlapping_pairs(spark.createDataFrame(rows, "user string, id long, s long, e long").repartition(5), "user", "id", "s", "e")
    known = [r for r in rows if None not in r]
    expected = [(u, a, b, max(s, t), min(e, f)) for u, a, s, e in known for v, b, t, f in known if u == v and a < b and s <= f and t <= e]
    assert sorted(map(tuple, got.collect())) == sorted(expected)
    assert overlapping_pairs(spark.createDataFrame([], "user string, id long, s long, e long"), "user", "id", "s", "e").count() == 0


def test_first_in_order(spark):
    # Made-up histories of four kinds of events, many at the same moment.
    rng = random.Random(6)
    rows = [(rng.choice(["hot"] * 4 + list("abcdefgh") + [None]), rng.randrange(400), rng.choice("xyzo")) for _ in range(900)]
    steps = {"one": F.col("kind") == "x", "two": F.col("kind").isin("y", "x"), "three": F.col("kind") == "z"}
    got = first_in_order(spark.createDataFrame(rows, "user string, ts long, kind string").repartition(4), "user", "ts", steps, slice_length=7)
    expected = []
    for user in {u for u, _, _ in rows if u}:
        found, last = [], -1
        for kinds in ("x", "xy", "z"):
            last = min((t for u, t, k in rows if u == user and k in kinds and t > last), default=None) if last is not None else None
            found.append(last)
        if found[0] is not None:
            expected.append((user, *found))
    assert sorted(map(tuple, got.collect())) == sorted(expected)
