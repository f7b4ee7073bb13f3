"""Joins texts that differ by a few typing mistakes, without comparing all with all.

If a text comes from another by ``k`` edits and the other is cut into ``k + 1`` segments, at
least one segment stands in the first unchanged, and it can't have moved further than the edits
beside it allow. Rows are therefore joined on such segments, and the exact distance is taken
of the few that meet. Where rows have several texts that may differ by ``k`` edits together,
all ways to share the edits out are tried, so a join key always holds a part of every text:
a name that very many rows have doesn't bring them all together.
"""

from __future__ import annotations

from collections.abc import Callable
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _piece(column: str, begin: Column, length: Column) -> Column:
    return F.substring(F.col(column), begin + 1, length)


def _segments(column: str, edits: int) -> Column:
    """The segments of a text, each hashed with the text's length and the segment's number."""
    size, n = F.length(column), edits + 1
    bounds = [F.floor(size * i / n).cast("int") for i in range(n + 1)]
    return F.array(*[F.xxhash64(size, F.lit(i), _piece(column, bounds[i], bounds[i + 1] - bounds[i])) for i in range(n)])


def _windows(column: str, edits: int) -> Column:
    """Every piece of a text that may be a segment of a text within ``edits``, in the same form."""
    size, n, found = F.length(column), edits + 1, []
    for longer, i in product(range(-edits, edits + 1), range(n)):
        other = size - longer
        begin, end = (F.floor(other * k / n).cast("int") for k in (i, i + 1))
        # Edits before segment i are at most i, and those after it at most edits - i.
        for shift in range(max(-i, longer - edits + i), min(i, longer + edits - i) + 1):
            inside = (other >= 0) & (begin + shift >= 0) & (end + shift <= size)
            found.append(F.when(inside, F.xxhash64(other, F.lit(i), _piece(column, begin + shift, end - begin))))
    return F.array_distinct(F.array_compact(F.array(*found)))


def _shares(edits: int, texts: int) -> list[tuple[int, ...]]:
    return [s for s in product(range(edits + 1), repeat=texts) if sum(s) == edits]


def _keyed(rows: DataFrame, columns: list[str], edits: int, parts: Callable[[str, int], Column]) -> DataFrame:
    """A row with a ``_key`` for each way to share out the edits and each combination of parts of the texts."""
    ways = F.array(*[F.struct(F.lit(number).alias("number"), *[parts(c, most).alias(c) for c, most in zip(columns, share)])
                     for number, share in enumerate(_shares(edits, len(columns)))])
    spread, keys = rows.dropna(subset=columns).withColumn("_way", F.explode(ways)), [f"_key_{c}" for c in columns]
    # One explode after another, so that the parts of a text are cut once.
    for column, key in zip(columns, keys):
        spread = spread.withColumn(key, F.explode(F.col("_way")[column]))
    return spread.select(*rows.columns, F.xxhash64("_way.number", *keys).alias("_key"))


# Most rows on the right whose join keys, about ten a row, are copied to every executor.
COPIED_ROWS = 2_000_000


def join_near(left: DataFrame, right: DataFrame, texts: list[tuple[str, str]], edits: int = 2) -> DataFrame:
    """Pairs of rows whose ``texts`` differ by at most ``edits`` characters in all, with their number in ``edits``.

    ``texts`` pairs columns of ``left`` with columns of ``right``. An edit inserts, deletes or
    replaces one character; case, spaces and accents count. A NULL text matches nothing. Repeated
    rows on either side are paired once, so pass only the columns that are needed.
    """
    lefts, rights = [a for a, _ in texts], [b for _, b in texts]
    near = [F.levenshtein(a, b, edits) for a, b in texts]
    total = sum(near[1:], near[0])
    keyed, offered = _keyed(left, lefts, edits, _windows), _keyed(right, rights, edits, _segments)
    # Few of a left row's many keys meet any right row. The bare keys tell which, in a fraction of the memory that
    # copies of the right rows take, and only left rows that meet one are shuffled.
    keys = offered.select("_key")
    met = keyed.join(F.broadcast(keys) if right.count() <= COPIED_ROWS else keys, "_key", "left_semi")
    return (met.join(offered.hint("merge"), "_key").drop("_key")
            .where(F.least(*near, F.lit(0)) == 0).withColumn("edits", total).where(F.col("edits") <= edits).distinct())
