"""Repairs the structure of conversations at the least cost.

A well-formed conversation is empty, or an optional system turn and then user and assistant in
turn, the assistant last. Blank and repeated turns have to go. Every other turn may be kept,
given the other role or deleted, and missing turns may be inserted; each edit has its price.

The turns are aligned with each feasible length of the alternating target by the
Wagner-Fischer recurrence. Only the cells within Ukkonen's band can lie on an alignment that
is no dearer than the best one found so far. Of alignments that cost the same, that with the
first list of edits in alphabetical order is taken.

A conversation may be of any length. It is cut into pieces of a few turns, and each piece is
aligned for every role that may stand before and after it. Which of these alignments follow
each other is then found from the prices alone. This gives what one alignment of the whole
would: the price of a piece depends on the rest only through the roles at its ends.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playmart.operators.ranking import stored_in_order
from playmart.session import work_dir

WHITE_SPACE = "\x20\x09\x0a\x0b\x0c\x0d"
# Prices of edits; keeping a turn is free.
REROLE, DELETE, INSERT, CUT_SHORT = 1, 2, 5, 5
# Turns in a piece. Most conversations are shorter, and short pieces recur, so they are aligned once.
PIECE = 16

# States between two turns: nothing kept yet, or the initial of the last role. The role that
# follows each, and what it takes to end there.
FOLLOWS = {"-": "u", "s": "u", "u": "a", "a": "u"}
ENDINGS = {"-": "", "s": "II", "u": "I", "a": ""}
ROLES = {"u": "user", "a": "assistant"}
NEVER = 1 << 40


def _alternating(state: str, length: int) -> str:
    """The roles of ``length`` turns after ``state`` if no system turn is among them."""
    first = FOLLOWS[state]
    return (first + FOLLOWS[first]) * (length // 2) + first * (length % 2)


def _match(code: str, role: str) -> int:
    """Price of a turn that becomes ``role``. Codes: x must go, capitals are cut short, o is any other role."""
    if code == "x" or role == "s" != code.lower():
        return NEVER
    return (code.lower() != role) * REROLE + code.isupper() * CUT_SHORT


def _drift(turns: int) -> int:
    """The least price of getting that many turns ahead of the target (below zero) or behind it."""
    return INSERT * turns if turns > 0 else -DELETE * turns


def align(codes: str, target: str, most: int) -> tuple[int, str] | None:
    """Price and first edits of the best alignment, or None if it costs over ``most``.

    Insertions stand before the turn that they precede, so none follow the last turn.
    """
    n, m = len(codes), len(target)
    band = [d for d in range(-n, m + 1) if _drift(d) + _drift(m - n - d) <= most]
    if not band:
        return None
    rest = [[NEVER] * (m + 1) for _ in range(n + 1)]
    rest[n][m] = 0
    insert = [NEVER if role == "s" else INSERT for role in target]
    for i in range(n - 1, -1, -1):
        for j in range(min(m, i + band[-1]), max(0, i + band[0]) - 1, -1):
            rest[i][j] = rest[i + 1][j] + DELETE
            if j < m:
                rest[i][j] = min(rest[i][j], rest[i + 1][j + 1] + _match(codes[i], target[j]), rest[i][j + 1] + insert[j])
    if rest[0][0] > most:
        return None
    i, j, edits = 0, 0, []
    while i < n:  # the edits in alphabetical order: D, I, then K or R
        if rest[i][j] == rest[i + 1][j] + DELETE:
            i, edit = i + 1, "D"
        elif rest[i][j] == rest[i][j + 1] + insert[j]:
            j, edit = j + 1, "I"
        else:
            edit = "K" if codes[i].lower() == target[j] else "R"
            i, j = i + 1, j + 1
        edits.append(edit)
    return rest[0][0], "".join(edits)


@lru_cache(maxsize=200_000)
def piece_options(codes: str) -> str:
    """The best alignment for each state before and after a piece, as ``before after price:edits``."""
    kept, options = len(codes) - codes.count("x"), []
    for before in FOLLOWS:
        best: dict[str, tuple[int, str]] = {}
        for length in sorted(range(2 * len(codes) + 2), key=lambda m: abs(m - kept)):
            targets = [_alternating(before, length)]
            if before == "-" and length:
                targets.append("s" + _alternating("s", length - 1))
            for target in targets:
                after = target[-1:] or before
                most = best[after][0] if after in best else NEVER - 1
                if DELETE * (len(codes) - min(length, kept)) + INSERT * max(0, length - kept) <= most:
                    found = align(codes, target, most)
                    if found and (after not in best or found < best[after]):
                        best[after] = found
        options += [f"{before}{after}{price}:{edits}" for after, (price, edits) in best.items()]
    return " ".join(options)


@lru_cache(maxsize=200_000)
def _read_options(options: str) -> dict[str, list[tuple[str, int, str]]]:
    found: dict[str, list] = {state: [] for state in FOLLOWS}
    for option in options.split(" "):
        price, edits = option[2:].split(":")
        found[option[0]].append((option[1], int(price), edits))
    return found


def join_pieces(pieces: list[str]) -> tuple[int, list[tuple[str, str]]]:
    """Price of the whole conversation, and for each piece the state before it and its edits."""
    options = [_read_options(p) for p in pieces]
    rest = [{state: INSERT * len(ending) for state, ending in ENDINGS.items()}]
    for piece in reversed(options):
        rest.append({before: min((price + rest[-1][after] for after, price, _ in ways), default=NEVER)
                     for before, ways in piece.items()})
    state, chosen = "-", []
    for at, piece in enumerate(options):
        after = rest[len(options) - at - 1]
        _, edits, following = min((price + after[end], edits, end) for end, price, edits in piece[state])
        chosen.append((state, edits))
        state = following
    if chosen:
        chosen[-1] = (chosen[-1][0], chosen[-1][1] + ENDINGS[state])
    return rest[-1]["-"], chosen


def _joined(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = []
        for pieces in batch["pieces"].to_pylist():
            initials = "".join(p["initials"] for p in pieces)
            dated = [p for p in pieces if p["low"] is not None]
            distinct = sum(p["turns"] for p in dated) - sum(a["high"] == b["low"] for a, b in zip(dated, dated[1:]))
            price, chosen = join_pieces([p["options"] for p in pieces])
            steps, at = [], 0
            for piece, (before, edits) in zip(pieces, chosen):
                steps.append({"piece": piece["piece"], "before": before, "edits": edits, "position": at})
                at += len(edits)
            rows.append((dated[-1]["high"] - dated[0]["low"] + 1 - distinct if dated else 0,
                         sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:])),
                         price, "".join(edits for _, edits in chosen), steps))
        columns = list(zip(*rows)) or [()] * 5
        kinds = [pa.int64(), pa.int64(), pa.int64(), pa.string(), pa.list_(pa.struct(
            [("piece", pa.int64()), ("before", pa.string()), ("edits", pa.string()), ("position", pa.int64())]))]
        kept = [n for n in batch.schema.names if n != "pieces"]
        yield pa.RecordBatch.from_arrays([*[batch[n] for n in kept], *[pa.array(c, k) for c, k in zip(columns, kinds)]],
                                         [*kept, "gaps", "illegal", "cost", "audit", "steps"])


def _edited(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per turn that stays or is inserted; a NULL role stands for the turn's own."""
    for batch in batches:
        out = []
        for conv_id, codes, places, step in zip(*[batch[c].to_pylist() for c in ("conv_id", "codes", "places", "step")]):
            state, turns = step["before"], iter(zip(codes.lower(), places))
            for position, edit in enumerate(step["edits"], step["position"]):
                code, place = (None, None) if edit == "I" else next(turns)
                if edit != "D":
                    state = code if edit == "K" else FOLLOWS[state]
                    out.append((conv_id, position, edit, None if edit == "K" else ROLES[state], place))
        kinds = [pa.int64(), pa.int64(), pa.string(), pa.string(), pa.int64()]
        yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(list(zip(*out)) or [()] * 5, kinds)],
                                         ["conv_id", "position", "edit", "new_role", "place"])


def _aligned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield batch.append_column("options", pa.array(map(piece_options, batch["codes"].to_pylist()), pa.string()))


class ConversationRepair:
    """The cheapest repair of every conversation in ``turns``.

    ``audits`` has a row per conversation: ``conv_id``; ``gaps``, missing turn numbers between
    the first and the last; how many turns are ``blank``, ``duplicate`` (role and text stood
    earlier) or ``truncated`` (the text doesn't end in ``.``, ``!`` or ``?``), each turn
    counted once, in this order; ``illegal`` neighbouring roles; the ``cost`` of the repair;
    and ``audit``, its edits in order: Keep, Rerole, Delete, Insert. ``turns()`` returns the
    repaired turns themselves.

    Turns stand in order of their number, NULLs first, then of role and text. A NULL role or
    text counts as a single space, and turns without a ``conv_id`` form one conversation.
    Repeated rows are repeated turns. Other columns aren't read. An empty table gives no rows.
    A conversation's edits pass through one task as text of a few letters a turn; its texts don't.
    """

    def __init__(self, turns: DataFrame):
        path = work_dir(turns.sparkSession, "conversations")
        text = lambda c: F.coalesce(F.col(c).cast("string"), F.lit(" "))
        rows = turns.select(F.col("conv_id").cast("long").alias("conv_id"), F.col("turn").cast("long").alias("turn"),
                            text("role").alias("role"), text("text").alias("text"))
        self._rows = stored_in_order(rows, ["conv_id", "turn", "role", "text"], f"{path}/turns")

        visible, initial = F.rtrim(F.col("text"), F.lit(WHITE_SPACE)), F.left("role", F.lit(1))
        slim = self._rows.select(
            "conv_id", "turn", "place", F.when(initial.isin("s", "u", "a"), initial).otherwise("o").alias("initial"),
            (visible == "").alias("blank"), (~F.right(visible, F.lit(1)).isin(".", "!", "?")).alias("cut"),
            F.md5(F.concat_ws("\0", F.coalesce(F.col("conv_id").cast("string"), F.lit("")), "role", "text")).alias("mark"))
        slim.write.parquet(f"{path}/marks")
        slim = turns.sparkSession.read.parquet(f"{path}/marks")
        repeated = (slim.where("NOT blank").groupBy("mark").agg(F.min("place").alias("first"), F.count("*").alias("n"))
                    .where("n > 1").select("mark", "first"))
        fault = (F.when(F.col("blank"), "blank").when(F.col("place") > F.col("first"), "duplicate")
                 .when(F.col("cut"), "truncated"))
        marked = slim.join(repeated, "mark", "left").withColumn("fault", fault)
        code = (F.when(F.col("fault").isin("blank", "duplicate"), "x").when(F.col("fault").isNotNull(), F.upper("initial"))
                .otherwise(F.col("initial")))
        in_order = F.array_sort(F.collect_list(F.struct("place", code.alias("code"), "initial")))
        counts = [F.count_if(F.col("fault") == name).alias(name) for name in ("blank", "duplicate", "truncated")]
        (marked.groupBy("conv_id", F.expr(f"place div {PIECE}"))
         .agg(F.min("place").alias("piece"), in_order.alias("rows"), F.min("turn").alias("low"), F.max("turn").alias("high"),
              F.size(F.collect_set("turn")).alias("turns"), *counts)
         .select("conv_id", "piece", F.col("rows.place").alias("places"), F.array_join("rows.code", "").alias("codes"),
                 F.array_join("rows.initial", "").alias("initials"), "low", "high", "turns", "blank", "duplicate", "truncated")
         .mapInArrow(_aligned, "conv_id long, piece long, places array<long>, codes string, initials string, low long, high long, "
                               "turns int, blank long, duplicate long, truncated long, options string")
         .write.parquet(f"{path}/pieces"))
        self._pieces = turns.sparkSession.read.parquet(f"{path}/pieces")

        whole = F.array_sort(F.collect_list(F.struct("piece", "options", "initials", "low", "high", "turns")))
        (self._pieces.groupBy("conv_id").agg(*[F.sum(c).alias(c) for c in ("blank", "duplicate", "truncated")], whole.alias("pieces"))
         .mapInArrow(_joined, "conv_id long, blank long, duplicate long, truncated long, gaps long, illegal long, cost long, "
                              "audit string, steps array<struct<piece: long, before: string, edits: string, position: long>>")
         .write.parquet(f"{path}/audits"))
        self._joined = turns.sparkSession.read.parquet(f"{path}/audits")
        self.audits = self._joined.select("conv_id", "gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit")

    def turns(self) -> DataFrame:
        """``conv_id, position, edit, role, text`` of the turns that stay or are inserted, in order of position."""
        steps = self._joined.select(F.explode("steps").alias("step")).withColumn("piece", F.col("step.piece"))
        edits = (self._pieces.select("conv_id", "piece", "codes", "places").join(steps, "piece").drop("piece")
                 .mapInArrow(_edited, "conv_id long, position long, edit string, new_role string, place long"))
        return (edits.join(self._rows.select("place", "role", "text"), "place", "left")
                .select("conv_id", "position", "edit", F.coalesce("new_role", "role").alias("role"),
                        F.when(F.col("edit") == "I", "").otherwise(F.col("text")).alias("text")))
