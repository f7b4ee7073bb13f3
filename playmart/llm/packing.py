"""Packs documents into training sequences of several lengths with almost no padding.

Context sizes form tiers, by default 1024, 512, 256 and 128 tokens. Each task encodes its
documents and packs them as they come:

- a document longer than the longest window fills whole windows; its rest, like every
  shorter document, is routed to the smallest tier that holds it;
- each tier is packed from the longest piece down, and the gap that a piece leaves in its
  window is filled from the shorter tiers, the largest fitting piece first; where none
  fits, one is cut, so that the window closes exactly full;
- full windows of one length form step groups that hold the same number of tokens, so
  training steps cost the same and have sequences of one length. Groups are formed within
  a task: its last group of each length can hold fewer tokens, so few large partitions give
  fewer short groups than many small ones.

Only the last sequence of a task can stay partly empty. Pieces wait in a pool of bounded
size, so memory doesn't grow with the data, nothing is shuffled, and a lost task is redone
from its own input.
"""

from __future__ import annotations

import uuid
from bisect import bisect_right, insort
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playmart.llm.vocabulary import TextEncoder, shared_by_tasks, text_slices

TIERS = (1024, 512, 256, 128)
STEP_TOKENS = 32 * 1024
# Pieces that wait for a gap; a larger pool fits better and takes longer.
POOL = 2048

PIECES = ("doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, "
          "window int, step_group long, ids binary")


class Packer:
    """Packs pieces ``(length, number, start, document)``; ``take`` returns finished rows.

    A document is ``(doc_id, tokens in all, first token held, tokens held)``.
    """

    def __init__(self, tiers: tuple[int, ...], step_tokens: int, first_id: int):
        self.tiers, self.longest = sorted(tiers), max(tiers)
        self.steps = {t: max(1, step_tokens // t) for t in tiers}
        self.made, self.first_id, self.sequences = dict.fromkeys(tiers, 0), first_id, 0
        self.groups: dict[tuple[int, int], int] = {}
        self.pool: list[tuple] = []
        self.count, self.rows = 0, []

    def _close(self, window: int, pieces: list[tuple]) -> None:
        group = (window, self.made[window] // self.steps[window])
        self.made[window] += 1
        step = self.groups.setdefault(group, len(self.groups))
        offset = 0
        for length, _, start, (doc_id, size, held, tokens) in pieces:
            self.rows.append((doc_id, start, length, size, self.first_id + self.sequences, offset, window,
                              self.first_id + step, tokens[start - held:start - held + length].tobytes()))
            offset += length
        self.sequences += 1

    def _wait(self, length: int, start: int, document: tuple) -> None:
        self.count += 1  # no two entries compare equal, so the arrays are never compared
        insort(self.pool, (length, self.count, start, document))

    def add(self, doc_id: int | None, tokens: np.ndarray) -> None:
        document = (doc_id, len(tokens), 0, tokens)
        whole = len(tokens) // self.longest * self.longest
        for start in range(0, whole, self.longest):
            self._close(self.longest, [(self.longest, 0, start, document)])
        if len(tokens) > whole:
            # A copy, so that the pool doesn't keep all of a long document.
            self._wait(len(tokens) - whole, whole, (doc_id, len(tokens), whole, tokens[whole:].copy()))
        if len(self.pool) >= 2 * POOL:
            self.pack(POOL)

    def pack(self, keep: int = 0) -> None:
        """Close windows until only ``keep`` pieces wait."""
        pool = self.pool
        while len(pool) > keep:
            piece = pool.pop()
            window = next(t for t in self.tiers if t >= piece[0])
            pieces, gap = [piece], window - piece[0]
            while gap and pool:
                at = bisect_right(pool, gap, key=lambda p: p[0]) - 1
                if at >= 0:
                    filler = pool.pop(at)
                else:
                    length, number, start, document = pool.pop(0)
                    filler = (gap, number, start, document)
                    self._wait(length - gap, start + gap, document)
                pieces.append(filler)
                gap -= filler[0]
            self._close(window, pieces)

    def take(self) -> pa.RecordBatch:
        rows, self.rows = self.rows, []
        columns = list(zip(*rows)) or [()] * 9
        kinds = [pa.int64()] * 6 + [pa.int32(), pa.int64(), pa.binary()]
        names = [c.split()[0] for c in PIECES.split(", ")]
        return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], names)


def pack_documents(docs: DataFrame, tokenizer: bytes, end_id: int, id_col: str = "doc_id", text_col: str = "text",
                   tiers: tuple[int, ...] = TIERS, step_tokens: int = STEP_TOKENS) -> DataFrame:
    """One row per piece of a document, with its place in a training sequence and its ids.

    A document's tokens are the ids of its whole text followed by ``end_id``; a NULL or empty
    text is just the end id. ``start`` and ``length`` say which of them the piece holds,
    ``sequence_id`` and ``offset`` where it lies, ``window`` how long that sequence is, and
    ``step_group`` which sequences train together. ``ids`` holds the tokens as little-endian
    unsigned 32-bit integers. Ids may be NULL or repeat: each row is packed as a document of
    its own. Other columns aren't read, and an empty table gives no rows.
    """
    job = uuid.uuid4().hex

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        encoder, packer = None, Packer(tiers, step_tokens, TaskContext.get().partitionId() << 32)
        tail = np.array([end_id], np.uint32)
        for batch in batches:
            encoder = encoder or shared_by_tasks(job, lambda: TextEncoder(tokenizer))
            ids, at = batch["doc_id"].to_pylist(), 0
            for texts in text_slices(batch["text"]):
                for tokens in encoder.encode(texts):
                    packer.add(ids[at], np.append(tokens, tail).astype("<u4"))
                    at += 1
                yield packer.take()
        packer.pack()
        yield packer.take()

    return (docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("string").alias("text"))
            .mapInArrow(pack, PIECES))
