"""Byte-level BPE encoding and decoding as recursive queries.

A rank file lists the tokens of a vocabulary in order of merging. Each worker loads it into
an in-process DuckDB and encodes the distinct words of its texts in bulk. A word starts as
one row per byte. Every step of the recursion joins neighbouring tokens with the merge
table, finds each word's lowest-ranking pair, the leftmost if it occurs more than once, and
contracts it; a word leaves the recursion when no pair is left to merge. Decoding joins
token positions with the vocabulary and puts the pieces together in order.

Bytes travel through the queries as characters of the same number (Latin-1), which keeps
them ordinary text.
"""

from __future__ import annotations

import base64
import uuid
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playmart.llm.vocabulary import (
    REMEMBERED_WORDS,
    SHARED_WORDS,
    Ragged,
    WordIndex,
    cut_text,
    most_used,
    shared_by_tasks,
    spellings,
    text_slices,
)

# How texts split into words before any merging; the pattern that belongs to the rank files.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

# Words encoded by one query, and the bytes above which words are encoded by RUN_STEP_SQL.
WORDS_PER_QUERY, LONG_WORD = 30_000, 400

# All splits of a token into two others: each is a pair that merges into it. A merge is
# ``tidy`` if the new token takes part in no pair of a lower rank than its own.
MERGES_SQL = """
CREATE TABLE merges AS
WITH cuts AS (SELECT token, txt, unnest(range(1, length(txt))) AS n FROM vocab WHERE length(txt) > 1),
pairs AS (SELECT l.token AS a, r.token AS b, c.token AS made
          FROM cuts c JOIN vocab l ON l.txt = c.txt[1:n] JOIN vocab r ON r.txt = c.txt[n + 1:]),
untidy AS (SELECT a AS token FROM pairs WHERE made < a UNION SELECT b FROM pairs WHERE made < b)
SELECT a, b, made, made NOT IN (SELECT token FROM untidy) AS tidy FROM pairs
"""

# A row is a token at the position of its last byte, with the token that follows and its position.
# ``pick`` packs rank, position and following position of a pair into one sortable number.
WORDS_SQL = """
WITH RECURSIVE
whole AS MATERIALIZED (SELECT w.word, w.txt, v.token FROM words w LEFT JOIN vocab v USING (txt)),
letters AS (SELECT word, length(txt) AS n, unnest(range(1, length(txt) + 1)) AS pos,
                   unnest(string_split(txt, '')) AS ch, unnest(string_split(txt[2:], '')) AS following
            FROM whole WHERE token IS NULL),
steps(word, pos, next_pos, token, next_token, live) AS (
  SELECT word, 1, NULL::INT, token, NULL::INT, false FROM whole WHERE token IS NOT NULL
  UNION ALL
  SELECT l.word, l.pos, CASE WHEN l.pos < l.n THEN l.pos + 1 END, x.token, y.token, true
  FROM letters l JOIN vocab x ON x.txt = l.ch LEFT JOIN vocab y ON y.txt = l.following
  UNION ALL
  (WITH pairs AS (
     SELECT s.*, (m.made::BIGINT << 32) | (s.pos::BIGINT << 16) | s.next_pos AS pick
     FROM steps s LEFT JOIN merges m ON m.a = s.token AND m.b = s.next_token WHERE s.live),
   best AS (
     SELECT word, (pick >> 32)::INT AS made, ((pick >> 16) & 65535)::INT AS hit, (pick & 65535)::INT AS kept
     FROM (SELECT word, min(pick) AS pick FROM pairs GROUP BY word))
   SELECT word, pos, CASE WHEN next_pos = hit THEN kept ELSE next_pos END,
          CASE WHEN pos = kept THEN made ELSE token END,
          CASE WHEN next_pos = hit THEN made ELSE next_token END, hit IS NOT NULL
   FROM pairs JOIN best USING (word) WHERE hit IS NULL OR pos <> hit))
SELECT word, list(token ORDER BY pos) AS ids FROM steps WHERE NOT live GROUP BY word ORDER BY word
"""

# One step for long words, such as rulers of a thousand dashes: contracts every occurrence of
# the lowest-ranking pair from left to right where that is what one at a time would give (the
# merge is tidy), else the leftmost. In a run of overlapping pairs, every other one merges.
RUN_STEP_SQL = """
CREATE OR REPLACE TABLE tokens AS
WITH pairs AS (SELECT word, pos, token, lead(token) OVER (PARTITION BY word ORDER BY pos) AS next_token FROM tokens),
ranked AS (SELECT p.*, m.made, m.tidy, min(m.made) OVER (PARTITION BY word) AS low
           FROM pairs p LEFT JOIN merges m ON m.a = p.token AND m.b = p.next_token),
hits AS (SELECT *, coalesce(made = low, false) AS hit, row_number() OVER w AS n,
                sum(coalesce(made = low, false)::INT) OVER w AS before
         FROM ranked WINDOW w AS (PARTITION BY word ORDER BY pos)),
runs AS (SELECT *, hit AND row_number() OVER (PARTITION BY word, hit, n - before ORDER BY pos) % 2 = 1
                   AND (tidy OR before = 1) AS merges_now FROM hits)
SELECT word, pos, CASE WHEN merges_now THEN made ELSE token END AS token
FROM (SELECT *, lag(merges_now) OVER (PARTITION BY word ORDER BY pos) AS gone FROM runs) WHERE gone IS NOT TRUE
"""

DECODE_SQL = """
SELECT doc, string_agg(txt, '' ORDER BY pos) AS txt
FROM (SELECT doc, unnest(ids) AS token, generate_subscripts(ids, 1) AS pos FROM texts) JOIN vocab USING (token)
GROUP BY doc ORDER BY doc
"""


def read_ranks(definition: bytes) -> dict[bytes, int]:
    """Tokens and their ranks from a rank file: a token in base64 and its rank per line."""
    return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, definition.splitlines())}


class BytePairs:
    """Encodes texts to ids and ids to bytes inside one task."""

    def __init__(self, definition: bytes, pattern: str = SPLIT_PATTERN):
        import duckdb
        import regex

        ranks = read_ranks(definition)
        self.split = regex.compile(pattern).findall
        self.con = duckdb.connect(config={"threads": 1})
        self.con.register("given", pa.table({"token": pa.array(ranks.values(), pa.int32()),
                                             "txt": [t.decode("latin-1") for t in ranks]}))
        self.con.execute("CREATE TABLE vocab AS SELECT * FROM given")
        self.con.execute(MERGES_SQL)
        self._forget()

    def _forget(self) -> None:
        # Pieces of text between white space, and the words that the pattern makes of them.
        self.pieces, self.parts, self.sure, self.uses = WordIndex(), Ragged(np.int64), np.zeros(0, bool), np.zeros(0, np.int64)
        self.words, self.ids = WordIndex(), Ragged(np.int32)

    def _bulk(self, spelled: list[str]) -> list[np.ndarray]:
        self.con.register("words", pa.table({"word": pa.array(range(len(spelled)), pa.int32()), "txt": spelled}))
        found = self.con.sql(WORDS_SQL).to_arrow_table()["ids"].combine_chunks()
        return [found.flatten().to_numpy(), found.value_lengths().to_numpy()]

    def _long(self, spelled: list[str]) -> list[np.ndarray]:
        """Words of many bytes, all at once: each step contracts pairs in every one of them."""
        self.con.register("words", pa.table({"word": pa.array(range(len(spelled)), pa.int32()), "txt": spelled}))
        self.con.execute("""CREATE OR REPLACE TABLE tokens AS
            SELECT word, 1 AS pos, token FROM words JOIN vocab USING (txt) UNION ALL
            SELECT word, pos, v.token
            FROM (SELECT word, unnest(string_split(txt, '')) AS ch, generate_subscripts(string_split(txt, ''), 1) AS pos
                  FROM words WHERE txt NOT IN (SELECT txt FROM vocab)) JOIN vocab v ON v.txt = ch""")
        size = lambda: self.con.execute("SELECT count(*) FROM tokens").fetchall()[0][0]
        now, before = size(), None
        while now != before:
            self.con.execute(RUN_STEP_SQL)
            now, before = size(), now
        found = self.con.sql("SELECT word, token FROM tokens ORDER BY word, pos").to_arrow_table()
        return [found["token"].to_numpy(), np.bincount(found["word"].to_numpy(), minlength=len(spelled))]

    def _learn(self) -> None:
        words, self.words.fresh = self.words.fresh, []
        spelled = [w.encode("utf-8").decode("latin-1") for w in words]
        long = np.array([len(w) > LONG_WORD for w in spelled], bool)
        coded, some = Ragged(np.int32), [w for w in spelled if len(w) <= LONG_WORD]
        for begin in range(0, len(some), WORDS_PER_QUERY):
            coded.append(*self._bulk(some[begin:begin + WORDS_PER_QUERY]))
        if long.any():
            coded.append(*self._long([w for w in spelled if len(w) > LONG_WORD]))
        # The long words were coded last.
        self.ids.append(*coded.gather(np.where(long, len(some) + np.cumsum(long) - 1, np.cumsum(~long) - 1)))

    def _words(self, text: str) -> list[int]:
        return list(map(self.words.__getitem__, self.split(text)))

    def encode(self, texts: list[str | None]) -> list[np.ndarray]:
        """Ids of each whole text; none for a NULL or an empty one."""
        if len(self.words) > SHARED_WORDS:
            self._forget()
        elif len(self.pieces) > REMEMBERED_WORDS:
            # Splitting a piece again is cheap, so rare ones go before any encoded word does.
            kept = most_used(self.uses, REMEMBERED_WORDS // 2)
            self.pieces.keep(kept)
            self.parts.keep(kept)
            self.sure, self.uses = self.sure[kept], self.uses[kept] // 2
        cut = []
        for text in texts:
            head, *rest = cut_text(text or "")
            cut.append((head, np.fromiter(map(self.pieces.__getitem__, rest), np.int64, len(rest))))
        fresh, self.pieces.fresh = self.pieces.fresh, []
        pieces, sure = spellings(fresh)
        parts = list(map(self._words, pieces))
        self.sure = np.append(self.sure, sure)
        self.parts.append(np.fromiter(chain.from_iterable(parts), np.int64), np.array(list(map(len, parts)), np.int64))
        self.uses = np.append(self.uses, np.zeros(len(fresh), np.int64)) + np.bincount(
            np.concatenate([np.zeros(0, np.int64), *[rest for _, rest in cut]]), minlength=len(self.pieces))
        words = [np.append(np.array(self._words(head), np.int64), self.parts.gather(rest)[0])
                 if self.sure[rest].all() and (head.split() == [head] or not head) else np.array(self._words(text), np.int64)
                 for text, (head, rest) in zip(texts, cut)]
        self._learn()
        return [self.ids.gather(w)[0] for w in words]

    def decode(self, documents: list[np.ndarray]) -> list[bytes]:
        """The bytes that each array of ids stands for."""
        ends = np.cumsum([0, *map(len, documents)])
        ids = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.concatenate([np.zeros(0, np.int32), *documents])))
        self.con.register("texts", pa.table({"doc": range(len(documents)), "ids": ids}))
        found = self.con.sql(DECODE_SQL).to_arrow_table()
        out = [b""] * len(documents)
        for doc, text in zip(found["doc"].to_pylist(), found["txt"].to_pylist()):
            out[doc] = text.encode("latin-1")
        return out



def encode_and_decode(docs: DataFrame, ranks: bytes, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id, ids, decoded``: the ids of every whole text and the bytes they decode to.

    ``ids`` holds little-endian unsigned 32-bit integers. A NULL or empty text has no ids.
    Strings of special tokens are ordinary text. Ids of documents may be NULL or repeat,
    other columns aren't read, and an empty table gives no rows.
    """
    job = uuid.uuid4().hex

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            pairs, at = shared_by_tasks(job, lambda: BytePairs(ranks)), 0
            for texts in text_slices(batch["text"]):
                ids = pairs.encode(texts)
                yield pa.RecordBatch.from_arrays(
                    [batch["doc_id"].slice(at, len(texts)), pa.array([i.astype("<u4").tobytes() for i in ids], pa.binary()),
                     pa.array(pairs.decode(ids), pa.binary())], ["doc_id", "ids", "decoded"])
                at += len(texts)

    return (docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("string").alias("text"))
            .mapInArrow(encode, "doc_id long, ids binary, decoded binary"))
