"""Quality rules that read how hard public tokenizers find a text.

Ordinary prose in a language costs about the same number of tokens per character from
one document to the next. Encoded data, mangled characters, keyword lists and symbol
noise don't. Each text is measured with two public vocabularies:

- characters per token, for each vocabulary;
- the share of tokens that fall back to single bytes;
- the entropy of its tokens in blocks of equal size, as a share of the most that a block can have.
  The mean over all blocks doesn't depend on the length of the text.

A document is rejected if a measure lies outside the band of its language, or of its
script where no language is given. Bands come from all documents of the group: the
quartiles, widened on both sides by ``spread`` times the distance from the median to the
farther quartile, or by a least margin where a group hardly varies. A language's quartiles are
mixed with those of its script, which count as much as ``SCRIPT_DOCUMENTS`` of its own, so the
bands of a rare language lean on related ones. Plain rules about length and repetition
come first; what fails them says nothing about its language and stays out of the bands.
"""

from __future__ import annotations

import unicodedata
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

from playmart.llm.byte_pairs import SPLIT_PATTERN, read_ranks
from playmart.llm.vocabulary import REMEMBERED_WORDS, Ragged, WordIndex, text_slices
from playmart.session import work_dir

SYMBOLS = "#*$%&|<>"
MIN_WORDS, MAX_REPEATED_PERCENT = 50, 50
SPREAD = 6.0
MOST_BROADCAST_BANDS = 10_000
BLOCK_TOKENS = 64
# How many documents of a language its script's quartiles weigh as much as.
SCRIPT_DOCUMENTS = 30
# Measures with the least margin of their bands, and whether a high value counts against a text.
# Entropy needs its margin for short texts, which have few blocks and so vary more than long ones.
MEASURES = {"piece_chars": (0.4, True), "pair_chars": (0.4, True), "fallback": (0.05, True), "entropy": (0.06, False)}

COUNTED = ("n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
           "piece_chars double, pair_chars double, fallback double, entropy double, script string")


def script(text: bytes) -> str:
    """The script of a text's first letter, by the first word of the letter's Unicode name; ``none`` without letters."""
    letter = next(filter(str.isalpha, text.decode("utf-8")), None)
    return unicodedata.name(letter, "unnamed").split()[0].lower() if letter else "none"


def repeated_words(words: list[bytes]) -> int:
    """Words that lie in a window of three which the text holds twice or more."""
    windows = list(zip(words, words[1:], words[2:]))
    if len(set(windows)) == len(windows):
        return 0
    found = Counter(windows)
    repeated = np.fromiter((found[w] > 1 for w in windows), bool, len(windows))
    covered = np.zeros(len(words), bool)
    for shift in range(3):
        covered[shift:shift + len(windows)] |= repeated
    return int(covered.sum())


def repeated_lines(text: bytes) -> int:
    """Lines with a word that equal an earlier line."""
    lines = [line for line in text.split(b"\n") if line.strip(b" \t\n\r\x0b\x0c")]
    return len(lines) - len(set(lines))


def block_entropy(ids: np.ndarray) -> float:
    """The mean entropy of blocks of ``BLOCK_TOKENS``, from 0 to 1; the last one ends with the text.

    A text of fewer tokens is one block.
    """
    size = min(len(ids), BLOCK_TOKENS)
    if size < 2:
        return 1.0
    blocks = ids[:len(ids) // size * size].reshape(-1, size)
    if len(ids) % size:
        blocks = np.vstack([blocks, ids[-size:]])
    blocks = np.sort(blocks, axis=1)
    first = np.ones(blocks.shape, bool)
    first[:, 1:] = blocks[:, 1:] != blocks[:, :-1]
    uses = np.diff(np.append(np.flatnonzero(first), blocks.size))
    return float(1 - (uses * np.log2(uses)).sum() / blocks.size / np.log2(size))


class Fertility:
    """Measures texts with a piece vocabulary (with byte fallback) and a byte-level one."""

    def __init__(self, piece_model: bytes, ranks: bytes):
        import sentencepiece
        import tiktoken

        self.pieces = sentencepiece.SentencePieceProcessor(model_proto=piece_model)
        self.pairs = tiktoken.Encoding("ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=read_ranks(ranks), special_tokens={})
        self.is_byte = np.array([self.pieces.is_byte(i) for i in range(self.pieces.vocab_size())], np.int64)
        self._forget()

    def _forget(self) -> None:
        self.index, self.ids, self.costs = WordIndex(), Ragged(np.int32), np.zeros(0, np.int64)

    def _learn(self) -> None:
        fresh, self.index.fresh = self.index.fresh, []
        words = [w.decode("utf-8") for w in fresh]
        found = self.pieces.encode(words, num_threads=1) if words else []
        lengths = np.fromiter(map(len, found), np.int64, len(found))
        self.ids.append(np.fromiter((i for ids in found for i in ids), np.int32, int(lengths.sum())), lengths)
        encode = self.pairs.encode_ordinary
        self.costs = np.append(self.costs, np.fromiter((len(encode(" " + w)) for w in words), np.int64, len(words)))

    def measure(self, texts: list[bytes | None]) -> list[tuple]:
        """One row of ``COUNTED`` per text."""
        if len(self.index) > REMEMBERED_WORDS // 2:
            self._forget()
        # On bytes, split() cuts at exactly the six ASCII characters of white space.
        split = [(text or b"").split() for text in texts]
        numbers = [np.fromiter(map(self.index.__getitem__, words), np.int64, len(words)) for words in split]
        self._learn()
        return [self._row(text or b"", words, n) for text, words, n in zip(texts, split, numbers)]

    def _row(self, text: bytes, words: list[bytes], numbers: np.ndarray) -> tuple:
        # Code points are the bytes that don't continue a character.
        joined = np.frombuffer(b"".join(words), np.uint8)
        chars = int(np.count_nonzero((joined & 0xC0) != 0x80))
        symbols = sum(text.count(s) for s in SYMBOLS.encode())
        counts = len(words), chars, symbols, repeated_lines(text), repeated_words(words)
        if not words:
            return *counts, None, None, None, None, "none"
        ids = self.ids.gather(numbers)[0]
        n = max(1, len(ids))
        return (*counts, chars / n, chars / max(1, int(self.costs[numbers].sum())), float(self.is_byte[ids].sum() / n),
                block_entropy(ids), script(text))


def _measured(given: DataFrame, piece_model: bytes, ranks: bytes, text_col: str | None) -> DataFrame:
    """The columns ``row`` and ``lang`` of ``given`` with measures of the text.

    It is the column ``text``, or the field ``text_col`` of ``row``, so that it travels once.
    """
    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fertility = None
        kinds = [pa.int64()] * 5 + [pa.float64()] * 4 + [pa.string()]
        names = [c.split()[0] for c in COUNTED.split(", ")]
        for batch in batches:
            fertility = fertility or Fertility(piece_model, ranks)
            text = batch["text"] if text_col is None else batch["row"].field(text_col).cast(pa.binary())
            rows = [r for texts in text_slices(text) for r in fertility.measure(texts)]
            columns = list(zip(*rows)) or [()] * 10
            yield pa.RecordBatch.from_arrays([batch["row"], batch["lang"], *[pa.array(c, k) for c, k in zip(columns, kinds)]],
                                             ["row", "lang", *names])

    schema = StructType([given.schema["row"], given.schema["lang"]])
    for column in COUNTED.split(", "):
        schema = schema.add(*column.split())
    return given.mapInArrow(measure, schema)


def judge_documents(docs: DataFrame, piece_model: bytes, ranks: bytes, carry: list[str], text_col: str = "text",
                    lang_col: str | None = "lang", spread: float = SPREAD) -> DataFrame:
    """A verdict on every document: ``row`` (its columns ``carry``), the counts and measures,
    ``base_failed``, ``kept`` and ``reasons``.

    A NULL or empty text has no words and fails the base rules. Documents without a language
    are grouped by the script of their first letter, those without letters form one group.
    No text is judged by texts of other scripts, which would reject every text of a rare one.
    Repeated rows are judged alike; an empty table gives no rows. Measures are stored once in
    the shared folder, since the bands need all of them before the first verdict.
    """
    text = F.col(text_col).cast("string")
    lang = F.nullif(F.trim(F.col(lang_col).cast("string")), F.lit("")) if lang_col else F.lit(None).cast("string")
    carried = text_col in carry and docs.schema[text_col].dataType == StringType()
    given = docs.select(F.struct(*[F.col(f"`{c}`") for c in carry]).alias("row"), lang.alias("lang"),
                        *([] if carried else [text.cast("binary").alias("text")]))
    stored = work_dir(docs.sparkSession, "fertility")
    _measured(given, piece_model, ranks, text_col if carried else None).withColumn(
        "base_failed", (F.col("n_words") < MIN_WORDS)
        | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words"))).withColumn(
        "group", F.coalesce("lang", F.concat(F.lit("script:"), "script"))).write.option("compression", "zstd").parquet(stored)
    measured = docs.sparkSession.read.parquet(stored)

    def quartiles(level: str) -> DataFrame:
        # Rounded measures have few values, so exact quartiles need little memory and don't depend on the order of rows.
        found = F.struct(*[F.percentile(F.round(m, 3), [0.25, 0.5, 0.75]).alias(m) for m in MEASURES])
        return measured.where(~F.col("base_failed")).groupBy(level).agg(found.alias(f"{level}_q"), F.count("*").alias(f"{level}_n"))

    # Languages are few; a column of free text in their place makes the bands a table like any other.
    few = measured.select("group").distinct().limit(MOST_BROADCAST_BANDS + 1).count() <= MOST_BROADCAST_BANDS
    groups = quartiles("group")
    judged = (measured.join(F.broadcast(groups) if few else groups, "group", "left")
              .join(F.broadcast(quartiles("script")), "script", "left"))
    own = F.col("group_n") / (F.col("group_n") + SCRIPT_DOCUMENTS)
    reasons = []
    for measure, (margin, both) in MEASURES.items():
        low, middle, high = (own * F.col(f"group_q.{measure}")[i] + (1 - own) * F.col(f"script_q.{measure}")[i] for i in range(3))
        width = F.greatest(spread * F.greatest(high - middle, middle - low), F.lit(margin))
        outside = F.col(measure) < low - width
        reasons.append(F.when(outside | (F.col(measure) > high + width) if both else outside, F.lit(measure)))
    return (judged.withColumn("reasons", F.when(F.col("base_failed"), F.array(F.lit("base"))).otherwise(F.array_compact(F.array(*reasons))))
            .withColumn("kept", F.size("reasons") == 0)
            .select("row", *[c.split()[0] for c in COUNTED.split(", ")], "base_failed", "kept", "reasons"))
