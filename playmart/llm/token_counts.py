"""Token counts of whole texts by a tokenizer whose words end in a marked token.

Most words of a text are single tokens. ``whole_words`` finds out once, before the job
starts, which vocabulary entries the tokenizer encodes as that one token when they stand
alone as a word. The tasks count words of this list directly and run the merges only for
the others, once for each distinct word.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playmart.llm.vocabulary import REMEMBERED_WORDS, WordIndex, text_slices

COUNTS = "doc_id long, n_bytes long, n_tokens long"


def _tokenizer(definition: bytes):
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    from tokenizers import Tokenizer

    return Tokenizer.from_str(definition.decode("utf-8"))


def whole_words(definition: bytes) -> frozenset[str]:
    """Words, as the tokenizer spells them, that are proven to encode alone as one token."""
    model = json.loads(definition)["model"]
    ending = model["end_of_word_suffix"] or ""
    merge = _tokenizer(definition).model.tokenize
    words = (entry[:len(entry) - len(ending)] for entry in model["vocab"] if entry.endswith(ending))
    return frozenset(word for word in words if word and len(merge(word)) == 1)


def spaced_words(text: str) -> list[str]:
    """Words between white space, as tokenizers see it: Python alone counts four control characters."""
    if any(c in text for c in "\x1c\x1d\x1e\x1f"):
        return [w for w in re.split(r"[^\S\x1c-\x1f]+", text) if w]
    return text.split()


class TokenCounter:
    """Counts tokens of texts; equal to the length of the library's own encoding."""

    def __init__(self, definition: bytes, single: frozenset[str]):
        self.tokenizer, self.single = _tokenizer(definition), single
        self.special = [t["content"] for t in json.loads(definition)["added_tokens"]]
        self._forget()

    def _forget(self) -> None:
        self.index, self.counts, self.merged = WordIndex(), np.zeros(0, np.int64), {}

    def _merged(self, word: str) -> int:
        count = self.merged.get(word)
        if count is None:
            count = self.merged[word] = len(self.tokenizer.model.tokenize(word))
        return count

    def _learn(self) -> None:
        """Count the words between white space that are new, many in one go."""
        fresh, self.index.fresh = self.index.fresh, []
        counts = np.zeros(len(fresh), np.int64)
        normalize = self.tokenizer.normalizer.normalize_str
        split = self.tokenizer.pre_tokenizer.pre_tokenize_str
        for first in range(0, len(fresh), 2000):
            words = normalize("\n".join(fresh[first:first + 2000])).split(" ")
            ends = np.cumsum([len(w) + 1 for w in words])
            parts = split(" ".join(words))
            tokens = [1 if part in self.single else self._merged(part) for part, _ in parts]
            at = np.searchsorted(ends, [begin for _, (begin, _) in parts], "right")
            counts[first:first + len(words)] = np.bincount(at, tokens, len(words)).astype(np.int64)
        self.counts = np.append(self.counts, counts)

    def count(self, texts: list[str | None]) -> list[int]:
        if len(self.index) > REMEMBERED_WORDS:
            self._forget()
        numbers = []
        for text in texts:
            if text and any(s in text for s in self.special):
                numbers.append(len(self.tokenizer.encode(text, add_special_tokens=False).ids))
                continue
            words = spaced_words(text or "")
            numbers.append(np.fromiter(map(self.index.__getitem__, words), np.int64, len(words)))
        if self.index.fresh:
            self._learn()
        return [n if isinstance(n, int) else int(self.counts[n].sum()) for n in numbers]


def count_tokens(docs: DataFrame, tokenizer: bytes, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id, n_bytes, n_tokens`` of every whole text, one row per row of ``docs``.

    ``n_bytes`` is the text's length in UTF-8. A NULL or empty text has no bytes and no
    tokens. Strings of special tokens inside a text count as the library reads them. Ids may
    be NULL or repeat, other columns aren't read, and an empty table gives no rows.
    """
    single = whole_words(tokenizer)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = None
        for batch in batches:
            counter = counter or TokenCounter(tokenizer, single)
            counts = [n for texts in text_slices(batch["text"]) for n in counter.count(texts)]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], batch["n_bytes"], pa.array(counts, pa.int64())],
                                             ["doc_id", "n_bytes", "n_tokens"])

    text = F.col(text_col).cast("string")
    return (docs.select(F.col(id_col).cast("long").alias("doc_id"),
                        F.coalesce(F.octet_length(text), F.lit(0)).cast("long").alias("n_bytes"), text.alias("text"))
            .mapInArrow(count, COUNTS))
