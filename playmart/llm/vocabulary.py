"""Token ids of whole texts, with the costly merging done once per distinct word.

A byte-level BPE tokenizer never lets a token span the step from a visible
character to white space. A text therefore splits in front of each such step
without changing its ids, and a word that came before needs no second encoding.
Texts for which this can't be seen at a glance (runs of white space, tabs, special
strings) go to the tokenizer whole, so the ids always equal those of the library.
"""

from __future__ import annotations

import json
import os
import string
import sys
from collections.abc import Callable, Iterator
from types import ModuleType

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Words that a task remembers before it starts afresh; bounds the memory, never the result.
REMEMBERED_WORDS = 600_000
# The same for encoders that the tasks of a job share; about 250 bytes a word.
SHARED_WORDS = 900_000
PUNCTUATION = string.punctuation
LAST_PLAIN_LETTER = "ɏ"


def read_file(path: str) -> bytes:
    """A vocabulary file, read where the job is planned and sent to the tasks with the function."""
    with open(path, "rb") as f:
        return f.read()


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Path of a vocabulary file in ``folder``, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def shared_by_tasks(job: str, make: Callable[[], object]) -> object:
    """What ``make`` returns, made once in each Python worker for all tasks of one job.

    A worker runs many tasks after each other, but functions shipped by value get new
    globals every time. So the object is kept in a module of the process, until a task of
    another job takes its place.
    """
    kept = sys.modules.setdefault("playmart_shared_by_tasks", ModuleType("playmart_shared_by_tasks"))
    if getattr(kept, "job", None) != job:
        kept.made = None
        kept.made, kept.job = make(), job
    return kept.made


class WordIndex(dict):
    """Numbers words in order of appearance; ``fresh`` lists those seen since it was last emptied."""

    def __init__(self):
        super().__init__()
        self.fresh: list[str] = []

    def __missing__(self, word: str) -> int:
        number = self[word] = len(self)
        self.fresh.append(word)
        return number

    def keep(self, numbers: np.ndarray) -> None:
        """Forget all words but those of ``numbers`` (ascending), which are numbered anew in this order."""
        words = list(self)
        self.clear()
        self.update((words[n], i) for i, n in enumerate(numbers.tolist()))


def cut_text(text: str) -> list[str]:
    """Cut a text in front of every space and line feed; the spaces themselves are left out."""
    return text.replace("\n", " \n").split(" ")


def spellings(pieces: list[str]) -> tuple[list[str], np.ndarray]:
    """Pieces after a text's first as they stand there, and which of them are sure to be cut rightly.

    That is so in front of a single space or line feed between visible characters.
    """
    bodies = [p.removeprefix("\n") for p in pieces]
    if " ".join(bodies).split() == bodies:
        sure = np.ones(len(pieces), bool)
    else:
        sure = np.array([b.split() == [b] for b in bodies], bool)
    return [p if p[:1] == "\n" else " " + p for p in pieces], sure


class Ragged:
    """Integer arrays of different lengths, appended in bulk and gathered by number."""

    def __init__(self, dtype=np.uint32):
        self.values, self.lengths = np.zeros(1 << 16, dtype), np.zeros(1 << 14, np.int64)
        self.starts, self.rows, self.used = np.zeros(1 << 14, np.int64), 0, 0

    @staticmethod
    def _grown(array: np.ndarray, size: int) -> np.ndarray:
        if size <= len(array):
            return array
        wider = np.zeros(max(size, 2 * len(array)), array.dtype)
        wider[:len(array)] = array
        return wider

    def append(self, values: np.ndarray, lengths: np.ndarray) -> None:
        rows, used = self.rows + len(lengths), self.used + len(values)
        self.values = self._grown(self.values, used)
        self.lengths, self.starts = self._grown(self.lengths, rows), self._grown(self.starts, rows)
        self.values[self.used:used] = values
        self.lengths[self.rows:rows] = lengths
        self.starts[self.rows:rows] = self.used + np.cumsum(lengths) - lengths
        self.rows, self.used = rows, used

    def gather(self, numbers: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The arrays of ``numbers`` end to end, and their lengths."""
        lengths = self.lengths[numbers]
        ends = np.cumsum(lengths)
        total = int(ends[-1]) if len(ends) else 0
        at = np.repeat(self.starts[numbers] - ends + lengths, lengths) + np.arange(total)
        return self.values[at], lengths

    def keep(self, numbers: np.ndarray) -> None:
        """Forget all arrays but those of ``numbers``, which are numbered anew in this order."""
        kept = self.gather(numbers)
        self.rows = self.used = 0
        self.append(*kept)


def most_used(uses: np.ndarray, most: int) -> np.ndarray:
    """Numbers of the words worth keeping when memory is full: those met again, at most ``most`` of them."""
    again = np.flatnonzero(uses > 1)
    if len(again) > most:
        again = np.sort(again[np.argpartition(-uses[again], most)[:most]])
    return again


class TextEncoder:
    """Ids of whole texts by a byte-level ``tokenizers`` file, without added special tokens.

    Plain words, Latin letters with or without ASCII punctuation after them, are cut here and go
    straight to the library's BPE model. That takes half the time of the library's own way from
    text to ids, which all other words take.
    """

    def __init__(self, definition: bytes):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer, pre_tokenizers

        self.tokenizer, rules = Tokenizer.from_str(definition.decode("utf-8")), json.loads(definition)
        self.special = [t["content"] for t in rules["added_tokens"]]
        names = self.tokenizer.get_vocab(with_added_tokens=True)
        self.opens_word = np.zeros(max(names.values()) + 1, bool)
        # In byte-level vocabularies these two characters stand for a space and a line feed.
        self.opens_word[[i for name, i in names.items() if name[0] in "ĠĊ"]] = True
        splits = rules["pre_tokenizer"]
        self.cuts_plain_words = (splits["type"] == "ByteLevel" and splits.get("use_regex", True)
                                 and not splits["add_prefix_space"] and rules["normalizer"] is None)
        self.model, spell = self.tokenizer.model, pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)
        # The vocabulary's spelling of every character that a plain word can hold.
        self.spelling = {c: spell.pre_tokenize_str(chr(c))[0][0] for c in range(ord(" "), ord(LAST_PLAIN_LETTER) + 1)}
        self.index, self.ids, self.sure, self.uses = WordIndex(), Ragged(), np.zeros(0, bool), np.zeros(0, np.int64)
        self.heads: dict[str, np.ndarray] = {}
        self.tails: dict[str, list[int]] = {}

    def _make_room(self) -> None:
        """Forget words that were met once, and the rarest others."""
        kept = most_used(self.uses, SHARED_WORDS // 2)
        self.index.keep(kept)
        self.ids.keep(kept)
        self.sure, self.uses = self.sure[kept], self.uses[kept] // 2
        self.heads, self.tails = {}, {}

    def _whole(self, texts: list[str]) -> list[np.ndarray]:
        return [np.array(e.ids, np.uint32) for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _tail(self, punctuation: str) -> list[int]:
        if punctuation not in self.tails:
            self.tails[punctuation] = [t.id for t in self.model.tokenize(punctuation)]
        return self.tails[punctuation]

    def _plain(self, words: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Which words are plain, the ids of these after a space, and their lengths."""
        stems = [w.rstrip(PUNCTUATION) for w in words]
        plain = [self.cuts_plain_words and s.isalpha() and (s.isascii() or max(s) <= LAST_PLAIN_LETTER) for s in stems]
        tails = [w[len(s):] for w, s, p in zip(words, stems, plain) if p]
        spelled = "".join([" " + s for s, p in zip(stems, plain) if p]).translate(self.spelling)
        ids, ends, merge = [], [0], self.model.tokenize
        for stem, tail in zip(spelled.split("Ġ")[1:], tails):
            ids += [t.id for t in merge("Ġ" + stem)]
            if tail:
                ids += self._tail(tail)
            ends.append(len(ids))
        return np.array(plain, bool), np.array(ids, np.uint32), np.diff(ends)

    def _together(self, pieces: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of pieces that are sure to be cut rightly, encoded as one text, and their lengths."""
        ids = np.concatenate([np.zeros(0, np.uint32), *self._whole(["".join(pieces[i:i + 2000]) for i in range(0, len(pieces), 2000)])])
        begins = np.flatnonzero(self.opens_word[ids])
        if len(begins) != len(pieces):
            raise ValueError("the tokenizer joins words across white space; it is not byte-level BPE")
        return ids, np.diff(np.append(begins, len(ids)))

    def _learn(self) -> None:
        fresh, self.index.fresh = self.index.fresh, []
        pieces, sure = spellings(fresh)
        plain, ids, lengths = self._plain(fresh)
        coded = Ragged()
        coded.append(ids, lengths)
        coded.append(*self._together([pieces[i] for i in np.flatnonzero(sure & ~plain)]))
        # Pieces that aren't sure have no ids; their texts are encoded whole.
        coded.append(np.zeros(0, np.uint32), np.zeros(1, np.int64))
        order = np.full(len(fresh), coded.rows - 1)
        order[plain] = np.arange(len(lengths))
        order[sure & ~plain] = np.arange(len(lengths), coded.rows - 1)
        self.ids.append(*coded.gather(order))
        self.sure = np.append(self.sure, sure)

    def _head(self, head: str) -> np.ndarray:
        """Ids of a text's first piece, which no white space precedes."""
        if head not in self.heads:
            self.heads[head] = self._whole([head])[0]
        return self.heads[head]

    def encode(self, texts: list[str | None]) -> list[np.ndarray]:
        """Ids of each text; none for a NULL or an empty one."""
        if len(self.index) > SHARED_WORDS:
            self._make_room()
        cut = []
        for text in texts:
            head, *rest = cut_text(text or "")
            whole = head.split() != [head] and head != "" or any(s in text for s in self.special if text)
            cut.append((None if whole else head, np.fromiter(map(self.index.__getitem__, rest), np.int64, len(rest))))
        self._learn()
        self.uses = np.append(self.uses, np.zeros(len(self.index) - len(self.uses), np.int64)) + np.bincount(
            np.concatenate([np.zeros(0, np.int64), *[rest for _, rest in cut]]), minlength=len(self.index))
        return [self._whole([text])[0] if head is None or not self.sure[rest].all() else
                np.append(self._head(head), self.ids.gather(rest)[0]) for text, (head, rest) in zip(texts, cut)]


def text_slices(column: pa.Array, most_bytes: int = 2_000_000) -> Iterator[list]:
    """A column's values in runs of about ``most_bytes``, so that few Python objects exist at a time."""
    ends = np.cumsum(pc.fill_null(pc.binary_length(column), 0).to_numpy(zero_copy_only=False), dtype=np.int64)
    first = 0
    while first < len(column):
        reached = ends[first - 1] if first else 0
        last = max(first + 1, int(np.searchsorted(ends, reached + most_bytes, "right")))
        yield column.slice(first, last - first).to_pylist()
        first = last
