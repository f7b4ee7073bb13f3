"""BPE encoding in one pass over a word, and decoding.

Each prefix of a word has exactly one encoding, and that is the encoding of a shorter prefix
plus one token. So it is enough to store the last token of every prefix:

- an automaton over the vocabulary names the longest token that ends at each character, and
  each token its longest proper suffix that is a token too;
- the last token is the longest of these that is compatible with the last token of the prefix
  before it: merging the two texts as one would leave this pair. Undoing their merges from the
  latest on shows whether a merge across the border would have come first;
- the tokens of a word are read off backwards from its last one.

All new words of a batch go through their characters side by side as numpy arrays, and
words met before are remembered. The end of a word counts as a character of its own.
"""

from __future__ import annotations

import json
import os
import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playmart.llm.token_counts import spaced_words
from playmart.llm.vocabulary import Ragged, WordIndex, most_used, shared_by_tasks, text_slices

END = "\n"
# Words remembered by a worker, and results of pair tests (a power of two).
MOST_WORDS, TESTED_PAIRS = 600_000, 1 << 20
# Characters that go side by side at most; bounds the memory beside that of a single word.
MOST_CHARACTERS = 2_000_000
CODED = "doc_id long, ids array<int>, decoded string"


class PrefixEncoder:
    """Last tokens of prefixes for the words of a vocabulary with merges ``(left, right)`` in order of rank."""

    def __init__(self, vocab: dict[str, int], merges: list, ending: str):
        texts = {t.removesuffix(ending) + END if ending and t.endswith(ending) else t: i for t, i in vocab.items()}
        size = max(vocab.values()) + 1
        self.left, self.right = np.full(size, -1), np.full(size, -1)
        made = np.array([(vocab[a], vocab[b], vocab[a + b]) for a, b in merges], np.int64).reshape(-1, 3)
        if (np.diff(made[:, 2]) <= 0).any() or (made[:, :2] >= made[:, 2:]).any():
            raise ValueError("ids must follow the order of merging")
        self.left[made[:, 2]], self.right[made[:, 2]] = made[:, 0], made[:, 1]
        keys = made[:, 0] << 32 | made[:, 1]
        by_key = np.argsort(keys)
        self.pairs, self.made = np.append(keys[by_key], 1 << 62), np.append(made[by_key, 2], 1 << 40)
        self.tested, self.fits = np.full(TESTED_PAIRS, -1), np.zeros(TESTED_PAIRS, bool)
        # Tokens that their own text doesn't encode to are never met.
        alone = np.ones(size, bool)
        alone[made[:, 2]] = self._undo(made[:, 0], made[:, 1], made[:, 2])
        for a, b, token in made.tolist():
            alone[token] &= alone[a] & alone[b]
        self._build({text: token for text, token in texts.items() if alone[token]}, size)

    def _build(self, texts: dict[str, int], size: int) -> None:
        """The automaton: a state for each beginning of a token, its ways on, and where to go if there is none."""
        symbols = sorted({c for text in texts for c in text})
        self.symbol = np.full(max(map(ord, symbols)) + 1, len(symbols))
        self.symbol[[ord(c) for c in symbols]] = range(len(symbols))
        self.width = len(symbols) + 1
        states = {"": 0}
        for text in sorted(texts, key=len):
            for n in range(1, len(text) + 1):
                states.setdefault(text[:n], len(states))
        longest, back = np.full(len(states), -1), np.zeros(len(states), np.int64)
        self.shorter, self.size = np.full(size, -1), np.zeros(size, np.int64)
        ways = []
        for text, state in sorted(states.items(), key=lambda s: len(s[0])):
            if not text:
                continue
            ways.append((states[text[:-1]] * self.width + self.symbol[ord(text[-1])], state))
            suffix = next(text[n:] for n in range(1, len(text) + 1) if text[n:] in states)
            back[state] = states[suffix]
            longest[state] = longest[back[state]]
            if text in texts:
                self.shorter[texts[text]], self.size[texts[text]] = longest[state], len(text)
                longest[state] = texts[text]
        ways = np.array(sorted(ways), np.int64)
        self.ways, self.to = np.append(ways[:, 0], 1 << 62), np.append(ways[:, 1], 0)
        self.longest, self.back = longest, back

    def _undo(self, a: np.ndarray, b: np.ndarray, before: np.ndarray) -> np.ndarray:
        """Whether no merge across the border of ``a`` and ``b`` comes before the merge of rank ``before``."""
        fits, at = np.ones(len(a), bool), np.arange(len(a))
        while len(at):
            key = a << 32 | b
            found = np.searchsorted(self.pairs, key)
            crossed = (self.pairs[found] == key) & (self.made[found] < before)
            fits[at[crossed]] = False
            # The later of two merges is undone first; of equal ones the right one came later.
            first = a > b
            go = ~crossed & (self.left[np.where(first, a, b)] >= 0)
            at, a, b, first = at[go], a[go], b[go], first[go]
            # On equal ranks the merge further left comes first.
            before = np.where(first, a, b + 1)
            a, b = np.where(first, self.right[a], a), np.where(first, b, self.left[b])
        return fits

    def _compatible(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        key = a << 32 | b
        slot = (key * 0x9E3779B97F4A7C1 >> 20) & (TESTED_PAIRS - 1)
        new = np.flatnonzero(self.tested[slot] != key)
        fits = self.fits[slot]
        if len(new):
            fits[new] = self._undo(a[new], b[new], np.full(len(new), 1 << 40))
            self.tested[slot[new]] = key[new]
            # Of two pairs in one slot the last is kept in both arrays.
            self.fits[slot[new]] = fits[new]
        return fits

    def _step(self, state: np.ndarray, symbol: np.ndarray) -> np.ndarray:
        to, at = np.zeros(len(state), np.int64), np.arange(len(state))
        while len(at):
            key = state * self.width + symbol
            found = np.searchsorted(self.ways, key)
            known = self.ways[found] == key
            to[at[known]] = self.to[found[known]]
            go = ~known & (state > 0)
            at, state, symbol = at[go], self.back[state[go]], symbol[go]
        return to

    def encode(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all words end to end, and how many each has."""
        text = np.frombuffer("".join([w + END for w in words]).encode("utf-16-le"), np.uint16)
        symbols, ends = self.symbol[np.minimum(text, len(self.symbol) - 1)], np.flatnonzero(text == ord(END))
        starts = np.append(0, ends[:-1] + 1)
        lengths = ends - starts + 1
        by_length = np.argsort(-lengths, kind="stable")
        begins, longer = starts[by_length], np.searchsorted(-lengths[by_length], -np.arange(lengths.max(initial=0)), "left")
        last, state = np.zeros(len(text), np.int64), np.zeros(len(words), np.int64)
        for n, going in enumerate(longer.tolist()):
            place = begins[:going] + n
            state = self._step(state[:going], symbols[place])
            token, start = self.longest[state], begins[:going]
            while len(place):
                before = place - self.size[token]
                fits = before < start
                inner = np.flatnonzero(~fits)
                fits[inner] = self._compatible(last[before[inner]], token[inner])
                last[place[fits]] = token[fits]
                place, token, start = place[~fits], self.shorter[token[~fits]], start[~fits]
        chosen, place, start = np.zeros(len(text), bool), ends, starts
        while len(place):
            chosen[place] = True
            place = place - self.size[last[place]]
            place, start = place[place >= start], start[place >= start]
        return last[chosen], np.add.reduceat(chosen, starts, dtype=np.int64) if len(words) else lengths


class WordTokenizer:
    """Encodes and decodes whole texts by a ``tokenizers`` file whose words end in a marked token."""

    def __init__(self, definition: bytes):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.library = Tokenizer.from_str(definition.decode("utf-8"))
        parts = json.loads(definition)
        model = parts["model"]
        self.encoder = PrefixEncoder(model["vocab"], model["merges"], model["end_of_word_suffix"] or "")
        self.special = {t["content"]: t["id"] for t in parts["added_tokens"]}
        names = self.library.get_vocab(with_added_tokens=True)
        self.names = [""] * (max(names.values()) + 1)
        for name, token in names.items():
            self.names[token] = name
        # Words between white space, and the ids of each.
        self.index, self.ids, self.uses = WordIndex(), Ragged(np.int32), np.zeros(0, np.int64)

    def _learn(self) -> None:
        fresh, self.index.fresh = self.index.fresh, []
        first = 0
        while first < len(fresh):
            last, held = first, 0
            while last < len(fresh) and (last == first or held + len(fresh[last]) < MOST_CHARACTERS):
                held, last = held + len(fresh[last]), last + 1
            words = self.library.normalizer.normalize_str("\n".join(fresh[first:last])).split(" ")
            ends = np.cumsum([len(w) + 1 for w in words])
            parts = self.library.pre_tokenizer.pre_tokenize_str(" ".join(words))
            distinct = WordIndex()
            numbers = np.fromiter((distinct[part] for part, _ in parts), np.int64, len(parts))
            coded = Ragged(np.int32)
            coded.append(*self.encoder.encode(distinct.fresh))
            ids, lengths = coded.gather(numbers)
            at = np.searchsorted(ends, np.fromiter((begin for _, (begin, _) in parts), np.int64, len(parts)), "right")
            self.ids.append(ids, np.bincount(at, lengths, len(words)).astype(np.int64))
            first = last

    def _cut(self, text: str) -> list[str]:
        """The text between special strings, and these strings, in turn."""
        pieces = [text]
        for name in self.special:
            if name in text:
                pieces = [p for piece in pieces for p in ([piece] if piece in self.special else
                          [x for part in piece.split(name) for x in (part, name)][:-1])]
        return pieces

    def encode(self, texts: list[str | None]) -> list[np.ndarray]:
        """Ids of each whole text; none for a NULL or an empty one."""
        if len(self.index) > MOST_WORDS:
            kept = most_used(self.uses, MOST_WORDS // 2)
            self.index.keep(kept)
            self.ids.keep(kept)
            self.uses = self.uses[kept] // 2
        found = []
        for text in texts:
            pieces = []
            for piece in self._cut(text or ""):
                words = [] if piece in self.special else spaced_words(piece)
                pieces.append(self.special.get(piece) if piece in self.special else
                              np.fromiter(map(self.index.__getitem__, words), np.int64, len(words)))
            found.append(pieces)
        if self.index.fresh:
            self._learn()
        self.uses = np.append(self.uses, np.zeros(len(self.index) - len(self.uses), np.int64))
        self.uses += np.bincount(np.concatenate([np.zeros(0, np.int64), *[p for pieces in found for p in pieces if not isinstance(p, int)]]),
                                 minlength=len(self.uses))
        return [np.concatenate([np.array([p], np.int32) if isinstance(p, int) else self.ids.gather(p)[0] for p in pieces])
                for pieces in found]

    def decode(self, ids: np.ndarray) -> str:
        """The text of the ids as the library gives it without a decoder: token by token, spaces between."""
        return " ".join(map(self.names.__getitem__, ids.tolist()))


def encode_words(docs: DataFrame, tokenizer: bytes, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id, ids, decoded``: the token ids of every whole text and the text they decode to.

    A NULL or empty text has no ids and decodes to the empty string. Strings of special tokens
    inside a text are those tokens. Ids of documents may be NULL or repeat, other columns
    aren't read, and an empty table gives no rows.
    """
    job = uuid.uuid4().hex

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words, at = shared_by_tasks(job, lambda: WordTokenizer(tokenizer)), 0
            for texts in text_slices(batch["text"]):
                ids = words.encode(texts)
                ends = np.cumsum([0, *map(len, ids)])
                yield pa.RecordBatch.from_arrays(
                    [batch["doc_id"].slice(at, len(texts)), pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.concatenate(ids))),
                     pa.array(map(words.decode, ids), pa.string())], ["doc_id", "ids", "decoded"])
                at += len(texts)

    return (docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("string").alias("text"))
            .mapInArrow(encode, CODED))
