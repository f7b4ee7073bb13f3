"""Token operators give the ids of the public libraries, for every odd text."""

import random
import zlib

import numpy as np
import pytest

from playmart.llm.byte_pairs import SPLIT_PATTERN, BytePairs, encode_and_decode, read_ranks
from playmart.llm.packing import TIERS, pack_documents
from playmart.llm.prefix_encoding import WordTokenizer, encode_words
from playmart.llm.token_counts import count_tokens
from playmart.llm.token_files import read_token_files, token_files, write_token_files
from playmart.llm.vocabulary import TextEncoder, read_file, tokenizer_file
from playmart.session import work_dir
from tests.llm.samples import documents, empty, prose


def library_ids(name: str, texts: list) -> list[list[int]]:
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(tokenizer_file(name))
    return [e.ids for e in tokenizer.encode_batch([t or "" for t in texts], add_special_tokens=False)]


@pytest.fixture(scope="module")
def byte_bpe():
    return read_file(tokenizer_file("byte_bpe_50k.json"))


def key(row) -> tuple:
    return (row[0] is not None, row[0] or 0, *map(str, row[1:]))


def test_token_files_round_trip(spark, byte_bpe):
    docs = documents(spark)
    folder = work_dir(spark, "test_tokens")
    read = read_token_files(write_token_files(docs, folder, byte_bpe, 2)).collect()
    rows = docs.select("doc_id", "text").collect()
    expected = [(r.doc_id, np.array([*ids, 2], "<u4").tobytes()) for r, ids in zip(rows, library_ids("byte_bpe_50k.json", [r.text for r in rows]))]
    assert sorted(((r.doc_id, bytes(r.ids)) for r in read), key=key) == sorted(expected, key=key)
    at = 0
    for r in sorted(read, key=lambda r: r.start):
        assert r.start == at and r.n_tokens == len(r.ids) // 4
        at += r.n_tokens
    ids = [r.doc_id for r in sorted(read, key=lambda r: r.start)]
    assert ids == sorted(ids, key=lambda i: (i is not None, i or 0))

    some = read_token_files(token_files(spark, folder), [3, 40, 12345]).collect()
    assert sorted(r.doc_id for r in some) == [3, 3, 3, 40]
    assert {(r.doc_id, r.start) for r in some} <= {(r.doc_id, r.start) for r in read}


def test_words_cut_here_equal_the_library_while_memory_fills_up(byte_bpe, monkeypatch):
    monkeypatch.setattr("playmart.llm.vocabulary.SHARED_WORDS", 500)
    rng = random.Random(5)
    # Made-up texts: letters at the ends of the plain range, contractions and punctuation.
    odd = ["".join(rng.choice("ab'sÉ×ªɏɐĠ \n.!_7日") for _ in range(60)) for _ in range(500)]
    texts = odd + ["it's 'tis' we'll! \nIt's", "×÷ ʼn º_µ À_b_c foo_ _foo"] + [prose(i, 200) for i in range(50)]
    encoder = TextEncoder(byte_bpe)
    found = [ids.tolist() for i in range(0, len(texts), 40) for ids in encoder.encode(texts[i:i + 40])]
    assert found == library_ids("byte_bpe_50k.json", texts)
    assert len(encoder.index) < 3000


def test_token_file_reads_as_plain_zstandard_and_detects_damage(spark, byte_bpe, tmp_path):
    import zstandard

    from playmart.llm.shared_files import open_file
    from playmart.llm.token_files import FrameReader, FrameWriter

    path = tmp_path / "a.tokens"
    with open(path, "wb") as f:
        writer = FrameWriter(f)
        for doc_id, content in ((None, b"0000"), (4, b"abcd" * 50), (9, b"")):
            writer.add(doc_id, content)
        writer.close()
    whole = zstandard.ZstdDecompressor().stream_reader(open(path, "rb"), read_across_frames=True).read()
    assert whole == b"0000" + b"abcd" * 50
    reader = FrameReader(open_file(str(path)))
    assert [reader.doc_id(i) for i in range(len(reader))] == [None, 4, 9]
    damaged = bytearray(path.read_bytes())
    damaged[int(reader.starts[1]) + int(reader.entries["packed"][1]) - 1] ^= 1  # made-up damage to one frame
    path.write_bytes(damaged)
    reader = FrameReader(open_file(str(path)))
    assert reader.content(0) == b"0000"
    with pytest.raises(Exception):
        reader.content(1)


def test_packing_holds_every_token_once(spark, byte_bpe):
    docs = documents(spark)
    pieces = pack_documents(docs, byte_bpe, 0).collect()
    rows = docs.select("doc_id", "text").collect()
    whole = {}
    for row, ids in zip(rows, library_ids("byte_bpe_50k.json", [r.text for r in rows])):
        whole.setdefault(row.doc_id, []).append(np.array([*ids, 0], "<u4").tobytes())
    joined: dict = {}
    for p in sorted(pieces, key=lambda p: p.start):
        joined[p.doc_id] = joined.get(p.doc_id, 0) + p.length
        assert len(p.ids) == 4 * p.length
        assert any(bytes(p.ids) == w[4 * p.start:4 * (p.start + p.length)] and len(w) == 4 * p.doc_tokens for w in whole[p.doc_id])
    assert joined == {k: sum(len(w) // 4 for w in v) for k, v in whole.items()}
    sequences: dict = {}
    for p in pieces:
        sequences.setdefault(p.sequence_id, []).append(p)
    partly = 0
    for held in sequences.values():
        held.sort(key=lambda p: p.offset)
        assert [p.offset for p in held] == [sum(q.length for q in held[:i]) for i in range(len(held))]
        used = sum(p.length for p in held)
        assert held[0].window in TIERS and used <= held[0].window
        partly += used < held[0].window
    assert partly <= 3  # one for each partition
    steps: dict = {}
    for held in sequences.values():
        steps.setdefault(held[0].step_group, set()).add(held[0].window)
    assert all(len(windows) == 1 for windows in steps.values())


def test_token_counts_equal_the_library(spark):
    definition = read_file(tokenizer_file("word_bpe_49k.json"))
    docs = documents(spark)
    rows = docs.select("doc_id", "text").collect()
    expected = [(r.doc_id, len((r.text or "").encode()), len(ids)) for r, ids in zip(rows, library_ids("word_bpe_49k.json", [r.text for r in rows]))]
    assert sorted(map(tuple, count_tokens(docs, definition).collect()), key=key) == sorted(expected, key=key)


def test_last_tokens_of_prefixes_equal_the_library(spark):
    from tokenizers import Tokenizer

    definition = read_file(tokenizer_file("word_bpe_49k.json"))
    library = Tokenizer.from_str(definition.decode())
    docs = documents(spark)
    expected = []
    for r in docs.select("doc_id", "text").collect():
        ids = library.encode(r.text or "", add_special_tokens=False).ids
        expected.append((r.doc_id, ids, library.decode(ids, skip_special_tokens=False)))
    assert sorted(map(tuple, encode_words(docs, definition).collect()), key=key) == sorted(expected, key=key)


def test_every_vocabulary_entry_and_special_string_encodes_as_in_the_library(monkeypatch):
    from tokenizers import Tokenizer

    monkeypatch.setattr("playmart.llm.prefix_encoding.MOST_WORDS", 5_000)
    definition = read_file(tokenizer_file("word_bpe_49k.json"))
    library, words = Tokenizer.from_str(definition.decode()), WordTokenizer(definition)
    texts = [t.replace("</w>", "") for t in library.get_vocab()]
    # Made-up texts: pairs of entries without a space, runs of one letter, and special strings in odd places.
    texts += [a + b for a, b in zip(texts, texts[7:])] + ["a" * n for n in range(90)]
    texts += ["x<|endoftext|>y <|startoftext|>", "<|endoftext|><|endoftext|>", "<|endoftext"]
    for first in range(0, len(texts), 4_000):
        some = texts[first:first + 4_000]
        assert [ids.tolist() for ids in words.encode(some)] == [e.ids for e in library.encode_batch(some, add_special_tokens=False)]


def test_recursive_merges_equal_the_library(spark):
    import tiktoken

    definition = read_file(tokenizer_file("byte_bpe_multi_50k.tiktoken"))
    library = tiktoken.Encoding("test", pat_str=SPLIT_PATTERN, mergeable_ranks=read_ranks(definition), special_tokens={})
    docs = documents(spark)
    coded = [(r.doc_id, zlib.crc32(r.ids), bytes(r.decoded)) for r in encode_and_decode(docs, definition).collect()]
    expected = [(r.doc_id, zlib.crc32(np.array(library.encode_ordinary(r.text or ""), "<u4").tobytes()), (r.text or "").encode())
                for r in docs.select("doc_id", "text").collect()]
    assert sorted(coded, key=key) == sorted(expected, key=key)


def test_ids_stay_right_when_memory_is_full(monkeypatch):
    import tiktoken

    definition = read_file(tokenizer_file("byte_bpe_multi_50k.tiktoken"))
    library = tiktoken.Encoding("test", pat_str=SPLIT_PATTERN, mergeable_ranks=read_ranks(definition), special_tokens={})
    texts, pairs = [prose(seed % 40, 300) for seed in range(90)], BytePairs(definition)
    for pieces, words in ((500, 10**6), (500, 900)):
        monkeypatch.setattr("playmart.llm.byte_pairs.REMEMBERED_WORDS", pieces)
        monkeypatch.setattr("playmart.llm.byte_pairs.SHARED_WORDS", words)
        for first in range(0, 90, 5):
            some = texts[first:first + 5]
            assert [ids.tolist() for ids in pairs.encode(some)] == [library.encode_ordinary(t) for t in some]


def test_many_long_words_take_seconds():
    import random
    import time

    import tiktoken

    # Made-up runs of Thai letters without a space, rulers and a very long run of one letter.
    definition, rng = read_file(tokenizer_file("byte_bpe_multi_50k.tiktoken")), random.Random(3)
    texts = ["".join(chr(rng.randrange(0x0E01, 0x0E2F)) for _ in range(60)) for _ in range(1000)]
    texts += ["".join(rng.choice("日本語文字列") for _ in range(300)) for _ in range(20)] + ["-" * 3000, "=" * 999]
    library = tiktoken.Encoding("test", pat_str=SPLIT_PATTERN, mergeable_ranks=read_ranks(definition), special_tokens={})
    pairs, began = BytePairs(definition), time.process_time()
    assert [ids.tolist() for ids in pairs.encode(texts)] == [library.encode_ordinary(t) for t in texts]
    assert time.process_time() - began < 60


def test_empty_tables(spark, byte_bpe):
    none = empty(spark)
    assert read_token_files(write_token_files(none, work_dir(spark, "test_tokens"), byte_bpe, 2)).count() == 0
    assert pack_documents(none, byte_bpe, 0).count() == 0
    assert count_tokens(none, read_file(tokenizer_file("word_bpe_49k.json"))).count() == 0
    assert encode_words(none, read_file(tokenizer_file("word_bpe_49k.json"))).count() == 0
    assert encode_and_decode(none, read_file(tokenizer_file("byte_bpe_multi_50k.tiktoken"))).count() == 0
