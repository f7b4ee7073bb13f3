"""Document operators against brute-force versions, with odd rows."""

import re
from collections import Counter

import numpy as np
import xxhash
from pyspark.sql import functions as F

from playmart.llm.fertility import judge_documents
from playmart.llm.line_windows import drop_repeated_passages
from playmart.llm.sharding import interleave
from playmart.llm.simhash import NearDuplicates, trie_links
from playmart.llm.vocabulary import read_file, tokenizer_file
from tests.llm.samples import SCHEMA, documents, empty, prose

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def vocabularies() -> tuple[bytes, bytes]:
    return read_file(tokenizer_file("piece_bpe_32k.model")), read_file(tokenizer_file("byte_bpe_multi_50k.tiktoken"))


def test_shards_hold_the_mixture(spark):
    rows = spark.range(5003).select("id", F.when(F.col("id") % 3 == 0, "hot").when(F.col("id") % 101 == 0, None)
                                    .otherwise(F.concat(F.lit("s"), F.col("id") % 7)).alias("source"), F.lit("x").alias("slot"))
    placed = interleave(rows, "source", 8, slices=16).collect()
    assert sorted(r.id for r in placed) == list(range(5003))
    sizes = Counter(r.shard for r in placed)
    assert set(sizes) == set(range(8)) and max(sizes.values()) - min(sizes.values()) <= 1
    for shard in range(8):
        assert sorted(r.slot for r in placed if r.shard == shard) == list(range(sizes[shard]))
    total = Counter(r.source for r in placed)
    for (_, source), n in Counter((r.shard, r.source) for r in placed).items():
        assert abs(n - total[source] / 8) <= 2
    again = interleave(rows.repartition(5), "source", 8, slices=16).collect()
    assert {(r.id, r.shard, r.slot) for r in again} == {(r.id, r.shard, r.slot) for r in placed}


def test_shards_of_odd_rows(spark):
    docs = documents(spark)
    placed = interleave(docs, "source", 8)
    assert placed.count() == docs.count() and placed.groupBy("shard", "slot").count().where("count > 1").count() == 0
    assert interleave(docs.limit(3), "source", 8).count() == 3
    assert interleave(empty(spark), "source", 8).count() == 0


def test_counts_behind_the_quality_rules(spark):
    docs = documents(spark)
    judged = judge_documents(docs, *vocabularies(), ["doc_id", "text"])
    for r in judged.collect():
        text = r.row.text or ""
        words = WORD.findall(text)
        windows = Counter(zip(words, words[1:], words[2:]))
        covered = {i + k for i in range(len(words) - 2) if windows[tuple(words[i:i + 3])] > 1 for k in range(3)}
        lines = [line for line in text.split("\n") if WORD.search(line)]
        assert (r.n_words, r.word_chars) == (len(words), sum(map(len, words)))
        assert r.n_symbols == len(re.findall(r"[#*$%&|<>]", text))
        assert r.n_dup_lines == len(lines) - len(set(lines))
        assert r.n_repeat_words == len(covered)
        assert r.base_failed == (len(words) < 50 or 100 * len(covered) > 50 * len(words))
        assert r.kept == (not r.reasons) and not (r.base_failed and r.kept)
    assert judged.count() == docs.count()
    assert judge_documents(empty(spark), *vocabularies(), ["doc_id"]).count() == 0


def test_unusual_tokens_are_rejected_and_prose_stays(spark):
    # Made-up junk: symbols after every word, and encoded data.
    junk = ["&&& ".join(prose(i, 200).split()) for i in range(500, 504)] + \
        [" ".join(xxhash.xxh128_hexdigest(f"{i} {k}") for k in range(120)) for i in range(4)]
    rows = [(i, t, lang, *[None] * 9) for lang in ("en", None) for i, t in enumerate([prose(i, 150 + i) for i in range(90)] + junk)]
    judged = judge_documents(spark.createDataFrame(rows, SCHEMA), *vocabularies(), ["doc_id"]).select("row.doc_id", "kept").collect()
    assert {r.doc_id for r in judged if not r.kept} == set(range(90, 98))


def test_keyword_lists_are_rejected(spark):
    # Made-up lists: a bar after every word.
    texts = [prose(i, 60 + 20 * i) for i in range(90)] + [" | ".join(prose(i, 80).split()) for i in range(500, 506)]
    docs = spark.createDataFrame([(i, t, "en", *[None] * 9) for i, t in enumerate(texts)], SCHEMA)
    judged = judge_documents(docs, *vocabularies(), ["doc_id"]).select("row.doc_id", "kept").collect()
    assert {r.doc_id for r in judged if not r.kept} == set(range(90, 96))


def test_rare_languages_take_the_bands_of_their_script(spark):
    # The list is made up: a bar after every word.
    rare = [("da", " | ".join(prose(500, 80).split())), ("sv", prose(501, 200)), ("sv", prose(502, 300)), ("ja", " ".join(chr(0x3042 + i * i % 80) * 2 + chr(0x3044 + i % 70) for i in range(90)))]
    texts = [("en", prose(i, 60 + 20 * i)) for i in range(90)] + rare
    docs = spark.createDataFrame([(i, t, lang, *[None] * 9) for i, (lang, t) in enumerate(texts)], SCHEMA)
    judged = judge_documents(docs, *vocabularies(), ["doc_id"]).select("row.doc_id", "kept").collect()
    assert {r.doc_id for r in judged if not r.kept} == {90}


def test_rare_scripts_are_judged_by_their_own_texts(spark):
    # Made-up words: sixty Georgian texts and three Thai ones, all without a language.
    rng = np.random.default_rng(7)
    words = lambda first, last: " ".join("".join(map(chr, rng.integers(first, last, rng.integers(2, 9)))) for _ in range(120))
    texts = [words(0x10D0, 0x10F0) for _ in range(60)] + [words(0x0E01, 0x0E2E) for _ in range(3)]
    docs = spark.createDataFrame([(i, t, *[None] * 10) for i, t in enumerate(texts)], SCHEMA)
    judged = judge_documents(docs, *vocabularies(), ["doc_id"])
    assert judged.where("NOT kept").count() == 0 and {r.script for r in judged.select("script").distinct().collect()} == {"georgian", "thai"}


def test_length_does_not_count_against_a_text(spark):
    long = prose(900, 500_000)
    assert len(long) > 2_000_000
    docs = spark.createDataFrame([(i, t, "en", *[None] * 9) for i, t in enumerate([prose(i, 150 + i) for i in range(90)] + [long])], SCHEMA)
    judged = judge_documents(docs, *vocabularies(), ["doc_id"])
    assert [r.reasons for r in judged.where("row.doc_id = 90").collect()] == [[]]


def test_later_passages_go(spark):
    a, b, c = prose(1, 60).split("\n"), prose(2, 60).split("\n"), prose(3, 60).split("\n")
    notice = "All rights reserved."
    rows = {1: a, 2: b[:2] + a[1:5] + b[2:], 3: c + [notice], 4: b + [notice], 5: ["x", "", "y"] * 4, 6: ["short", a[0]]}
    docs = spark.createDataFrame([(k, "\n".join(v), *[None] * 10) for k, v in rows.items()] + [(None, "\n".join(a), *[None] * 10), (7, None, *[None] * 10)], SCHEMA)
    out = {r.row.doc_id: r.text for r in drop_repeated_passages(docs).collect()}
    assert out[1] == "\n".join(a) and out[3] == "\n".join(rows[3]) and out[6] == "\n".join(rows[6])
    assert out[2] == "\n".join(b)
    # Document 2 parts b's first two lines from the others, so only the others repeat as a passage.
    assert out[4] == "\n".join([*b[:2], notice])
    assert out[None] == "" and out[7] is None
    kept = {line for text in out.values() for line in (text or "").split("\n")}
    assert {line for lines in rows.values() for line in lines} <= kept


def test_passages_equal_brute_force(spark):
    # Made-up lines from a small stock, so that many passages repeat: some indented, blank, or half as long as a long line.
    rng = np.random.default_rng(12)
    stock = [f"line {i}" for i in range(9)] + ["    line 1", "    line 2", "\tline 1 ", "", " ", "x" * 130, "y" * 130]
    texts = ["\n".join(rng.choice(stock, rng.integers(1, 14))) for _ in range(150)] + ["    line 1\n    line 2\n    line 3"]
    seen, expected = set(), {}
    for number, text in enumerate(texts):
        lines = text.split("\n")
        filled, gone = [i for i, line in enumerate(lines) if line.strip()], set()
        for size in (1, 2, 3):
            for k in range(len(filled) - size + 1):
                at = filled[k:k + size]
                window = tuple(lines[i] for i in at)
                if size == 3 or sum(map(len, window)) >= 250:
                    gone |= set(at) if window in seen else set()
                    seen.add(window)
        expected[number] = "\n".join(line for i, line in enumerate(lines) if i not in gone)
    docs = spark.createDataFrame([(i, t, *[None] * 10) for i, t in enumerate(texts)], SCHEMA).repartition(4)
    assert {r.row.doc_id: r.text for r in drop_repeated_passages(docs).collect()} == expected


def test_passages_in_long_lines_go(spark):
    sentences = lambda seed: prose(seed, 60, 15).split("\n")
    a, b, c = sentences(11), sentences(12), sentences(13)
    single = prose(14, 80, 80)
    texts = [" ".join(a) + "\n" + single, "\n".join(["one", " ".join(a), "two"]), " ".join(b[:2] + a + b[2:]) + "\nend",
             "\n".join(["three", single, "four"]), "\n".join(c), " ".join(b + c) + " More.\n\nfive"]
    docs = spark.createDataFrame([(i, t, *[None] * 10) for i, t in enumerate(texts)], SCHEMA)
    out = {r.row.doc_id: (r.text, r.n_lines, r.removed) for r in drop_repeated_passages(docs).collect()}
    assert out == {0: (texts[0], 2, []), 1: ("one\ntwo", 3, [1]), 2: (" ".join(b) + "\nend", 2, []), 3: ("three\nfour", 3, [1]),
                   4: (texts[4], 4, []), 5: (" ".join(b) + " More.\n\nfive", 3, [])}


def test_passages_of_odd_rows(spark):
    docs = documents(spark)
    out = drop_repeated_passages(docs)
    assert out.count() == docs.count()
    assert "slot" in out.select("row.*").columns
    assert drop_repeated_passages(empty(spark)).count() == 0


def plain_fingerprint(text: str | None) -> int:
    words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    if not words:
        return 0
    shingles = [" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))]
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def test_trie_join_finds_all_pairs():
    rng = np.random.default_rng(5)
    base = rng.integers(0, 2**64, 900, dtype=np.uint64)
    near = base[:400].copy()
    for _ in range(3):
        near ^= np.uint64(1) << rng.integers(0, 64, 400).astype(np.uint64)
    left, right = np.unique(np.append(base, near)), np.unique(np.append(base[::5], near[::3]))
    for other in (None, right):
        against = left if other is None else other
        close = np.bitwise_count(left[:, None] ^ against[None, :]) <= 3
        expected = {(int(i), int(j)) for i, j in zip(*np.nonzero(close)) if other is not None or i < j}
        found = [(int(i), int(j)) for a, b in trie_links(left, other, 3) for i, j in zip(a, b)]
        assert len(found) == len(set(found))
        assert {tuple(sorted(p)) if other is None else p for p in found} == expected


def test_groups_of_near_duplicates(spark, monkeypatch):
    monkeypatch.setattr("playmart.llm.simhash.SUBTREE", 4)
    docs = documents(spark)
    rows = docs.select("doc_id", "text").collect()
    prints = [plain_fingerprint(r.text) for r in rows]
    group = list(range(len(rows)))
    for i in range(len(rows)):
        for j in range(i):
            if (prints[i] ^ prints[j]).bit_count() <= 3 and group[i] != group[j]:
                old, new = group[i], group[j]
                group = [new if g == old else g for g in group]
    least = {g: min((r.doc_id for r, h in zip(rows, group) if h == g and r.doc_id is not None), default=None) for g in set(group)}
    key = lambda r: tuple(map(str, r))
    near = NearDuplicates(docs, docs.columns)
    found = [(r.doc_id, r.fingerprint % 2**64, r.component_id) for r in near.groups.collect()]
    assert sorted(found, key=key) == sorted(((r.doc_id, p, least[g]) for r, p, g in zip(rows, prints, group)), key=key)
    kept = near.one_of_each()
    assert kept.columns == docs.columns and kept.count() == len(set(group))
    assert {r.doc_id for r in kept.collect()} == set(least.values())
    assert NearDuplicates(empty(spark), ["doc_id"]).groups.count() == 0
