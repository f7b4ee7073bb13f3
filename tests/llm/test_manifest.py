"""The dataset manifest against a tree built in one list, over several storeys of blocks."""

import hashlib

import pytest
from pyspark.sql import functions as F

from playmart.llm import manifest as m
from tests.llm.samples import documents, empty


def digest(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def levels(nodes: list[str]) -> list[list[str]]:
    out = [nodes]
    while len(out[-1]) > 1:
        out.append([digest("".join(out[-1][i:i + 3])) for i in range(0, len(out[-1]), 3)])
    return out


def siblings(tree: list[list[str]], at: int) -> list[str]:
    path = []
    for level in tree[:-1]:
        run = level[at // 3 * 3:at // 3 * 3 + 3]
        path.append("".join(run[:at % 3]) + "." + "".join(run[at % 3 + 1:]))
        at //= 3
    return path


@pytest.mark.parametrize("storeys", [1, 2, 7])
def test_manifest_equals_one_tree(spark, monkeypatch, storeys):
    monkeypatch.setattr(m, "STOREYS", storeys)
    monkeypatch.setattr(m, "BLOCK", 3**storeys)
    docs = documents(spark)
    # Made-up loss: a third of the rows arrive without their last letter.
    lost = m.record_hash("doc_id", "source", F.expr("left(text, length(text) - 1)"))
    rows = docs.select("source", "doc_id", m.record_hash("doc_id", "source", "text").alias("leaf"),
                       F.when(F.col("doc_id") % 3 == 0, lost).alias("received"), F.lit(1).alias("number"))
    sources: dict = {}
    for r in rows.collect():
        sources.setdefault(r.source, []).append(r)
    order = sorted(sources, key=lambda s: (s is not None, (s or "").encode()))
    trees = {}
    for s in order:
        sources[s].sort(key=lambda r: (r.doc_id is not None, r.doc_id or 0, r.leaf))
        trees[s] = levels([r.leaf for r in sources[s]])
    top = levels([trees[s][-1][0] for s in order])
    expected = []
    for at, s in enumerate(order):
        for i, r in enumerate(sources[s]):
            path, version = siblings(trees[s], i) + siblings(top, at), r.received
            for step in path if version else []:
                version = digest(version.join(step.split(".")))
            expected.append((r.doc_id, r.leaf, trees[s][-1][0], top[-1][0], " ".join(path), version))
    found = list(map(tuple, m.manifest(rows).collect()))
    assert sorted(found, key=str) == sorted(expected, key=str)


def test_records_read_differently_hash_differently(spark):
    rows = spark.createDataFrame([("a", "b"), ("ab", ""), ("", "ab"), (None, "ab"), ("ab", None), ("-", "ab")], "x string, y string")
    assert rows.select(m.record_hash("x", "y")).distinct().count() == 6
    one = rows.limit(1).select(m.record_hash("x", "y")).first()[0]
    assert one == digest("1:a1:b")


def test_no_documents(spark):
    none = empty(spark).select("source", "doc_id", F.lit("").alias("leaf"), F.lit("").alias("received"))
    assert m.manifest(none).count() == 0
