"""Small documents, made up for the tests: prose, copies, odd rows and clashing column names."""

from __future__ import annotations

import random

from pyspark.sql import DataFrame, SparkSession

SCHEMA = ("doc_id long, text string, lang string, source string, n_chars long, "
          "row string, shard int, slot string, word string, band int, removed string, row_id string")


def prose(seed: int, words: int, line: int = 12) -> str:
    """Invented sentences, different for each seed."""
    rng = random.Random(seed)
    syllables = ["the", "ra", "mo", "ti", "on", "er", "an", "si", "lu", "ke", "für", "né"]
    made = ["".join(rng.choice(syllables) for _ in range(rng.randint(1, 3))) for _ in range(words)]
    return "\n".join(" ".join(made[i:i + line]) + "." for i in range(0, words, line))


def texts() -> list[str | None]:
    plain = [prose(i, 20 + 17 * (i % 23)) for i in range(60)]
    near = [plain[7].replace("the", "tha", 1), plain[8] + " end", plain[9], plain[9], plain[9].upper()]
    odd = [None, "", " ", "\n\n", "word", "two words", "don't  stop\tnow\r\nit's 12,5\x1ca", "日本語 テキスト で す",
           "-" * 700, "a" * 3000 + " b", "<|endoftext|> inside", "ΑΣ ΣΑΣ İ", "é́ x́", prose(99, 6000)]
    return plain + near + odd


def documents(spark: SparkSession) -> DataFrame:
    """All texts under ids of their own, then rows without an id and rows that repeat."""
    rows = [(i, t, ("en", None, "de", " ")[i % 4], "hot" if i % 3 else f"s{i % 5}", len(t or ""), *["x", 1, "y", "z", 2, "q", "r"])
            for i, t in enumerate(texts())]
    rows += [(None, prose(7, 139), None, None, None, *[None] * 7), (None, None, None, None, None, *[None] * 7), rows[3], rows[3]]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


def empty(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame([], SCHEMA)
