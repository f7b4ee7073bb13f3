"""From raw documents to packed training sequences.

``run(spark, folder)`` takes the table ``documents`` below the folder through ``STAGES``.
Each stage reads what the one before it stored in the shared folder:

1. ``quality``: drops documents that fail the length and repetition rules or that public
   tokenizers find unlike their language;
2. ``passages``: takes out passages of three lines, or three sentences of a long line, that stood earlier;
3. ``near_duplicates``: keeps one document of each group of near duplicates;
4. ``packing``: encodes the documents and packs them into training sequences.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playmart.llm.fertility import judge_documents
from playmart.llm.line_windows import drop_repeated_passages
from playmart.llm.packing import pack_documents
from playmart.llm.simhash import NearDuplicates
from playmart.llm.vocabulary import read_file, tokenizer_file
from playmart.session import work_dir

END_OF_DOCUMENT = 0


def keep_fluent(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that pass the quality rules, unchanged."""
    judged = judge_documents(docs, read_file(tokenizer_file("piece_bpe_32k.model")),
                             read_file(tokenizer_file("byte_bpe_multi_50k.tiktoken")), docs.columns)
    return judged.where("kept").select("row.*")


def drop_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, without the passages that an earlier one has; ``n_chars`` follows the text."""
    cleaned = drop_repeated_passages(docs)
    new = {"text": F.col("text"), "n_chars": F.length("text").cast("long")}
    return cleaned.select(*[new.get(c, F.col("row").getField(c)).alias(c) for c in docs.columns])


def keep_one_of_each(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near duplicates, unchanged."""
    return NearDuplicates(docs, docs.columns).one_of_each()


def pack(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Training sequences: one row per piece of a document with its token ids."""
    return pack_documents(docs, read_file(tokenizer_file("byte_bpe_50k.json")), END_OF_DOCUMENT)


STAGES = [("quality", keep_fluent), ("passages", drop_passages), ("near_duplicates", keep_one_of_each), ("packing", pack)]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """The packed sequences of the documents below ``folder``."""
    docs, stored = spark.read.parquet(f"{folder}/documents.parquet"), work_dir(spark, "corpus_pipeline")
    for name, stage in STAGES:
        stage(spark, docs, folder).write.parquet(f"{stored}/{name}")
        docs = spark.read.parquet(f"{stored}/{name}")
    return docs
