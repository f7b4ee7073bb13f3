"""Jobs ``(spark, folder) -> DataFrame`` that run the operators over the stored tables.

They read ``documents``, ``embeddings`` and ``pages`` below the folder and return ids,
counts and digests that can be compared between runs. Vocabularies are read from the folder
that the environment variable TOKENIZER_DIR names.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playmart.llm.byte_pairs import encode_and_decode
from playmart.llm.fertility import judge_documents
from playmart.llm.line_windows import drop_repeated_passages
from playmart.llm.packing import pack_documents
from playmart.llm.prefix_encoding import encode_words
from playmart.llm.sharding import interleave
from playmart.llm.simhash import NearDuplicates
from playmart.llm.token_counts import count_tokens
from playmart.llm.token_files import read_token_files, write_token_files
from playmart.llm.vocabulary import read_file, tokenizer_file
from playmart.llm.vector_search import top_k
from playmart.llm.warc import look_up, read_records, write_archives
from playmart.session import work_dir

SHARDS = 8
END_OF_FILE_DOCUMENT, END_OF_PACKED_DOCUMENT = 2, 0
CONTEXT_LIMIT = 2048


def _documents(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/documents.parquet")


def shard_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's shard and place in it, with the mixture of sources equal in all shards."""
    text = F.col("text").cast("string")
    slim = _documents(spark, folder).select(
        "doc_id", "source", (F.coalesce(F.octet_length(text), F.lit(0)) + 1).cast("long").alias("size"),
        F.crc32(F.coalesce(text, F.lit("")).cast("binary")).alias("text_crc32"))
    return interleave(slim, "source", SHARDS).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"), "source")


def judge_fertility(spark: SparkSession, folder: str) -> DataFrame:
    """Counts, tokenizer measures and verdict of every document."""
    judged = judge_documents(_documents(spark, folder), read_file(tokenizer_file("piece_bpe_32k.model")),
                             read_file(tokenizer_file("byte_bpe_multi_50k.tiktoken")), ["doc_id"])
    counts = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept"]
    return judged.select("row.doc_id", *counts, *[c for c in judged.columns[1:] if c not in counts])


def store_token_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Token ids of all documents, written to token files and read back."""
    files = write_token_files(_documents(spark, folder), work_dir(spark, "token_files"),
                              read_file(tokenizer_file("byte_bpe_50k.json")), END_OF_FILE_DOCUMENT)
    return read_token_files(files).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def group_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's SimHash fingerprint and the group of near duplicates it belongs to."""
    groups = NearDuplicates(_documents(spark, folder), ["doc_id"]).groups
    return groups.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def round_trip_byte_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of every text's ids and of the bytes that they decode to."""
    coded = encode_and_decode(_documents(spark, folder), read_file(tokenizer_file("byte_bpe_multi_50k.tiktoken")))
    return coded.select("doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
                        F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def drop_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's text without the passages that stood in the corpus before."""
    return drop_repeated_passages(_documents(spark, folder)).select("row.doc_id", "text", "n_lines", "removed")


def pack_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Where each piece of every document lies in the training sequences."""
    pieces = pack_documents(_documents(spark, folder), read_file(tokenizer_file("byte_bpe_50k.json")), END_OF_PACKED_DOCUMENT)
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id",
                         "offset", "window", "step_group")


def count_document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds the context limit."""
    counts = count_tokens(_documents(spark, folder), read_file(tokenizer_file("word_bpe_49k.json")))
    return counts.withColumn("over_limit", F.col("n_tokens") > CONTEXT_LIMIT)


def round_trip_words(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of every text's ids and of the text that they decode to."""
    coded = encode_words(_documents(spark, folder), read_file(tokenizer_file("word_bpe_49k.json")))
    return coded.select("doc_id", F.size("ids").cast("long").alias("n_tokens"),
                        F.sha2(F.concat_ws(" ", F.col("ids").cast("array<string>")), 256).alias("ids_sha256"),
                        F.sha2("decoded", 256).alias("decoded_sha256"))


def search_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The five vectors closest to every fiftieth one."""
    return top_k(spark.read.parquet(f"{folder}/embeddings.parquet"), "id % 50 = 0")


def archive_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Every page's archived record, found through the capture index by the page's URL."""
    pages, stored = spark.read.parquet(f"{folder}/pages.parquet"), work_dir(spark, "archives")
    write_archives(pages, stored)
    found, first = read_records(look_up(pages, stored)), ["page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"]
    return found.select(*first, *[c for c in found.columns if c not in (*first, "payload")])
