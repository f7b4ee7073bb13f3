"""Token files: one zstandard frame per document, with a seek table at the end.

Layout of a file, all numbers little-endian:

- one independent zstandard frame per document, in ascending order of id (documents
  without an id first); it holds the document's token ids as unsigned 32-bit integers;
- a skippable frame with the document ids: how many have none (u32), then the others
  as signed 64-bit integers;
- the seek table of the public seekable zstandard format, also a skippable frame: for
  each frame before it the compressed size, the size of its content and the low half of
  the content's XXH64 checksum, then the number of frames, a flag byte and a magic number.

Any zstandard program can decompress such a file as a whole. A reader that wants a few
documents reads the end of the file, finds their frames by binary search and
decompresses only those. Checksums are verified on every read.

Files hold consecutive ranges of ids. A small table beside them, ``files``, has one row
per file: its place in the order, how many documents and tokens it has, its first and
last id, and how many tokens come before it.
"""

from __future__ import annotations

import struct
import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from playmart.llm.shared_files import new_file, open_file
from playmart.llm.vocabulary import TextEncoder, shared_by_tasks, text_slices

SKIPPABLE, SEEK_MAGIC = 0x184D2A5E, 0x8F92EAB1
CHECKSUMS = 0x80
ENTRY = np.dtype([("packed", "<u4"), ("size", "<u4"), ("check", "<u4")])

FILES = "part int, path string, docs long, tokens long, first_id long, last_id long"
DOCUMENTS = "doc_id long, start long, n_tokens long, ids binary"


def _check(content: bytes) -> int:
    import xxhash

    return xxhash.xxh64_intdigest(content) & 0xFFFFFFFF


class FrameWriter:
    """Appends documents to one open file and closes it with the id index and seek table."""

    def __init__(self, stream):
        import zstandard

        self.stream, self.compress = stream, zstandard.ZstdCompressor(level=1).compress
        self.entries: list[tuple[int, int, int]] = []
        self.ids: list[int] = []
        self.without_id = 0

    def add(self, doc_id: int | None, content: bytes) -> None:
        frame = self.compress(content)
        self.stream.write(frame)
        self.entries.append((len(frame), len(content), _check(content)))
        if doc_id is None:
            self.without_id += 1
        else:
            self.ids.append(doc_id)

    def close(self) -> None:
        index = struct.pack("<I", self.without_id) + np.array(self.ids, "<i8").tobytes()
        frame = struct.pack("<II", SKIPPABLE, len(index)) + index
        self.entries.append((len(frame), 0, _check(b"")))
        table = np.array(self.entries, ENTRY).tobytes() + struct.pack("<IBI", len(self.entries), CHECKSUMS, SEEK_MAGIC)
        self.stream.write(frame + struct.pack("<II", SKIPPABLE, len(table)) + table)
        self.stream.close()


class FrameReader:
    """Reads single documents of one open file."""

    def __init__(self, stream):
        import zstandard

        self.stream, self.decompress = stream, zstandard.ZstdDecompressor().decompress
        size = stream.size()
        frames, _, magic = struct.unpack("<IBI", stream.read_at(9, size - 9))
        if magic != SEEK_MAGIC:
            raise ValueError("not a seekable zstandard file")
        table = size - 9 - frames * ENTRY.itemsize
        self.entries = np.frombuffer(stream.read_at(frames * ENTRY.itemsize, table), ENTRY)
        self.starts = np.cumsum(self.entries["packed"], dtype=np.int64) - self.entries["packed"]
        index = stream.read_at(int(self.entries["packed"][-1]), int(self.starts[-1]))[8:]
        self.without_id = struct.unpack("<I", index[:4])[0]
        self.ids = np.frombuffer(index[4:], "<i8")
        # Tokens before each document, known from the table alone.
        sizes = self.entries["size"][:-1].astype(np.int64) // 4
        self.before = np.cumsum(sizes) - sizes

    def __len__(self) -> int:
        return len(self.entries) - 1

    def doc_id(self, at: int) -> int | None:
        return None if at < self.without_id else int(self.ids[at - self.without_id])

    def places(self, wanted: np.ndarray) -> np.ndarray:
        """Where the documents with the ``wanted`` ids lie, by binary search."""
        low, high = np.searchsorted(self.ids, wanted), np.searchsorted(self.ids, wanted, "right")
        spans = [np.arange(a, b) for a, b in zip(low, high)]
        return np.concatenate([np.zeros(0, np.int64), *spans]).astype(np.int64) + self.without_id

    def content(self, at: int) -> bytes:
        entry = self.entries[at]
        frame = self.stream.read_at(int(entry["packed"]), int(self.starts[at]))
        content = self.decompress(frame, max_output_size=int(entry["size"])) if entry["size"] else b""
        if _check(content) != entry["check"]:
            raise ValueError(f"checksum of document {self.doc_id(at)} doesn't match")
        return content


def write_token_files(docs: DataFrame, folder: str, tokenizer: bytes, end_id: int,
                      id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Encode every text, append ``end_id`` and store the ids in ascending order of id.

    A NULL or empty text gives only the end id. Documents without an id come first;
    documents that share an id lie side by side, ordered by a hash of their texts, and a
    share of the rows under one id still spreads over several files. An empty table gives
    no files. Other columns of ``docs`` aren't read. Returns the table ``files``.
    """
    job = uuid.uuid4().hex

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        encoder = writer = None
        n_tokens = 0
        bounds = [None, None]
        tail = np.array([end_id], "<u4")
        for batch in batches:
            ids = batch["doc_id"].to_pylist()
            if ids and writer is None:
                encoder = shared_by_tasks(job, lambda: TextEncoder(tokenizer))
                path, stream = new_file(folder, ".tokens.zst")
                writer = FrameWriter(stream)
            at = 0
            for texts in text_slices(batch["text"]):
                for tokens in encoder.encode(texts):
                    writer.add(ids[at], np.append(tokens, tail).astype("<u4").tobytes())
                    n_tokens += len(tokens) + 1
                    at += 1
        if writer is not None:
            writer.close()
            if writer.ids:
                bounds = [writer.ids[0], writer.ids[-1]]
            yield pa.RecordBatch.from_pydict({
                "part": pa.array([TaskContext.get().partitionId()], pa.int32()), "path": [path],
                "docs": [len(writer.entries) - 1], "tokens": [n_tokens],
                "first_id": pa.array(bounds[:1], pa.int64()), "last_id": pa.array(bounds[1:], pa.int64())})

    spark = docs.sparkSession
    order = [F.col("doc_id").asc_nulls_first(), F.col("text_hash")]
    (docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("string").alias("text"))
     .withColumn("text_hash", F.xxhash64("text"))
     .repartitionByRange(*order).sortWithinPartitions(*order).select("doc_id", "text")
     .mapInArrow(encode, FILES).write.parquet(f"{folder}/files"))
    return token_files(spark, folder)


def token_files(spark: SparkSession, folder: str) -> DataFrame:
    """The files of ``folder`` with ``start``, the tokens in all files before each."""
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    return (spark.read.schema(FILES).parquet(f"{folder}/files")
            .withColumn("start", F.coalesce(F.sum("tokens").over(before), F.lit(0))))


def read_token_files(files: DataFrame, doc_ids: list[int] | None = None) -> DataFrame:
    """Documents of the listed files: ``doc_id, start, n_tokens, ids`` (unsigned 32-bit integers).

    ``start`` counts the tokens of all documents before. With ``doc_ids``, only files whose
    range can hold them are opened and only their frames are decompressed.
    """
    wanted = None if doc_ids is None else np.unique(np.array(doc_ids, np.int64))
    if wanted is not None:
        if not len(wanted):
            return files.sparkSession.createDataFrame([], DOCUMENTS)
        files = files.where((F.col("first_id") <= int(wanted[-1])) & (F.col("last_id") >= int(wanted[0])))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, start in zip(batch["path"].to_pylist(), batch["start"].to_pylist()):
                with open_file(path) as stream:
                    reader = FrameReader(stream)
                    places = np.arange(len(reader)) if wanted is None else reader.places(wanted)
                    for some in np.array_split(places, len(places) // 500 + 1):
                        content = [reader.content(at) for at in some]
                        yield pa.RecordBatch.from_pydict({
                            "doc_id": pa.array([reader.doc_id(at) for at in some], pa.int64()),
                            "start": pa.array(reader.before[some] + start, pa.int64()),
                            "n_tokens": pa.array([len(c) // 4 for c in content], pa.int64()),
                            "ids": pa.array(content, pa.binary())})

    spread = files.select("path", "start").repartition(max(1, files.count()))
    return spread.mapInArrow(read, DOCUMENTS)
