"""Web archives (WARC) of pages, with a two-level index of their captures.

Every page becomes a gzip member of its own in an archive file, so one record can be read by
position. Of records with the same content the one with the largest page number is stored as
a response; the others are revisits that name it and hold only the HTTP headers.

The captures are indexed by URL. A key is the URL with its host reversed
(``org,example,www)/path``), which puts the pages of a site side by side. Sorted index lines
are stored in compressed blocks of a fixed number of lines, and a sparse directory at the end
of each index file holds the first key and the position of every block. A look-up searches
the directory by bisection, reads one block or a few by range, searches the lines in them and
reads the records by range.
"""

from __future__ import annotations

import gzip
import hashlib
import json
import struct
from bisect import bisect_left, bisect_right
from collections.abc import Iterator
from itertools import islice

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playmart.llm.shared_files import new_file, open_file

# Shorter payloads are always stored; a reference would save little.
MIN_REVISIT_BYTES = 1000
BLOCK_LINES = 1000
READ_BYTES = 4_000_000
RECORD_ID = "tag:playmart,2024:page/"

CAPTURES = "key string, page_id long, path string, offset long, length long"
FILES = "path string, first_key string, last_key string"
RECORDS = "page_id long, url string, record_type string, payload_bytes long, payload_digest string, refers_to long, payload binary"


def url_key(url: str) -> str:
    """Sort key of a URL: reversed host in lower case, then port, path and query.

    Scheme, user names, a leading ``www.`` and the fragment don't count.
    """
    rest = url.partition("#")[0].partition("://")[2] or url.partition("#")[0]
    cut = min((i for i in map(rest.find, "/?") if i >= 0), default=len(rest))
    host, _, port = rest[:cut].rpartition("@")[2].lower().partition(":")
    names = ",".join(reversed(host.removeprefix("www.").rstrip(".").split(".")))
    path = rest[cut:] if rest[cut:cut + 1] == "/" else "/" + rest[cut:]
    return f"{names}{f':{port}' if port else ''}){path}"


def _headers(lines: dict) -> bytes:
    return "".join(f"{k}: {v}\r\n" for k, v in lines.items() if v is not None).encode("utf-8")


def warc_record(page_id: int | None, url: str | None, payload: bytes, digest: str, refers_to: int | None) -> bytes:
    """One record: a response with its payload, or a revisit that refers to another page's."""
    http = b"HTTP/1.1 200 OK\r\n" + _headers({"Content-Type": "text/html; charset=utf-8", "Content-Length": len(payload)}) + b"\r\n"
    body = http if refers_to is not None else http + payload
    revisit = refers_to is not None
    head = {
        "WARC-Type": "revisit" if revisit else "response",
        # Percent signs keep line ends and other control characters of a URL out of the header.
        "WARC-Target-URI": None if url is None else "".join(c if c.isprintable() and c != " " else "".join(f"%{b:02X}" for b in c.encode()) for c in url),
        "WARC-Record-ID": f"<{RECORD_ID}{'' if page_id is None else page_id}>",
        "WARC-Date": "1970-01-01T00:00:00Z",
        "WARC-Payload-Digest": f"sha1:{digest}",
        "WARC-Refers-To": f"<{RECORD_ID}{refers_to}>" if revisit else None,
        "WARC-Profile": "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest" if revisit else None,
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(body),
    }
    return b"WARC/1.1\r\n" + _headers(head) + b"\r\n" + body + b"\r\n\r\n"


def _fields(head: bytes) -> dict[str, str]:
    return dict(line.split(": ", 1) for line in head.decode("utf-8").split("\r\n")[1:] if line)


def _page(record_id: str | None) -> int | None:
    number = (record_id or "").removeprefix(f"<{RECORD_ID}").removesuffix(">")
    return int(number) if number else None


def parse_record(record: bytes) -> tuple:
    """The columns of ``RECORDS`` of one record; the digest of a response is computed from its payload."""
    head, _, block = record.partition(b"\r\n\r\n")
    fields = _fields(head)
    http, _, payload = block[:int(fields["Content-Length"])].partition(b"\r\n\r\n")
    response = fields["WARC-Type"] == "response"
    stated = fields["WARC-Payload-Digest"].removeprefix("sha1:")
    if response and hashlib.sha1(payload).hexdigest() != stated:
        raise ValueError(f"payload of {fields['WARC-Record-ID']} doesn't match its digest")
    return (_page(fields["WARC-Record-ID"]), fields.get("WARC-Target-URI"), fields["WARC-Type"],
            int(_fields(http)["Content-Length"]), stated, _page(fields.get("WARC-Refers-To")), payload if response else None)


def write_archives(pages: DataFrame, folder: str, id_col: str = "page_id", url_col: str = "url", html_col: str = "html") -> None:
    """Store one record per row of ``pages`` and the index of all captures.

    A NULL page has an empty payload, a page without a URL has the key of an empty one. Rows
    with the largest number of their payload are responses, all of them if the number repeats;
    rows without a number are always responses, as no record could name them. Other columns
    aren't read, and an empty table gives an empty index.
    """
    spark = pages.sparkSession
    payload = F.coalesce(F.col(html_col).cast("string"), F.lit("")).cast("binary")
    rows = pages.select(F.col(id_col).cast("long").alias("page_id"), F.col(url_col).cast("string").alias("url"),
                        payload.alias("payload"), F.sha1(payload).alias("digest"))
    # Only payloads that repeat matter, so few rows are joined and a much repeated one is
    # counted before the shuffle.
    first = (rows.where((F.octet_length("payload") >= MIN_REVISIT_BYTES) & F.col("page_id").isNotNull()).groupBy("digest")
             .agg(F.max("page_id").alias("original"), F.min("page_id").alias("least")).where("original != least").drop("least"))

    def archive(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        stream, at = None, 0
        for batch in batches:
            lines = []
            for page_id, url, payload, digest, original in zip(*(batch[i] for i in range(5))):
                if stream is None:
                    path, stream = new_file(f"{folder}/archives", ".warc.gz")
                page_id, url, original = page_id.as_py(), url.as_py(), original.as_py()
                refers_to = original if page_id is not None and original != page_id else None
                member = gzip.compress(warc_record(page_id, url, payload.as_py(), digest.as_py(), refers_to), 6, mtime=0)
                stream.write(member)
                lines.append((url_key(url or ""), page_id, path, at, len(member)))
                at += len(member)
            if lines:
                kinds = (pa.string(), pa.int64(), pa.string(), pa.int64(), pa.int64())
                yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*lines), kinds)],
                                                 ["key", "page_id", "path", "offset", "length"])
        if stream is not None:
            stream.close()

    (rows.join(first, "digest", "left").select("page_id", "url", "payload", "digest", "original")
     .mapInArrow(archive, CAPTURES).write.parquet(f"{folder}/captures"))

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        stream, at, directory, lines = None, 0, [], []

        def close_block() -> None:
            nonlocal at
            packed = _pack(lines)
            stream.write(packed)
            directory.append([lines[0][0], at, len(packed)])
            at += len(packed)

        for batch in batches:
            for line in zip(*(c.to_pylist() for c in batch.columns)):
                if stream is None:
                    path, stream = new_file(f"{folder}/index", ".cdx.gz")
                if len(lines) == BLOCK_LINES:
                    close_block()
                    lines = []
                lines.append(line)
        if stream is not None:
            close_block()
            packed = _pack(directory)
            stream.write(packed + struct.pack("<Q", len(packed)))
            stream.close()
            yield pa.RecordBatch.from_pydict({"path": [path], "first_key": [directory[0][0]], "last_key": [lines[-1][0]]})

    # A URL captured very often may fill several files, so its captures are spread by page.
    (spark.read.schema(CAPTURES).parquet(f"{folder}/captures").repartitionByRange("key", "page_id")
     .sortWithinPartitions("key", "page_id").mapInArrow(index, FILES).write.parquet(f"{folder}/files"))


def _pack(lines: list) -> bytes:
    return gzip.compress("\n".join(map(json.dumps, lines)).encode("utf-8"), 6, mtime=0)


def _unpack(packed: bytes) -> list[list]:
    return [json.loads(line) for line in gzip.decompress(packed).decode("utf-8").split("\n")]


class IndexFile:
    """Finds captures in one index file; keeps the block that was read last."""

    def __init__(self, path: str):
        self.path, self.stream, self.at = path, open_file(path), None
        size = self.stream.size()
        length = struct.unpack("<Q", self.stream.read_at(8, size - 8))[0]
        self.directory = _unpack(self.stream.read_at(length, size - 8 - length))
        self.keys = [first for first, _, _ in self.directory]

    def captures(self, key: str) -> Iterator[list]:
        # Captures of a key may begin in the block before the first one that starts with it.
        for at in range(max(0, bisect_left(self.keys, key) - 1), bisect_right(self.keys, key)):
            if at != self.at:
                _, offset, length = self.directory[at]
                self.at, self.lines = at, _unpack(self.stream.read_at(length, offset))
                self.names = [line[0] for line in self.lines]
            yield from self.lines[bisect_left(self.names, key):bisect_right(self.names, key)]


def _rows(rows: Iterator[tuple], schema: pa.Schema, most: int = 5000) -> Iterator[pa.RecordBatch]:
    """Batches of up to ``most`` rows."""
    while some := list(islice(rows, most)):
        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*some), schema)], schema=schema)


def look_up(urls: DataFrame, folder: str, url_col: str = "url") -> DataFrame:
    """``page_id, path, offset, length`` of every capture of the given URLs.

    URLs with the same key count once, and those never captured give no rows. NULL stands for
    pages without a URL. Keys are searched in sorted order, so each index block is read once,
    and a key whose captures fill several index files is searched in each of them.
    """
    # One row per index file; the files hold consecutive ranges of keys.
    files = sorted((r.first_key, r.last_key, r.path) for r in urls.sparkSession.read.schema(FILES).parquet(f"{folder}/files").collect())
    lasts, firsts = [f[1] for f in files], [f[0] for f in files]

    def choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = {url_key(url or "") for url in batch["url"].to_pylist()}
            found = ((files[i][2], key) for key in keys for i in range(bisect_left(lasts, key), bisect_right(firsts, key)))
            yield from _rows(found, pa.schema([("path", pa.string()), ("key", pa.string())]))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def found() -> Iterator[tuple]:
            index = None
            for batch in batches:
                for path, key in zip(batch["path"].to_pylist(), batch["key"].to_pylist()):
                    if index is None or index.path != path:
                        index = IndexFile(path)
                    yield from (line[1:] for line in index.captures(key))

        yield from _rows(found(), pa.schema([("page_id", pa.int64()), ("path", pa.string()), ("offset", pa.int64()), ("length", pa.int64())]))

    return (urls.select(F.col(url_col).cast("string").alias("url")).distinct().mapInArrow(choose, "path string, key string")
            .distinct().repartitionByRange("path", "key").sortWithinPartitions("path", "key")
            .mapInArrow(search, "page_id long, path string, offset long, length long"))


def read_records(captures: DataFrame) -> DataFrame:
    """The records at the given places: the columns of ``RECORDS``.

    Places are sorted first, and records that lie side by side are fetched by one read.
    """
    def fetch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def records() -> Iterator[tuple]:
            path, stream = None, None
            for batch in batches:
                places = list(zip(*(batch[c].to_pylist() for c in ("path", "offset", "length"))))
                begin = 0
                while begin < len(places):
                    name, first, length = places[begin]
                    end, until = begin + 1, first + length
                    while end < len(places) and places[end][:2] == (name, until) and until - first < READ_BYTES:
                        until += places[end][2]
                        end += 1
                    if name != path:
                        path, stream = name, open_file(name)
                    content = stream.read_at(until - first, first)
                    for _, offset, length in places[begin:end]:
                        yield parse_record(gzip.decompress(content[offset - first:offset - first + length]))
                    begin = end

        kinds = [pa.int64(), pa.string(), pa.string(), pa.int64(), pa.string(), pa.int64(), pa.binary()]
        names = [c.split()[0] for c in RECORDS.split(", ")]
        yield from _rows(records(), pa.schema(list(zip(names, kinds))), 500)

    return (captures.repartitionByRange("path", "offset").sortWithinPartitions("path", "offset").mapInArrow(fetch, RECORDS))
