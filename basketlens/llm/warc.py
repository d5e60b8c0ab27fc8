"""Writes web pages as WARC records, and makes whole-file gzip archives seekable.

A WARC file that is one gzip stream can only be read from its start. The
normaliser inflates such a stream once, writes every record as a gzip member
of its own, and lists each member's place. After that a record is read by
inflating its member alone.

Archives are rows with their bytes, so they live in any store that Spark
writes to; ``binaryFile`` reads existing files into the same shape.
"""

from __future__ import annotations

import hashlib
import uuid
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketlens.sources import storage
from basketlens.sources.tables import table_path

#: A payload smaller than this is written again rather than referred to.
LEAST_REVISITED = 1000
#: Bytes of records in one archive, about, and of one inflated piece.
ARCHIVE_BYTES, PIECE_BYTES = 8 << 20, 1 << 20
GZIP = 16 + zlib.MAX_WBITS

HTTP = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n"
INDEX = "array<struct<offset:bigint,length:bigint>>"
PAGE = [("page_id", pa.int64()), ("payload_bytes", pa.int64()), ("payload_digest", pa.string()), ("record_type", pa.string()), ("refers_to", pa.int64())]


def records(pages: DataFrame) -> DataFrame:
    """``pages`` (``page_id``, ``url``, ``html``) with what their records say.

    Among equal payloads of at least LEAST_REVISITED bytes the one with the
    largest page_id is the response (rows that repeat it too); the others revisit
    it. A null page is empty. A page without an id is always a response.
    """
    html = F.coalesce("html", F.lit(""))
    pages = pages.select("page_id", "url", html.alias("html"), F.sha1(html.cast("binary")).alias("digest"), F.octet_length(html).alias("size"))
    last = pages.where(F.col("size") >= LEAST_REVISITED).groupBy("digest", "size").agg(F.max("page_id").alias("last"))
    refers = F.when(F.col("last") != F.col("page_id"), F.col("last"))
    return pages.join(last, ["digest", "size"], "left").select("page_id", "url", "html", "digest", "size", refers.alias("refers_to"))


def record(page_id, url, html, digest, size, refers_to) -> bytes:
    """One WARC record."""
    block = HTTP + (html.encode() if refers_to is None else b"")
    target = "".join(c for c in url or "" if c > " ")
    headers = {
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": f"<urn:page:{'' if page_id is None else page_id}>",
        "WARC-Target-URI": target,
        "WARC-Refers-To": None if refers_to is None else f"<urn:page:{refers_to}>",
        "WARC-Payload-Digest": f"sha1:{digest}",
        "X-Payload-Length": size,
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    head = "".join(f"{k}: {v}\r\n" for k, v in headers.items() if v not in (None, ""))
    return f"WARC/1.1\r\n{head}\r\n".encode() + block + b"\r\n\r\n"


def write_archives(rows: DataFrame) -> DataFrame:
    """(archive, content): whole-file gzip archives of what :func:`records` gives."""

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces, size, stream = [], 0, None
        for batch in batches:
            for row in zip(*(column.to_pylist() for column in batch.columns)):
                stream = stream or zlib.compressobj(wbits=GZIP)
                data = record(*row)
                pieces.append(stream.compress(data))
                size += len(data)
                if size >= ARCHIVE_BYTES:
                    yield archive([*pieces, stream.flush()])
                    pieces, size, stream = [], 0, None
        if stream:
            yield archive([*pieces, stream.flush()])

    def archive(pieces: list[bytes]) -> pa.RecordBatch:
        content = b"".join(pieces)
        return pa.RecordBatch.from_pydict({"archive": [hashlib.sha1(content).hexdigest()], "content": pa.array([content], pa.binary())})

    return rows.mapInArrow(write, "archive string, content binary")


def inflate(content: memoryview) -> Iterator[bytes]:
    """The content of one or more gzip members, in pieces of bounded size."""
    while len(content):
        stream = zlib.decompressobj(wbits=GZIP)
        data = bytes(content)
        while not stream.eof:
            piece = stream.decompress(data, PIECE_BYTES)
            data = stream.unconsumed_tail
            if not piece and not data and not stream.eof:
                raise ValueError("the gzip stream ends early")
            yield piece
        content = memoryview(stream.unused_data)


def split_records(pieces: Iterator[bytes]) -> Iterator[bytes]:
    """Whole records out of an inflated stream."""
    held = bytearray()
    need = None
    for piece in pieces:
        held += piece
        while True:
            if need is None:
                end = held.find(b"\r\n\r\n")
                if end < 0:
                    break
                need = end + 4 + int(fields(bytes(held[:end]))["content-length"]) + 4
            if len(held) < need:
                break
            yield bytes(held[:need])
            del held[:need]
            need = None
    if held:
        raise ValueError("the archive ends within a record")


def fields(head: bytes) -> dict[str, str]:
    lines = head.decode("utf-8", "replace").split("\r\n")[1:]
    return {k.strip().lower(): v.strip() for k, _, v in (line.partition(":") for line in lines)}


def normalise(archives: DataFrame) -> DataFrame:
    """Archives of any gzip form with each record as its own member, and the
    ``index`` of the members' places."""

    def rewrite(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name, content in zip(batch["archive"].to_pylist(), batch["content"]):
                members, index, at = [], [], 0
                for one in split_records(inflate(memoryview(content.as_buffer()))):
                    member = zlib.compress(one, wbits=GZIP)
                    members.append(member)
                    index.append({"offset": at, "length": len(member)})
                    at += len(member)
                places = pa.array([index], pa.list_(pa.struct([("offset", pa.int64()), ("length", pa.int64())])))
                yield pa.RecordBatch.from_arrays([pa.array([name]), pa.array([b"".join(members)], pa.binary()), places], ["archive", "content", "index"])

    return archives.select("archive", "content").mapInArrow(rewrite, f"archive string, content binary, index {INDEX}")


def read_records(archives: DataFrame) -> DataFrame:
    """A row for each record of normalised archives, read through their index.
    A response's size and digest are those of the payload found in it."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for content, index in zip(batch["content"], batch["index"].to_pylist()):
                data = memoryview(content.as_buffer())
                rows = [parse(zlib.decompress(data[m["offset"] : m["offset"] + m["length"]], wbits=GZIP)) for m in index]
                yield pa.RecordBatch.from_arrays([pa.array(column, kind) for column, (_, kind) in zip(zip(*rows), PAGE)], [name for name, _ in PAGE])

    return archives.select("content", "index").mapInArrow(read, "page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long")


def parse(one: bytes) -> tuple:
    head, _, block = one.partition(b"\r\n\r\n")
    said = fields(head)
    number = lambda key: int(said[key].removeprefix("<urn:page:").rstrip(">")) if said.get(key, "<urn:page:>") != "<urn:page:>" else None
    size, digest = int(said["x-payload-length"]), said["warc-payload-digest"].removeprefix("sha1:")
    if said["warc-type"] == "response":
        payload = block[:-4].partition(b"\r\n\r\n")[2]
        size, digest = len(payload), hashlib.sha1(payload).hexdigest()
    return number("warc-record-id"), size, digest, said["warc-type"], number("warc-refers-to")


def page_archive_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archives all pages, makes the archives seekable and reads them back."""
    folder = storage.job_path(spark, data_dir, "warc", uuid.uuid4().hex)
    pages = spark.read.parquet(table_path(data_dir, "pages"))
    write_archives(records(pages)).write.option("compression", "none").parquet(f"{folder}/whole")
    normalise(spark.read.parquet(f"{folder}/whole")).write.option("compression", "none").parquet(f"{folder}/seekable")
    return read_records(spark.read.parquet(f"{folder}/seekable"))
