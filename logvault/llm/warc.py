"""WARC archives of web pages, kept as a table of chunks.

Each WARC record is a sequence of rows (record_id, chunk, whole, data) whose bytes, joined
in order, are the record; ``whole`` marks records of a single row. A payload of any size is written and read back chunk by chunk with
a running digest, so no step holds a second copy of a large record.
"""

from __future__ import annotations

from base64 import b32encode
from collections.abc import Iterator
from hashlib import sha1

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Bytes of a record per row.
CHUNK_BYTES = 1 << 20
HTTP_HEAD = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n"


def _base32(hexadecimal: str) -> str:
    return b32encode(bytes.fromhex(hexadecimal)).decode()


def record_head(record_id: str, url: str, digest: str, size: int, refers_to: str | None, date: str) -> bytes:
    """Named fields of a response, or of a revisit that refers to an equal payload."""
    body = len(HTTP_HEAD) + (0 if refers_to else size)
    fields = {
        "WARC-Type": "revisit" if refers_to else "response",
        "WARC-Record-ID": f"<{record_id}>",
        "WARC-Date": date,
        "WARC-Target-URI": "".join(url.split()),
        "WARC-Payload-Digest": f"sha1:{digest}",
        "X-Payload-Length": str(size),
        **({"WARC-Refers-To": f"<{refers_to}>", "WARC-Profile": "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"} if refers_to else {}),
        "Content-Type": "application/http;msgtype=response",
        "Content-Length": str(body),
    }
    return ("WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in fields.items()) + "\r\n").encode()


def record_chunks(head: bytes, payload: memoryview, chunk_bytes: int) -> Iterator[bytes]:
    """The bytes of one record in pieces; only one piece is copied at a time."""
    room = max(chunk_bytes - len(head) - len(HTTP_HEAD), 0)
    piece = b"".join((head, HTTP_HEAD, payload[:room]))
    for at in range(room, len(payload), chunk_bytes):
        yield piece
        piece = bytes(payload[at : at + chunk_bytes])
    yield piece + b"\r\n\r\n"


def archive_records(
    pages: DataFrame, key: str = "page_id", url: str = "url", html: str = "html", least_bytes: int = 0,
    date: str = "1970-01-01T00:00:00Z", chunk_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Chunk rows of one WARC record per page.

    Of pages with equal payloads of ``least_bytes`` or more, the one of the smallest key is
    the response and the others revisit it; a NULL payload is empty. Of repeated rows one
    is the response. Pages with a NULL key come after all others. An empty table gives no
    records, and columns other than the three named are left out.
    """
    pages = pages.select(F.col(key).alias("key"), F.coalesce(F.col(url), F.lit("")).alias("url"), F.coalesce(F.col(html), F.lit("")).cast("binary").alias("payload"))
    # A name without NULL, so that one shuffle by name and digest serves the join and the window.
    name = F.coalesce(F.col("key").cast("string"), F.lit(""))
    pages = pages.withColumn("digest", F.sha1("payload")).withColumn("name", name)
    # Small rows decide who comes first; payloads are dealt out by page, not by digest.
    named = pages.groupBy("digest", "name").agg(F.min("key").alias("key"), F.count("*").alias("copies"))
    first = named.groupBy("digest").agg(F.min("key").alias("first"), F.sum("copies").alias("n")).where("n > 1")
    shared = named.join(first, "digest").select("digest", "name", F.coalesce(F.col("first").cast("string"), F.lit("")).alias("first"))
    copy = F.row_number().over(Window.partitionBy("name", "digest").orderBy("url"))
    record = lambda page, copy: F.concat(F.lit("urn:page:"), page, F.lit(":"), copy, F.lit(":"), F.substring("digest", 1, 8))
    again = F.col("first").isNotNull() & (F.octet_length("payload") >= least_bytes) & ((F.col("copy") > 1) | (F.col("name") != F.col("first")))
    rows = pages.join(shared, ["name", "digest"], "left").withColumn("copy", copy).select(
        record(F.col("name"), F.col("copy").cast("string")).alias("record_id"), "url", "digest", "payload", F.when(again, record(F.col("first"), F.lit("1"))).alias("refers_to")
    )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, urls, digests, payloads, refers = batch.columns
            out: list[tuple] = []
            held = 0
            for i in range(len(ids)):
                body = memoryview(payloads[i].as_buffer())
                target = refers[i].as_py()
                head = record_head(ids[i].as_py(), urls[i].as_py(), _base32(digests[i].as_py()), len(body), target, date)
                pieces = record_chunks(head, body[:0] if target else body, chunk_bytes)
                whole = len(head) + len(HTTP_HEAD) + (0 if target else len(body)) <= chunk_bytes
                for chunk, data in enumerate(pieces):
                    out.append((ids[i].as_py(), chunk, whole, data))
                    held += len(data)
                    if held > 8 * chunk_bytes:
                        yield _rows(out)
                        out, held = [], 0
            yield _rows(out)

    return rows.mapInArrow(run, "record_id string, chunk int, whole boolean, data binary")


def _rows(out: list[tuple]) -> pa.RecordBatch:
    columns = list(zip(*out)) if out else [()] * 4
    kinds = [pa.string(), pa.int32(), pa.bool_(), pa.binary()]
    return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], ["record_id", "chunk", "whole", "data"])


class RecordReader:
    """Reads one record from its chunks in order, keeping its fields and a running digest."""

    def __init__(self, first: memoryview):
        head, _, _ = bytes(first).partition(b"\r\n\r\n")
        lines = head.decode().split("\r\n")
        if not lines[0].startswith("WARC/"):
            raise ValueError(f"not the start of a WARC record: {lines[0][:40]!r}")
        self.fields = dict(line.split(": ", 1) for line in lines[1:])
        self.skip = len(head) + 4 + len(HTTP_HEAD)
        self.left = int(self.fields["Content-Length"]) - len(HTTP_HEAD)
        self.size, self.digest = 0, sha1()
        self.add(first)

    def add(self, data: memoryview) -> None:
        part = data[self.skip : self.skip + self.left]
        self.skip = 0
        self.left -= len(part)
        self.size += len(part)
        self.digest.update(part)

    def result(self) -> tuple:
        """(record id, payload bytes, digest, type, record referred to), checked against the fields."""
        kind, told = self.fields["WARC-Type"], self.fields["WARC-Payload-Digest"].removeprefix("sha1:")
        if self.left or kind == "response" and b32encode(self.digest.digest()).decode() != told:
            raise ValueError(f"record {self.fields['WARC-Record-ID']} is damaged")
        refers_to = self.fields.get("WARC-Refers-To")
        return self.fields["WARC-Record-ID"][1:-1], int(self.fields["X-Payload-Length"]), told, kind, refers_to and refers_to[1:-1]


def read_records(chunks: DataFrame) -> DataFrame:
    """(record_id, payload_bytes, payload_digest, record_type, refers_to) of each record.

    Raises on records whose payload does not match its digest or length. Only records of
    several chunks are brought together; others are read where they lie.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        reader, current = None, None
        for batch in batches:
            out = []
            for i in range(batch.num_rows):
                record, data = batch.column(0)[i].as_py(), memoryview(batch.column(2)[i].as_buffer())
                if record == current and batch.column(1)[i].as_py():
                    reader.add(data)
                else:
                    if reader:
                        out.append(reader.result())
                    reader, current = RecordReader(data), record
            yield _results(out)
        if reader:
            yield _results([reader.result()])

    kinds = "record_id string, payload_bytes bigint, payload_digest string, record_type string, refers_to string"
    chunks = chunks.select("record_id", "chunk", "data", "whole")
    short, long_ = chunks.where("whole").drop("whole"), chunks.where("not whole").drop("whole")
    long_ = long_.repartition("record_id").sortWithinPartitions("record_id", "chunk")
    return short.mapInArrow(run, kinds).union(long_.mapInArrow(run, kinds))


def _results(out: list[tuple]) -> pa.RecordBatch:
    columns = list(zip(*out)) if out else [()] * 5
    kinds = [pa.string(), pa.int64(), pa.string(), pa.string(), pa.string()]
    return pa.RecordBatch.from_arrays(
        [pa.array(c, k) for c, k in zip(columns, kinds)], ["record_id", "payload_bytes", "payload_digest", "record_type", "refers_to"]
    )
