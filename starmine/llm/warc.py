"""Web pages as WARC records in seekable Zstandard bundles.

A bundle ``<name>.warc.zst`` is a run of Zstandard frames that can each be decompressed alone.
Records are never split between frames. The last frame is a skippable one that holds the seek
table: for each frame its compressed and its plain size (uint32), then the number of frames
(uint32), a zero byte and the table's magic number, all little-endian. Any Zstandard tool reads
the whole bundle as plain WARC.

A table of records maps every record to its bundle, frame and place in the plain frame. It
names only files of tasks that ended well; what a failed attempt left behind is not in it.
"""

from __future__ import annotations

import base64
import hashlib
import struct
import uuid
from collections.abc import Iterator
from datetime import UTC, datetime

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmine.llm.files import full_uri, open_store
from starmine.llm.texts import byte_values
from starmine.session import Materialiser, new_run_dir

SKIPPABLE, SEEK_TABLE = 0x184D2A5E, 0x8F92EAB1
FRAME_BYTES = 2**20
REVISIT = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

INDEX = pa.schema(
    [("page_id", pa.int64()), ("bundle", pa.string()), ("frame", pa.int64()), ("start", pa.int64()), ("size", pa.int64())]
)
PAGES = pa.schema(
    [("page_id", pa.int64()), ("url", pa.string()), ("payload_bytes", pa.int64()), ("payload_digest", pa.string())]
    + [("record_type", pa.string()), ("refers_to", pa.int64()), ("payload", pa.string())]
)


def _ddl(schema: pa.Schema) -> str:
    return ", ".join(f"{f.name} {'long' if f.type == pa.int64() else 'string'}" for f in schema)


def record_name(page_id: int | None) -> str:
    return f"<urn:page:{'none' if page_id is None else page_id}>"


def page_of(name: str) -> int | None:
    number = name[len("<urn:page:") : -1]
    return None if number == "none" else int(number)


def record(page_id: int | None, url: str | None, payload: bytes, original: str | None, date: str) -> bytes:
    """One WARC record; ``original`` names the record with the same payload that this one revisits."""
    digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
    # Line ends and other control characters would break the header.
    address = record_name(page_id) if url is None else "".join(f"%{ord(c):02X}" if c < " " or c == "\x7f" else c for c in url)
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    body = http + (payload if original is None else b"")
    head = [
        "WARC/1.1",
        f"WARC-Type: {'response' if original is None else 'revisit'}",
        f"WARC-Record-ID: {record_name(page_id)}",
        f"WARC-Date: {date}",
        f"WARC-Target-URI: {address}",
        f"WARC-Payload-Digest: sha1:{digest}",
        "Content-Type: application/http; msgtype=response",
        f"Content-Length: {len(body)}",
    ]
    if original is not None:
        head += [f"WARC-Refers-To: {original}", f"WARC-Profile: {REVISIT}"]
    return "\r\n".join(head).encode() + b"\r\n\r\n" + body + b"\r\n\r\n"


def parse_record(data: bytes) -> tuple:
    """The row of ``PAGES`` that one WARC record holds; raises ValueError if its payload is damaged."""
    head, _, rest = data.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, _, payload = rest[: int(fields["Content-Length"])].partition(b"\r\n\r\n")
    size = int(http.rpartition(b"Content-Length: ")[2])
    digest = fields["WARC-Payload-Digest"].removeprefix("sha1:")
    name, url, kind = fields["WARC-Record-ID"], fields["WARC-Target-URI"], fields["WARC-Type"]
    full = kind == "response"
    if full and (len(payload) != size or base64.b32encode(hashlib.sha1(payload).digest()).decode() != digest):
        raise ValueError(f"damaged payload in record {name}")
    original = None if full else page_of(fields["WARC-Refers-To"])
    return page_of(name), None if url == name else url, size, digest, kind, original, payload.decode() if full else None


class BundleWriter:
    """Packs records into frames of about ``frame_bytes`` and ends the bundle with its seek table."""

    def __init__(self, out, frame_bytes: int = FRAME_BYTES):
        self.out, self.frame_bytes = out, frame_bytes
        self.compressor = zstandard.ZstdCompressor(level=3, write_checksum=True)
        self.waiting, self.plain, self.sizes = [], 0, []

    def add(self, data: bytes) -> tuple[int, int]:
        """Take one record; returns its frame and its place in the plain frame."""
        if self.plain and self.plain + len(data) > self.frame_bytes:
            self._end_frame()
        place = len(self.sizes), self.plain
        self.waiting.append(data)
        self.plain += len(data)
        return place

    def _end_frame(self) -> None:
        packed = self.compressor.compress(b"".join(self.waiting))
        self.out.write(packed)
        self.sizes.append((len(packed), self.plain))
        self.waiting, self.plain = [], 0

    def close(self) -> None:
        if self.waiting:
            self._end_frame()
        table = np.array(self.sizes, dtype="<u4").tobytes() + struct.pack("<IBI", len(self.sizes), 0, SEEK_TABLE)
        self.out.write(struct.pack("<II", SKIPPABLE, len(table)) + table)


class BundleReader:
    """Decompresses single frames of a bundle, found by its seek table."""

    def __init__(self, file):
        self.file, end = file, file.size()
        file.seek(end - 9)
        frames, _, magic = struct.unpack("<IBI", file.read(9))
        if magic != SEEK_TABLE:
            raise ValueError("no seek table at the end of the bundle")
        file.seek(end - 9 - 8 * frames)
        self.sizes = np.frombuffer(file.read(8 * frames), dtype="<u4").reshape(-1, 2).astype(np.int64)
        self.starts = np.cumsum(self.sizes[:, 0]) - self.sizes[:, 0]

    def frame(self, number: int) -> bytes:
        self.file.seek(int(self.starts[number]))
        return zstandard.ZstdDecompressor().decompress(self.file.read(int(self.sizes[number, 0])))


def with_originals(pages: DataFrame, min_bytes: int = 0) -> DataFrame:
    """``page_id, url, html, original, repeats``: of pages with equal html, the one with the largest id is the original.

    Html of fewer than ``min_bytes`` bytes has no repeats. ``repeats`` is true for all others than
    the original; ids that are null come last.
    """
    html = F.coalesce("html", F.lit(""))
    rows = pages.select(F.col("page_id").cast("long"), "url", html.alias("html")).withColumn("content", F.sha2("html", 256))
    # Content that stands alone needs no partner, so only repeated content is joined back.
    largest = rows.groupBy("content").agg(F.max("page_id").alias("original"), F.count("*").alias("copies"))
    shared = largest.filter("copies > 1").drop("copies")
    repeats = ~F.col("original").eqNullSafe(F.col("page_id")) & F.col("original").isNotNull()
    return rows.join(shared, "content", "left").select(
        "page_id", "url", "html", "original", (repeats & (F.octet_length("html") >= min_bytes)).alias("repeats")
    )


def write_bundles(pages: DataFrame, root: str, min_bytes: int = 0, date: str | None = None) -> DataFrame:
    """Write a record per row of ``pages`` (page_id, url, html) and return the table of records.

    ``root`` is a folder that all executors reach; ``date`` is the time of capture in UTC, as in
    2024-05-01T12:00:00Z, and defaults to now. Each task writes a bundle under a name of its own.
    """
    root = full_uri(pages.sparkSession, root)
    date = date or datetime.now(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        batch = next(batches, None)
        if batch is None:
            return
        store, folder = open_store(root)
        store.create_dir(folder, recursive=True)
        name, index = f"{uuid.uuid4().hex}.warc.zst", []
        with store.open_output_stream(f"{folder}/{name}", compression=None) as out:
            bundle = BundleWriter(out)
            while batch is not None:
                ids, urls, originals, repeats = (batch.column(k).to_pylist() for k in (0, 1, 3, 4))
                for page_id, url, html, original, again in zip(ids, urls, byte_values(batch.column(2)), originals, repeats, strict=True):
                    data = record(page_id, url, html, record_name(original) if again else None, date)
                    index.append((page_id, f"{root}/{name}", *bundle.add(data), len(data)))
                batch = next(batches, None)
            bundle.close()
        for at in range(0, len(index), 10_000):
            columns = zip(*index[at : at + 10_000], strict=True)
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, INDEX, strict=True)], schema=INDEX)

    return with_originals(pages, min_bytes).mapInArrow(run, _ddl(INDEX))


def read_records(index: DataFrame) -> DataFrame:
    """Read the records that ``index`` lists, all or any choice of them, from their bundles.

    Returns ``page_id``, ``url``, ``payload_bytes`` and ``payload_digest`` of the full payload,
    ``record_type``, ``refers_to`` and ``payload``, which is null for revisits. Only frames
    that hold a listed record are read, each once.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bundle = frame = reader = None
        for batch in batches:
            rows = []
            for row in batch.to_pylist():
                if row["bundle"] != bundle:
                    bundle, frame = row["bundle"], None
                    store, path = open_store(bundle)
                    reader = BundleReader(store.open_input_file(path))
                if row["frame"] != frame:
                    frame = row["frame"]
                    data = reader.frame(frame)
                rows.append(parse_record(data[row["start"] : row["start"] + row["size"]]))
            if rows:
                columns = zip(*rows, strict=True)
                yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, PAGES, strict=True)], schema=PAGES)

    parts = int(index.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    placed = index.repartition(parts, "bundle", "frame").sortWithinPartitions("bundle", "frame", "start")
    return placed.select(INDEX.names).mapInArrow(run, _ddl(PAGES))


def archive_pages(pages: DataFrame, min_bytes: int = 0, root: str | None = None) -> DataFrame:
    """Write ``pages`` (page_id, url, html) to bundles and read all their records back.

    Every row gives one record, also a repeated one; null html counts as empty, and a record
    without a url stands under its own name. Of rows with equal html, those with the largest
    page_id are responses and the others revisit it; if all their ids are null, all are
    responses. No pages give no bundles and no rows. ``root`` defaults to a new folder under the
    session's shared one.
    """
    spark = pages.sparkSession
    save = Materialiser(spark, "warc_index")
    return read_records(save(write_bundles(pages, root or new_run_dir(spark, "warc"), min_bytes)))
