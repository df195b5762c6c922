"""WARC archives of web pages, with a capture index in two levels."""

from __future__ import annotations

import base64
import gzip
import hashlib
import uuid
import zlib
from collections.abc import Iterator
from urllib.parse import urlsplit

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from viewlens.llm.shared import map_batches, stored, text_or_empty

# Captures in one compressed block of the index.
BLOCK_LINES = 1_000
# An archive file is ended when it has this many bytes.
FILE_BYTES = 256 << 20
CAPTURE = "key string, page_id long, record_type string, refers_to long, file string, offset long, length long"


def url_key(url: str | None) -> str:
    """A URL with its host reversed and without scheme, so that a site's pages sort together:
    ``https://www.example.org/a?b`` is ``org,example,www)/a?b``."""
    try:
        parts = urlsplit((url or "").strip())
        host = ",".join(reversed((parts.hostname or "").split(".")))
    except ValueError:
        return ")" + (url or "")
    return f"{host}){parts.path or '/'}" + (f"?{parts.query}" if parts.query else "")


def payload_digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def record(page_id: int | None, url: str | None, kind: str, refers_to: int | None, payload: bytes) -> bytes:
    """One compressed WARC record; a revisit leaves the payload out, not its size and digest."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    body = http + (payload if kind == "response" else b"")
    lines = [
        "WARC/1.1", f"WARC-Type: {kind}", f"WARC-Record-ID: <urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'{page_id} {url}')}>",
        f"WARC-Target-URI: {' '.join((url or '').split())}", "WARC-Date: 1970-01-01T00:00:00Z", f"WARC-Payload-Digest: sha1:{payload_digest(payload)}",
        "Content-Type: application/http; msgtype=response", f"Content-Length: {len(body)}", f"X-Page-ID: {'' if page_id is None else page_id}",
    ]
    if refers_to is not None:
        lines.append(f"X-Refers-To-Page-ID: {refers_to}")
    return gzip.compress("\r\n".join(lines).encode() + b"\r\n\r\n" + body + b"\r\n\r\n", compresslevel=4, mtime=0)


def parse_record(data: bytes) -> tuple[dict[str, str], bytes]:
    """Headers of a compressed record, those of its HTTP message prefixed with ``http:``, and
    the payload it holds."""
    head, _, rest = gzip.decompress(data).partition(b"\r\n\r\n")
    headers = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, _, payload = rest[: int(headers["Content-Length"])].partition(b"\r\n\r\n")
    return headers | {"http:" + name: value for name, value in (line.split(": ", 1) for line in http.decode().split("\r\n")[1:])}, payload


def revisits(pages: DataFrame, least_bytes: int) -> DataFrame:
    """``page_id, digest, refers_to`` of the payloads that several pages share."""
    html = text_or_empty("html")
    keys = pages.select("page_id", F.sha1(html).alias("digest")).filter(F.octet_length(html) >= least_bytes)
    return keys.groupBy("digest").agg(F.max("page_id").alias("refers_to"), F.count(F.lit(1)).alias("n")).filter("n > 1").drop("n")


def write_archives(pages: DataFrame, folder: str, least_bytes: int = 0) -> DataFrame:
    """Write a record for every page to WARC files in ``folder``; returns the captures.

    Of pages with equal payloads of at least ``least_bytes``, the largest ``page_id`` is a
    response and the others revisit it. Null pages are empty; rows that repeat the largest
    ``page_id`` are responses too. Each task attempt writes files of its own, and only the
    files of attempts that succeeded are in the captures, so a lost task leaves at most an
    unused file behind. ``folder`` is a URI or path that every executor can write to.
    """
    rows = pages.select("page_id", "url", text_or_empty("html").alias("html"), F.sha1(text_or_empty("html")).alias("digest"))
    rows = rows.join(stored(revisits(pages, least_bytes), "revisited"), "digest", "left").drop("digest")
    again = F.col("refers_to").isNotNull() & ~F.col("page_id").eqNullSafe(F.col("refers_to"))
    rows = rows.select(F.col("page_id").cast("long"), F.col("url").cast("string"), "html", F.when(again, F.col("refers_to")).alias("refers_to"))

    def written(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyarrow import fs

        store, base = fs.FileSystem.from_uri(folder)
        store.create_dir(base, recursive=True)
        out, name, offset = None, "", 0
        for part in parts:
            found = []
            for page_id, url, html, refers_to in zip(*(part.column(k).to_pylist() for k in range(4)), strict=True):
                if out is None or offset > FILE_BYTES:
                    if out:
                        out.close()
                    name, offset = f"{uuid.uuid4().hex}.warc.gz", 0
                    out = store.open_output_stream(f"{base}/{name}", compression=None)
                kind = "response" if refers_to is None else "revisit"
                data = record(page_id, url, kind, refers_to, html.encode())
                out.write(data)
                found.append((url_key(url), page_id, kind, refers_to, name, offset, len(data)))
                offset += len(data)
            yield captures(found)
        if out:
            out.close()

    return stored(map_batches(rows, written, CAPTURE), "captures")


def captures(rows: list[tuple]) -> pa.RecordBatch:
    kinds = {"string": pa.string(), "long": pa.int64()}
    fields = [field.split() for field in CAPTURE.split(", ")]
    columns = list(zip(*rows, strict=True)) or [()] * len(fields)
    return pa.RecordBatch.from_arrays([pa.array(c, kinds[k]) for c, (_, k) in zip(columns, fields, strict=True)], [n for n, _ in fields])


def build_index(found: DataFrame) -> DataFrame:
    """Captures sorted by URL key in compressed blocks: ``first_key, last_key, lines, block``.

    The small columns are the sparse directory; the blocks are read only where they are
    wanted.
    """

    def packed(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rest: list[dict] = []

        def block(rows: list[dict]) -> tuple:
            sink = pa.BufferOutputStream()
            table = pa.Table.from_pylist(rows, schema)
            with pa.ipc.new_stream(sink, schema) as out:
                out.write_table(table)
            return rows[0]["key"], rows[-1]["key"], len(rows), zlib.compress(sink.getvalue().to_pybytes(), 6)

        def batch(blocks: list[tuple]) -> pa.RecordBatch:
            kinds = (pa.string(), pa.string(), pa.int64(), pa.binary())
            return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*blocks, strict=True), kinds, strict=True)], ["first_key", "last_key", "lines", "block"])

        schema = None
        for part in parts:
            schema = part.schema
            rest += part.to_pylist()
            whole = len(rest) // BLOCK_LINES * BLOCK_LINES
            if whole:
                yield batch([block(rest[k : k + BLOCK_LINES]) for k in range(0, whole, BLOCK_LINES)])
                rest = rest[whole:]
        if rest:
            yield batch([block(rest)])

    # The page id parts the captures of a very common URL.
    ordered = found.repartitionByRange("key", "page_id").sortWithinPartitions("key", "page_id")
    return stored(ordered.mapInArrow(packed, "first_key string, last_key string, lines long, block binary"), "capture-index")


def indexed_captures(index: DataFrame) -> DataFrame:
    """The captures in the blocks of ``index``."""

    def opened(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in parts:
            for block in part["block"].to_pylist():
                yield from pa.ipc.open_stream(zlib.decompress(block))

    return index.select("block").mapInArrow(opened, CAPTURE)


def find_captures(index: DataFrame, urls: list[str]) -> DataFrame:
    """The captures of ``urls``: the directory tells which blocks can hold each, and only
    those are read and decompressed."""
    keys = sorted({url_key(url) for url in urls})
    within = [(F.col("first_key") <= key) & (F.col("last_key") >= key) for key in keys]
    wanted: Column = F.lit(False)
    for condition in within:
        wanted = wanted | condition
    return indexed_captures(index.filter(wanted)).filter(F.col("key").isin(keys))


def read_archives(found: DataFrame, folder: str) -> DataFrame:
    """The records of captures, by range reads: ``page_id, payload_bytes, payload_digest,
    record_type, refers_to, payload``. Size and digest are those of the full payload; that of
    a response is checked against what was read. ``payload`` is null for revisits."""

    def read(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyarrow import fs

        store, base = fs.FileSystem.from_uri(folder)
        name, source = None, None
        names = ["page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "payload"]
        kinds = [pa.int64(), pa.int64(), pa.string(), pa.string(), pa.int64(), pa.binary()]
        for part in parts:
            rows = []
            for file, offset, length in zip(*(part[c].to_pylist() for c in ("file", "offset", "length")), strict=True):
                if file != name:
                    name, source = file, store.open_input_file(f"{base}/{file}")
                source.seek(offset)
                headers, payload = parse_record(source.read(length))
                digest = headers["WARC-Payload-Digest"].removeprefix("sha1:")
                kind = headers["WARC-Type"]
                if kind == "response" and payload_digest(payload) != digest:
                    raise ValueError(f"{file} at {offset}: the payload differs from its digest")
                page_id, refers_to = headers["X-Page-ID"], headers.get("X-Refers-To-Page-ID")
                rows.append((
                    int(page_id) if page_id else None, int(headers["http:Content-Length"]), digest, kind,
                    int(refers_to) if refers_to else None, payload if kind == "response" else None,
                ))
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows, strict=True), kinds, strict=True)], names)

    # Neighbouring records of a file are read by the same task, in order; a file may be shared.
    # The places are small and the records are not, so the number of tasks is given.
    tasks = int(found.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    places = found.select("file", "offset", "length").repartitionByRange(tasks, "file", "offset").sortWithinPartitions("file", "offset")
    return places.mapInArrow(
        read, "page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long, payload binary"
    )


def archive_round_trip(spark: SparkSession, pages: DataFrame, folder: str, least_bytes: int = 0) -> DataFrame:
    """Write ``pages`` to archives, index them, and read every record back through the index."""
    index = build_index(write_archives(pages, folder, least_bytes))
    return read_archives(indexed_captures(index), folder)
