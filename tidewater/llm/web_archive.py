"""Web archives (WARC) compressed with Zstandard and a shared dictionary.

An archive starts with a skippable frame that holds the dictionary; each record is a frame
of its own. The reader loads the dictionary, decodes one frame at a time and checks every
record. Files are written and read by Spark's own file sources, so they can lie in any
store that Spark reaches.
"""

from __future__ import annotations

import base64
import hashlib
import string
import struct
from collections.abc import Iterator
from datetime import datetime, timezone
from urllib.parse import quote

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.session import new_run_dir
from tidewater.sources.tables import read_table

DICTIONARY_FRAME = 0x184D2A5D
SKIPPABLE_FRAMES = range(0x184D2A50, 0x184D2A60)
# An empty skippable frame; it ends each file where a text file would have its line break.
EMPTY_FRAME = struct.pack("<II", 0x184D2A50, 0).decode("ascii")

ARCHIVE_BYTES = 4 << 20
DICTIONARY_PAGES = 64
DICTIONARY_PAGE_BYTES = 1024
FEED_BYTES = 32 << 10

RECORD_URN = "urn:x-page:"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
URI_SAFE = "".join(c for c in string.printable if c not in string.whitespace + "<>")

RECORD_SCHEMA = "record_id string, record_type string, target_uri string, refers_to string, payload_bytes bigint, payload_digest string, payload binary"
ARROW_SCHEMA = pa.schema(
    [("record_id", pa.string()), ("record_type", pa.string()), ("target_uri", pa.string()), ("refers_to", pa.string()),
     ("payload_bytes", pa.int64()), ("payload_digest", pa.string()), ("payload", pa.binary())]
)


def _record(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None, date: str) -> bytes:
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    headers = {
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": f"<{RECORD_URN}{'' if page_id is None else page_id}>",
        "WARC-Date": date,
        "WARC-Target-URI": quote(url or "about:blank", safe=URI_SAFE),
        "WARC-Payload-Digest": f"sha1:{base64.b32encode(hashlib.sha1(payload).digest()).decode()}",
        "Content-Type": "application/http; msgtype=response",
    }
    if refers_to is not None:
        headers |= {"WARC-Profile": REVISIT_PROFILE, "WARC-Refers-To": f"<{RECORD_URN}{refers_to}>"}
        payload = b""
    headers["Content-Length"] = str(len(http) + len(payload))
    head = "".join(f"{name}: {value}\r\n" for name, value in headers.items())
    return b"WARC/1.1\r\n" + head.encode() + b"\r\n" + http + payload + b"\r\n\r\n"


def _packed(dictionary: bytes, date: str):
    """Records to archives of about ``ARCHIVE_BYTES`` each, one archive a row."""
    start = struct.pack("<II", DICTIONARY_FRAME, len(dictionary)) + dictionary

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compressor = zstandard.ZstdCompressor(dict_data=zstandard.ZstdCompressionDict(dictionary))
        frames, size = [start], 0
        for batch in batches:
            columns = (batch.column(c) for c in ("id", "url", "payload", "refers_to"))
            for id_, url, payload, refers_to in zip(*columns):
                frame = compressor.compress(_record(id_.as_py(), url.as_py(), payload.as_py(), refers_to.as_py(), date))
                frames.append(frame)
                size += len(frame)
                if size >= ARCHIVE_BYTES:
                    yield pa.RecordBatch.from_pydict({"archive": [b"".join(frames)]})
                    frames, size = [start], 0
        if size:
            yield pa.RecordBatch.from_pydict({"archive": [b"".join(frames)]})

    return run


def write_archives(
    pages: DataFrame, path: str, min_revisit_bytes: int = 1000,
    id_col: str = "page_id", url_col: str = "url", html_col: str = "html",
) -> None:
    """Write one record per row of ``pages`` to archives under ``path``.

    Of equal payloads of at least ``min_revisit_bytes``, the row with the largest id is
    stored whole and the others refer to it. A null page has an empty payload, a null URL
    becomes about:blank. Rows without an id are always stored whole, as are rows that
    repeat the id of the stored one.
    """
    rows = pages.select(
        F.col(id_col).cast("bigint").alias("id"),
        F.col(url_col).alias("url"),
        F.encode(F.coalesce(F.col(html_col), F.lit("")), "UTF-8").alias("payload"),
    ).withColumns({"digest": F.sha1("payload"), "size": F.octet_length("payload")})
    originals = (
        rows.where(F.col("size") >= min_revisit_bytes)
        .groupBy("digest", "size")
        .agg(F.max("id").alias("original"), F.count(F.lit(1)).alias("rows"))
        .where("rows > 1")
        .drop("rows")
    )
    records = rows.join(originals, ["digest", "size"], "left").select(
        "id", "url", "payload", F.when(F.col("id") != F.col("original"), F.col("original")).alias("refers_to")
    )
    # The dictionary is the start of a fixed number of pages, so its size has a bound.
    sample = (
        rows.where("size > 0").select(F.xxhash64("id").alias("h"), F.substring("payload", 1, DICTIONARY_PAGE_BYTES).alias("start"))
        .orderBy("h", "start").limit(DICTIONARY_PAGES).collect()
    )
    date = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    dictionary = b"".join(bytes(r["start"]) for r in sample) + _record(0, "http://", b"", None, date)
    archives = records.mapInArrow(_packed(dictionary, date), "archive binary")
    archives.select(F.col("archive").cast("string")).write.option("maxRecordsPerFile", 1).option("lineSep", EMPTY_FRAME).text(path)


def frames(archive: bytes) -> Iterator[bytes]:
    """The decoded frames of one archive, by the dictionary in its leading frame."""
    view, at, decoder = memoryview(archive), 0, zstandard.ZstdDecompressor()
    while at < len(view):
        if len(view) - at < 8:
            raise ValueError("the archive ends inside a frame header")
        magic, length = struct.unpack_from("<II", view, at)
        if magic in SKIPPABLE_FRAMES:
            if at + 8 + length > len(view):
                raise ValueError("the archive ends inside a skippable frame")
            if at == 0 and magic == DICTIONARY_FRAME:
                data = bytes(view[8 : 8 + length])
                if data.startswith(zstandard.FRAME_HEADER):
                    data = zstandard.ZstdDecompressor().decompressobj().decompress(data)
                decoder = zstandard.ZstdDecompressor(dict_data=zstandard.ZstdCompressionDict(data))
            at += 8 + length
            continue
        frame, parts = decoder.decompressobj(), []
        while not frame.eof:
            if at >= len(view):
                raise ValueError("the archive ends inside a record")
            fed = view[at : at + FEED_BYTES]
            parts.append(frame.decompress(fed))
            at += len(fed) - len(frame.unused_data)
        yield b"".join(parts)


def _headers(lines: list[str]) -> dict[str, str]:
    pairs = (line.partition(":") for line in lines)
    return {name.strip().lower(): value.strip() for name, _, value in pairs}


def parse_record(record: bytes) -> tuple:
    """A record as a row of ``RECORD_SCHEMA``; a malformed one raises ``ValueError``."""
    head, gap, rest = record.partition(b"\r\n\r\n")
    version, *lines = head.decode("utf-8").split("\r\n")
    headers = _headers(lines)
    missing = {"warc-type", "warc-record-id", "warc-date", "content-length"} - headers.keys()
    if not gap or version not in ("WARC/1.0", "WARC/1.1") or missing:
        raise ValueError(f"not a WARC record: {version[:40]!r}, missing headers {sorted(missing)}")
    length = int(headers["content-length"])
    if len(rest) != length + 4 or not rest.endswith(b"\r\n\r\n"):
        raise ValueError(f"{headers['warc-record-id']}: {len(rest) - 4} bytes, its header says {length}")
    kind, payload, size = headers["warc-type"], rest[:length], length
    if headers.get("content-type", "").startswith("application/http"):
        http, _, payload = payload.partition(b"\r\n\r\n")
        size = int(_headers(http.decode("latin-1").split("\r\n")[1:]).get("content-length", len(payload)))
        if kind != "revisit" and size != len(payload):
            raise ValueError(f"{headers['warc-record-id']}: a payload of {len(payload)} bytes, its header says {size}")
    digest = headers.get("warc-payload-digest", "").removeprefix("sha1:")
    digest = base64.b32decode(digest).hex() if len(digest) == 32 else digest.lower()
    if kind != "revisit":
        found = hashlib.sha1(payload).hexdigest()
        if digest and digest != found:
            raise ValueError(f"{headers['warc-record-id']}: the payload does not match its digest")
        digest = found
    uri = lambda name: headers[name].strip("<>") if name in headers else None
    return uri("warc-record-id"), kind, uri("warc-target-uri"), uri("warc-refers-to"), size, digest, None if kind == "revisit" else payload


def _unpacked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for archive in batch.column("content"):
            rows = list(map(parse_record, frames(archive.as_py())))
            for start in range(0, len(rows), 256):
                columns = zip(*rows[start : start + 256])
                yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, ARROW_SCHEMA)], schema=ARROW_SCHEMA)


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """The records of all archives under ``path``, one row each.

    An archive is held in memory whole, as Spark's binary file source reads it. Damaged
    archives and records raise; nothing is skipped.
    """
    files = spark.read.format("binaryFile").load(path).select("content")
    return files.mapInArrow(_unpacked, RECORD_SCHEMA)


def archived_pages(spark: SparkSession, root: str) -> DataFrame:
    """Archive every page, then list the records that the archives hold."""
    path = f"{new_run_dir(spark, 'archives')}/pages"
    write_archives(read_table(spark, root, "pages"), path)
    page_id = lambda uri: F.nullif(F.substring(uri, len(RECORD_URN) + 1, 40), F.lit("")).cast("bigint")
    return read_archives(spark, path).select(
        page_id("record_id").alias("page_id"),
        "payload_bytes",
        "payload_digest",
        "record_type",
        page_id("refers_to").alias("refers_to"),
    )
