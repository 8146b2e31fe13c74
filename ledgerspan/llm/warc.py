"""Write web pages as WARC archives that hold each payload once, and read archives back.

Of pages with equal payloads the one with the smallest page_id is a response
record with the payload; the others are revisit records that refer to it and
have headers only.  Payloads of fewer than ``SHARED_BYTES`` bytes are always
written out, as a reference would take no less room.  Only digests, ids and
addresses are shuffled by digest to decide this, so a payload that fills much of
the table is never gathered.

Archives are written by Spark's text writer: a WARC record ends with two line
breaks, which are the writer's line separator.  So they are committed like any
other Spark output, on any file system that Spark can write.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator
from datetime import datetime, timezone

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerspan.sources import stored

SHARED_BYTES = 100
#: Archives are unpacked in pieces of so many bytes.
PIECE = 1 << 16
_RECORD_ID = "urn:x-page:"
_BREAK = "\r\n"
_READ = "page_id bigint, url string, payload_bytes bigint, payload_digest string, record_type string, refers_to bigint, payload binary"


def resolve_revisits(pages: DataFrame) -> DataFrame:
    """``pages`` (page_id, url, html) with payload, digest and, for revisits, original (page_id, url).

    A null html is an empty payload.  Rows that repeat the smallest page_id of
    a payload are all responses, and so are pages without a page_id.
    """
    pages = pages.select("page_id", "url", F.coalesce(F.col("html").cast("string"), F.lit("")).alias("payload"))
    pages = pages.withColumn("digest", F.sha2("payload", 256))
    headers = pages.where((F.octet_length("payload") >= SHARED_BYTES) & F.col("page_id").isNotNull()).select("digest", "page_id", "url")
    headers = stored(headers, "page-headers")
    # A payload on a single page has no revisits.
    first = headers.groupBy("digest").agg(F.min(F.struct("page_id", "url")).alias("original"), F.count(F.lit(1)).alias("n")).where("n > 1")
    revisits = headers.join(first, "digest").where(F.col("original.page_id") < F.col("page_id"))
    revisits = stored(revisits.select("page_id", "digest", "original").distinct(), "revisits")
    return pages.join(revisits, ["page_id", "digest"], "left").select("page_id", "url", "payload", "digest", "original")


def _line(name: str, value: Column) -> Column:
    """One header line; nothing where the value is null.  Control characters become spaces."""
    clean = F.regexp_replace(value.cast("string"), r"[\x00-\x1F\x7F]", " ")
    return F.coalesce(F.concat(F.lit(f"{name}: "), clean, F.lit(_BREAK)), F.lit(""))


def write_archives(pages: DataFrame, folder: str, written: datetime | None = None, compression: str = "gzip") -> None:
    """Write one record per row of ``pages`` (page_id, url, html) to WARC 1.1 files in ``folder``."""
    date = (written or datetime.now(timezone.utc)).strftime("%Y-%m-%dT%H:%M:%SZ")
    found = resolve_revisits(pages)
    revisit = F.col("original").isNotNull()
    http = F.concat(
        F.lit(f"HTTP/1.1 200 OK{_BREAK}Content-Type: text/html; charset=utf-8{_BREAK}Content-Length: "),
        F.octet_length("payload"),
        F.lit(_BREAK * 2),
    )
    block = F.concat(http, F.when(revisit, F.lit("")).otherwise(F.col("payload")))
    record = F.concat(
        F.lit(f"WARC/1.1{_BREAK}"),
        _line("WARC-Type", F.when(revisit, F.lit("revisit")).otherwise(F.lit("response"))),
        _line("WARC-Record-ID", F.concat(F.lit(f"<{_RECORD_ID}"), F.col("page_id"), F.lit(">"))),
        _line("WARC-Date", F.lit(date)),
        _line("WARC-Target-URI", F.col("url")),
        _line("WARC-Payload-Digest", F.concat(F.lit("sha256:"), F.col("digest"))),
        _line("WARC-Profile", F.when(revisit, F.lit("http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"))),
        _line("WARC-Refers-To", F.concat(F.lit(f"<{_RECORD_ID}"), F.col("original.page_id"), F.lit(">"))),
        _line("WARC-Refers-To-Target-URI", F.when(revisit, F.col("original.url"))),
        F.lit(f"Content-Type: application/http;msgtype=response{_BREAK}"),
        _line("Content-Length", F.octet_length(block)),
        F.lit(_BREAK),
        block,
    )
    found.select(record).write.option("lineSep", _BREAK * 2).option("compression", compression).text(folder)


def _unpacked(content: bytes) -> Iterator[bytes]:
    """An archive in pieces, plain or gzipped in one or many members."""
    packed, at = content[:2] == b"\x1f\x8b", 0
    member = zlib.decompressobj(wbits=31)
    while at < len(content):
        piece = content[at : at + PIECE]
        at += len(piece)
        if packed:
            piece = member.decompress(piece)
            if member.eof:
                at -= len(member.unused_data)
                member = zlib.decompressobj(wbits=31)
        yield piece


def _records(content: bytes) -> Iterator[tuple[dict[str, str], bytes]]:
    """(headers, block) of each record of an archive; holds little more than one record."""
    pieces, held, at = _unpacked(content), bytearray(), 0

    def fill(size: int) -> bool:
        """Hold ``size`` bytes from ``at`` on, if there are as many."""
        nonlocal at
        if len(held) - at < size:
            del held[:at]
            at = 0
            while len(held) < size and (piece := next(pieces, None)) is not None:
                held.extend(piece)
        return len(held) - at >= size

    while True:
        while fill(2) and held.startswith(b"\r\n", at):  # line breaks between records
            at += 2
        while (end := held.find(b"\r\n\r\n", at)) < 0:
            if not fill(len(held) - at + 1):
                return
        lines = held[at:end].decode("utf-8", "replace").split(_BREAK)[1:]
        headers = {k.lower(): v.strip() for k, _, v in (line.partition(":") for line in lines)}
        start, length = end + 4 - at, int(headers["content-length"])
        fill(start + length)
        yield headers, bytes(held[at + start : at + start + length])
        at += start + length


def _page_id(record_id: str | None) -> int | None:
    found = re.search(r"(-?\d+)>?$", record_id or "")
    return int(found[1]) if found else None


def _parsed(batches):
    names = [field.split()[0] for field in _READ.split(", ")]
    for batch in batches:
        for content in batch.column("content"):
            rows, size = [], 0
            for headers, block in _records(content.as_py()):
                http, _, payload = block.partition(b"\r\n\r\n")
                revisit = headers["warc-type"] == "revisit"
                length = re.search(rb"(?im)^content-length: *(\d+)", http)
                rows.append(
                    (
                        _page_id(headers.get("warc-record-id")),
                        headers.get("warc-target-uri"),
                        int(length[1]) if length else len(payload),
                        headers.get("warc-payload-digest", "").rpartition(":")[2],
                        headers["warc-type"],
                        _page_id(headers.get("warc-refers-to")),
                        None if revisit else payload,
                    )
                )
                size += len(payload)
                if size > 4 << 20:
                    yield _batch(rows, names)
                    rows, size = [], 0
            yield _batch(rows, names)


def _batch(rows: list[tuple], names: list[str]) -> pa.RecordBatch:
    types = [pa.int64(), pa.string(), pa.int64(), pa.string(), pa.string(), pa.int64(), pa.binary()]
    columns = zip(*rows, strict=True) if rows else [()] * len(names)
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)], names)


def read_archives(spark: SparkSession, folder: str) -> DataFrame:
    """One row per record of the WARC files in ``folder``; payload is null for revisits.

    A task holds one archive at a time, so archives should stay well below an
    executor's memory.
    """
    return spark.read.format("binaryFile").load(folder).select("content").mapInArrow(_parsed, _READ)
