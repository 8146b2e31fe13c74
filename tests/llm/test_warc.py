"""Archives give back every page, with repeated payloads stored once."""

import gzip
import hashlib

from pyspark.sql import functions as F

from ledgerspan.llm.warc import _records, read_archives, resolve_revisits, write_archives

LONG = "<p>é\r\n\r\nWARC/1.1\r\n</p>" * 20


def test_pages_come_back(spark, tmp_path):
    pages = [(5, "http://b/", LONG), (3, "http://a/\r\nX: y", LONG), (9, None, LONG), (1, "u", "short"), (2, "u", "short")]
    pages += [(7, "u", None), (8, "u", ""), (None, "u", LONG)]
    table = spark.createDataFrame(pages, "page_id long, url string, html string").withColumn("digest", F.lit(0))
    for compression in ("gzip", "none"):
        write_archives(table, str(tmp_path / compression), compression=compression)
        found = {r.page_id: r for r in read_archives(spark, str(tmp_path / compression)).collect()}
        assert len(found) == len(pages)
        for page_id, _, html in pages:
            data, row = (html or "").encode(), found[page_id]
            assert (row.payload_bytes, row.payload_digest) == (len(data), hashlib.sha256(data).hexdigest())
            if page_id in (5, 9):
                assert (row.record_type, row.refers_to, row.payload) == ("revisit", 3, None)
            else:
                assert (row.record_type, row.refers_to, bytes(row.payload)) == ("response", None, data)


def test_no_pages(spark, tmp_path):
    table = spark.createDataFrame([], "page_id long, url string, html string")
    write_archives(table, str(tmp_path / "none"))
    assert read_archives(spark, str(tmp_path / "none")).collect() == []


def test_archives_with_a_member_for_each_record():
    """Many small records and one of several pieces, made up for the test, each packed on its own."""
    blocks = [b"x" * 10, b"\r\n\r\nWARC/1.1" * 20_000, b"", *[str(i).encode() for i in range(3000)]]
    records = [b"WARC/1.1\r\nContent-Length: %d\r\n\r\n%s\r\n\r\n" % (len(b), b) for b in blocks]
    for archive in (b"".join(map(gzip.compress, records)), b"".join(records), gzip.compress(b"".join(records))):
        assert [block for _, block in _records(archive)] == blocks


def test_common_payload_is_not_gathered(spark):
    """A third of all pages are equal; the plan joins pages by their own ids, not by payload alone."""
    pages = spark.range(3000).select(
        F.col("id").alias("page_id"), F.lit("u").alias("url"),
        F.when(F.col("id") % 3 == 0, "e" * 200).otherwise(F.concat(F.lit("p" * 100), F.col("id").cast("string"))).alias("html"),
    )
    found = resolve_revisits(pages)
    assert "hashpartitioning(digest" not in found._jdf.queryExecution().toString()
    assert found.where("original is not null").count() == 999
    assert found.where("original.page_id = 0").count() == 999
