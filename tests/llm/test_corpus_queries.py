"""What the corpus queries add to their operators: folds, sizes, hashes and columns."""

import hashlib
from zlib import crc32

import pytest

from ledgerspan.llm import corpus


@pytest.fixture(scope="module")
def texts(spark, medium_dir):
    return {r.doc_id: r.text for r in spark.read.parquet(f"{medium_dir}/documents.parquet").select("doc_id", "text").collect()}


def _remainder(doc_id, folds):
    return crc32(str(doc_id).encode()) % folds


def test_shards(spark, medium_dir, texts):
    rows = corpus.document_shards(spark, medium_dir).collect()
    assert sorted(r.doc_id for r in rows) == sorted(texts)
    for r in rows:
        data = (texts[r.doc_id] or "").encode()
        assert (r["size"], r.text_crc32, r.law, r.grown_shard) == (len(data) + 1, crc32(data), "rows", None)
    assert {r.shard for r in rows} == set(range(corpus.SHARDS))


def test_quality_of_held_out_documents(spark, medium_dir, texts):
    rows = corpus.document_quality(spark, medium_dir).collect()
    assert sorted(r.doc_id for r in rows) == sorted(texts)
    assert all(r.held_out == (_remainder(r.doc_id, 5) == 0) and r.predicted == (r.score >= 0.3) for r in rows)
    labels = {r.doc_id: r.quality for r in spark.read.parquet(f"{medium_dir}/labels.parquet").collect()}
    unseen = [r.predicted == labels[r.doc_id] for r in rows if r.held_out and labels.get(r.doc_id) is not None]
    assert unseen and sum(unseen) >= 0.9 * len(unseen)


def test_language_of_held_out_documents(spark, medium_dir, texts):
    rows = corpus.document_languages(spark, medium_dir).collect()
    assert sorted(r.doc_id for r in rows) == sorted(texts)
    assert all(r.held_out == (_remainder(r.doc_id, 4) == 2) and 0 <= r.score <= 1 for r in rows)
    langs = {r.doc_id: r.lang for r in spark.read.parquet(f"{medium_dir}/documents.parquet").select("doc_id", "lang").collect()}
    unseen = [r.lang_pred == langs[r.doc_id] for r in rows if r.held_out and langs[r.doc_id] and r.lang_pred != "und"]
    assert unseen and sum(unseen) >= 0.9 * len(unseen)


def test_archived_pages(spark, small_dir):
    pages = {r.page_id: (r.html or "").encode() for r in spark.read.parquet(f"{small_dir}/pages.parquet").collect()}
    first = {}
    for page in sorted(pages):
        first.setdefault(pages[page], page)
    rows = corpus.archived_pages(spark, small_dir).collect()
    assert sorted(r.page_id for r in rows) == sorted(pages)
    for r in rows:
        data = pages[r.page_id]
        earlier = first[data] if len(data) >= 100 and first[data] != r.page_id else None
        assert (r.payload_bytes, r.payload_digest) == (len(data), hashlib.sha256(data).hexdigest())
        assert (r.record_type, r.refers_to) == ("response" if earlier is None else "revisit", earlier)
