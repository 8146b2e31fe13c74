"""Prepare a corpus of documents for training a language model.

``run`` takes the ``documents`` of a folder through the stages in ``STAGES``:
drop documents of poor quality, keep one of each group of near-duplicates, drop
documents that repeat benchmark passages, mask credentials, and encode what is
left.  Each stage is written as Parquet and read back before the next begins,
so a failure costs one stage at most.

A stage takes (spark, docs, folder) and works on all of ``docs``; ``folder``
holds the other tables (``labels``, ``benchmark``).  Documents without a text
pass all stages.  Rows that share a doc_id stay or go together.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerspan.llm.corpus import GOOD_SCORE, corpus_table, vocabulary_file
from ledgerspan.llm.decontamination import find_contamination
from ledgerspan.llm.quality import score_quality
from ledgerspan.llm.secret_scan import redact_secrets, vocabulary_words
from ledgerspan.llm.sentencepiece_codec import encode_and_decode
from ledgerspan.llm.shingle_join import near_duplicates
from ledgerspan.sources import stored

#: Benchmark items of fewer words also occur in texts that repeat no benchmark; they drop no document.
SHORTEST_ITEM = 5


def _without(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """``docs`` but for those in ``ids``; stored first, so that Spark knows how few they are."""
    return docs.join(stored(ids.select("doc_id").distinct(), "dropped-documents"), "doc_id", "left_anti").select(docs.columns)


def drop_poor_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    labels = corpus_table(spark, folder, "labels").select("doc_id", F.col("quality").alias("label"))
    return score_quality(docs, labels).where(F.col("quality_score") >= GOOD_SCORE).select(docs.columns)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    return _without(docs, near_duplicates(docs).where("doc_id <> component_id"))


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that repeat no passage; which of them repeat a very short item is stored as ``short-item-repeats``."""
    n_words = F.regexp_count(F.lower("text"), F.lit(r"[a-z0-9\x{80}-\x{10FFFF}]+"))
    kind = F.when(n_words >= SHORTEST_ITEM, "passage").otherwise("short item")
    found = find_contamination(docs, corpus_table(spark, folder, "benchmark").select(kind.alias("item_id"), "text"))
    found = stored(found.where("n_hit > 0").select("doc_id", "n_hit", F.array_contains("items", "passage").alias("repeats")), "benchmark-hits")
    stored(found.where("not repeats").select("doc_id", "n_hit"), "short-item-repeats")
    return _without(docs, found.where("repeats"))


def mask_secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    words = vocabulary_words(spark, vocabulary_file("word_bpe_49k.json"))
    masked = redact_secrets(docs, words)
    return masked.withColumn("n_chars", F.coalesce(F.char_length("text").cast("bigint"), "n_chars"))


def encode_pieces(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    coded = encode_and_decode(docs, vocabulary_file("piece_bpe_32k.model"))
    return coded.select("doc_id", F.size("ids").alias("n_pieces"), "ids", "same_as_sentencepiece")


STAGES = [
    ("quality classifier", drop_poor_quality),
    ("near-duplicate join", keep_one_of_each_group),
    ("benchmark decontamination", drop_benchmark_passages),
    ("secret scan", mask_secrets),
    ("sentencepiece encoding", encode_pieces),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """The encoded documents of ``folder`` that pass all stages."""
    docs = corpus_table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
