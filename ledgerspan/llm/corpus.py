"""The operators applied to whole tables of a corpus folder.

Each function takes a session and the folder holding the tables ``documents``,
``benchmark``, ``embeddings``, ``labels`` and ``pages`` as Parquet.  Vocabulary
files come from the folder that the environment variable TOKENIZER_DIR names.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerspan.llm.collocations import find_collocations
from ledgerspan.llm.decontamination import find_contamination
from ledgerspan.llm.embedding_codes import near_duplicate_vectors
from ledgerspan.llm.hash_ring import assign_shards
from ledgerspan.llm.language import identify_languages
from ledgerspan.llm.merkle import folded, leaf_digest, merkle_manifest, path_digest
from ledgerspan.llm.nearest import top_matches
from ledgerspan.llm.quality import score_quality
from ledgerspan.llm.secret_scan import scan_secrets, vocabulary_words
from ledgerspan.llm.sentencepiece_codec import encode_and_decode
from ledgerspan.llm.shingle_join import near_duplicates
from ledgerspan.llm.token_counts import count_tokens
from ledgerspan.llm.warc import read_archives, write_archives
from ledgerspan.session import new_run_dir

SHARDS = 16
#: Phrases reported per language.
PHRASES = 2000
#: Documents that score lower count as bad.
GOOD_SCORE = 0.3


#: Python workers get rows in batches of about so many bytes, which bounds what a task holds of long texts.
BATCH_BYTES = 4 << 20


def corpus_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """A table of the corpus; sets the session's batch size for Python workers."""
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", str(BATCH_BYTES))
    return spark.read.parquet(f"{folder}/{name}.parquet")


def vocabulary_file(name: str) -> str:
    """A vocabulary file, as a path that Spark reads from the local disk."""
    return f"file://{os.environ['TOKENIZER_DIR']}/{name}"


def document_line_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Tokens of every line of every document, from encoding each document once."""
    return count_tokens(corpus_table(spark, folder, "documents"), vocabulary_file("byte_bpe_50k.tiktoken"))


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Deal all documents to shards whose row counts differ by one at most."""
    documents = corpus_table(spark, folder, "documents").select(
        "doc_id",
        (F.coalesce(F.octet_length("text"), F.lit(0)) + 1).cast("long").alias("size"),
        F.crc32(F.coalesce("text", F.lit(""))).alias("text_crc32"),
    )
    return assign_shards(documents, ["doc_id"], SHARDS).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )


def document_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """SentencePiece ids of every document, and whether they give its text back."""
    documents = corpus_table(spark, folder, "documents")
    coded = encode_and_decode(documents, vocabulary_file("piece_bpe_32k.model"))
    return coded.select(
        "doc_id",
        F.size("ids").alias("n_pieces"),
        "ids",
        F.crc32(F.col("decoded")).alias("decoded_crc32"),
        "same_as_sentencepiece",
    )


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Write all pages to WARC archives that hold each payload once, and read the records back."""
    archives = new_run_dir(spark, "warc")
    write_archives(corpus_table(spark, folder, "pages"), archives)
    return read_archives(spark, archives).drop("url", "payload")


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents repeat benchmark passages, and how many of their words those cover."""
    found = find_contamination(corpus_table(spark, folder, "documents"), corpus_table(spark, folder, "benchmark"))
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        "n_items",
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The group of near-duplicates that each document belongs to."""
    return near_duplicates(corpus_table(spark, folder, "documents"))


def _fold(folds: int) -> Column:
    """The part of the corpus a document belongs to, for learning on some parts and testing on others."""
    return F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(folds))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of every document, learned from labels outside the held-out fifth."""
    documents = corpus_table(spark, folder, "documents").select("doc_id", "text")
    labels = corpus_table(spark, folder, "labels").where(_fold(5) != 0).select("doc_id", F.col("quality").alias("label"))
    return score_quality(documents, labels).select(
        "doc_id",
        (_fold(5) == 0).alias("held_out"),
        F.col("quality_score").alias("score"),
        (F.col("quality_score") >= GOOD_SCORE).cast("int").alias("predicted"),
    )


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document, learned from those outside the held-out quarter."""
    documents = corpus_table(spark, folder, "documents").select("doc_id", "text", "lang")
    found = identify_languages(documents, documents.where(_fold(4) != 2))
    return found.select("doc_id", (_fold(4) == 2).alias("held_out"), "lang_pred", "score")


def near_duplicate_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Links and groups of embeddings that are nearly the same."""
    return near_duplicate_vectors(corpus_table(spark, folder, "embeddings"))


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Candidates for credentials in all documents and whether they are some; values only as digests."""
    words = vocabulary_words(spark, vocabulary_file("word_bpe_49k.json"))
    found = scan_secrets(corpus_table(spark, folder, "documents"), words)
    return found.select("doc_id", "nth", F.length("value").alias("length"), F.sha2("value", 256).alias("value_sha256"), "score", "is_secret")


def document_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Digests that prove each document's place in the corpus, tried on texts whose line breaks were lost.

    Half of the documents, by a hash of their ids, are checked without the line
    breaks of their texts; the root shows which of them had any.
    """
    head = ("doc_id", "source", "lang", "n_chars")
    altered = F.when(F.crc32(F.col("doc_id").cast("string")) % 2 == 0, F.replace("text", F.lit("\n"), F.lit(""))).otherwise(F.col("text"))
    rows = corpus_table(spark, folder, "documents").select(
        "doc_id",
        "source",
        leaf_digest(*map(F.col, head), F.col("text")).alias("leaf"),
        leaf_digest(*map(F.col, head), altered).alias("found_leaf"),
    )
    manifest = merkle_manifest(rows, "leaf", "source", "doc_id")
    manifest = manifest.withColumn("folded_root", folded(F.col("found_leaf"), F.col("path")))
    return manifest.select(
        "doc_id", "leaf", "subroot", "root", path_digest(F.col("path")).alias("proof_sha256"), "folded_root", (F.col("folded_root") == F.col("root")).alias("verified")
    )


def document_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """The phrases of each language whose words belong together most."""
    return find_collocations(corpus_table(spark, folder, "documents"), PHRASES)


def similar_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 best matches of every twentieth embedding, by inner products of components in 64 steps per unit."""
    steps = F.transform(F.col("embedding").cast("array<double>"), lambda x: F.when(F.isnan(x) | (F.abs(x) == float("inf")), x).otherwise(F.floor(64 * x)))
    vectors = corpus_table(spark, folder, "embeddings").select("vec_id", steps.alias("vector"))
    return top_matches(vectors, F.col("vec_id") % 20 == 0, 20).withColumn("score", F.col("score").cast("long"))
