"""Quality and language models on rows that they were not trained on."""

import random

from pyspark.sql import functions as F

from ledgerspan.llm.language import GRAMS, identify_languages
from ledgerspan.llm.quality import sampled_counts, score_quality

#: Made up for the test: syllables that each language likes.
SYLLABLES = {"aa": ["ka", "lo", "mi", "ta"], "bb": ["sch", "ung", "ein", "ber"], "cc": ["ção", "nha", "eu", "lo"]}


def _prose(rng, language, words):
    return " ".join("".join(rng.choices(SYLLABLES[language], k=rng.randint(1, 3))) for _ in range(words))


def test_quality_of_unseen_texts(spark):
    rng, rows = random.Random(1), []
    for i in range(300):
        good = i % 3 > 0
        text = _prose(rng, "aa", rng.randint(5, 80))
        rows.append((i, text if good else text.upper().replace(" ", "!! "), int(good), "clash"))
    docs = spark.createDataFrame(rows, "doc_id long, text string, label int, quality_score string")
    odd = spark.createDataFrame([(900, None, None, None), (901, "", None, None), (900, None, None, None)], docs.schema)
    found = score_quality(docs.unionByName(odd), docs.where("doc_id < 200").select("doc_id", "label")).collect()
    unseen = [r for r in found if 200 <= r.doc_id < 900]
    assert len(found) == 303 and all(0 <= r.quality_score <= 1 for r in found)
    assert sum((r.quality_score >= 0.3) == bool(r.label) for r in unseen) >= 0.95 * len(unseen)
    assert {r.quality_score for r in score_quality(docs.limit(3), docs.limit(0).select("doc_id", "label")).collect()} == {0.5}
    assert score_quality(docs.limit(0), docs.select("doc_id", "label")).collect() == []


def test_languages_of_unseen_texts(spark):
    rng, rows = random.Random(2), []
    for i in range(360):
        language = rng.choice(list(SYLLABLES))
        rows.append((i, _prose(rng, language, rng.randint(2, 40)), language if i % 50 else None))
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    odd = spark.createDataFrame([(900, None, "aa"), (901, "12 !?", "aa"), (902, "", None)], docs.schema)
    found = identify_languages(docs.unionByName(odd), docs.where("doc_id < 240")).join(docs, "doc_id", "left").collect()
    assert {(r.lang_pred, r.score) for r in found if r.doc_id >= 900} == {("und", 0.0)}
    unseen = [r for r in found if 240 <= r.doc_id < 900 and r.lang]
    assert sum(r.lang_pred == r.lang for r in unseen) >= 0.95 * len(unseen)
    assert {r.lang_pred for r in identify_languages(docs, docs.where(F.lit(False))).collect()} == {"und"}


def test_samples_hold_rare_labels(spark):
    docs = spark.range(3000).select(F.col("id").alias("doc_id"), F.lit("some text").alias("text"))
    labelled = docs.select("doc_id", F.when(F.col("doc_id") < 5, "rare").otherwise("common").alias("label"))
    counts, labels = sampled_counts(docs, labelled, GRAMS.runs, 200)
    assert len(counts) == 200 and sorted(labels).count("rare") == 5
