"""Identify the language of texts by sparse logistic regression on character n-grams.

A multinomial model on TF-IDF vectors is trained with follow-the-regularised-
leader: each weight is set from the sum of its past gradients, and stays exactly
zero until that sum outgrows the L1 penalty; an L2 penalty keeps the rest
small.  A temperature fitted on rows that were not trained on makes the
probabilities honest.

Document frequencies cover all rows that may be learned from.  Training uses a
sample of at most ``SAMPLE`` of them.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerspan.llm.char_features import CharGrams, weighted
from ledgerspan.llm.quality import sampled_counts

SAMPLE, PASSES = 4000, 4
ALPHA, BETA, L1, L2 = 1.0, 1.0, 0.02, 0.01
GRAMS = CharGrams(sizes=(1, 2, 3), slots=1 << 12, cased=False)
UNDETERMINED = "und"


def _softmax(logits: np.ndarray) -> np.ndarray:
    odds = np.exp(logits - logits.max(axis=-1, keepdims=True))
    return odds / odds.sum(axis=-1, keepdims=True)


@dataclass(frozen=True)
class LanguageModel:
    """Weights (n-grams and a constant, by language) and the temperature of the probabilities."""

    languages: list[str]
    rarity: np.ndarray
    weights: np.ndarray
    temperature: float

    @staticmethod
    def fit(counts: np.ndarray, labels: np.ndarray, rarity: np.ndarray) -> LanguageModel:
        languages, target = np.unique(labels.astype(str), return_inverse=True)
        vectors = _with_constant(weighted(counts, rarity))
        order = np.random.default_rng(0).permutation(len(vectors))
        kept, trained = order[: len(order) // 5], order[len(order) // 5 :]
        weights = _follow_the_leader(vectors[trained], target[trained], len(languages))
        return LanguageModel(languages.tolist(), rarity, weights, _temperature(vectors[kept] @ weights, target[kept]))

    def predict(self, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(number of the likeliest language, its probability) for each row."""
        chances = _softmax(_with_constant(weighted(counts, self.rarity)) @ self.weights / self.temperature)
        best = chances.argmax(axis=1)
        return best, chances[np.arange(len(best)), best]


def _with_constant(vectors: np.ndarray) -> np.ndarray:
    return np.hstack([vectors, np.full((len(vectors), 1), 0.1, np.float32)])


def _follow_the_leader(vectors: np.ndarray, target: np.ndarray, classes: int) -> np.ndarray:
    """Weights after ``PASSES`` passes over the rows, one row at a time."""
    pull = np.zeros((vectors.shape[1], classes))
    squares = np.zeros_like(pull)

    def current(at) -> np.ndarray:
        beyond = np.sign(pull[at]) * np.maximum(np.abs(pull[at]) - L1, 0)
        return -beyond / ((BETA + np.sqrt(squares[at])) / ALPHA + L2)

    for _ in range(PASSES):
        for row, wanted in zip(vectors, target, strict=True):
            at = np.flatnonzero(row)
            weights = current(at)
            error = _softmax(row[at] @ weights)
            error[wanted] -= 1
            gradient = np.outer(row[at], error)
            grown = squares[at] + gradient**2
            pull[at] += gradient - (np.sqrt(grown) - np.sqrt(squares[at])) / ALPHA * weights
            squares[at] = grown
    return current(slice(None)).astype(np.float32)


def _temperature(logits: np.ndarray, target: np.ndarray) -> float:
    """The divisor of the logits that makes the held-back rows likeliest."""
    if not len(target):
        return 1.0
    rows = np.arange(len(target))
    tried = np.geomspace(0.02, 20, 100)
    return float(min(tried, key=lambda t: -np.log(_softmax(logits / t)[rows, target] + 1e-12).mean()))


def identify_languages(docs: DataFrame, learned: DataFrame) -> DataFrame:
    """(doc_id, lang_pred, score) for each row of ``docs`` (doc_id, text).

    ``learned`` (doc_id, text, lang) holds the rows to learn from.  A text that
    is null or has no letter is ``und`` with score 0, and so is every text when
    there is nothing to learn from.
    """
    learned = learned.where("lang is not null").select("doc_id", F.col("text").cast("string").alias("text"), F.col("lang").alias("label"))
    counts, labels = sampled_counts(learned.drop("label"), learned.select("doc_id", "label"), GRAMS.runs, SAMPLE)
    texts = docs.select("doc_id", F.col("text").cast("string").alias("text"))
    texts = texts.withColumn("worded", F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False)))
    if not len(labels):
        return texts.select("doc_id", F.lit(UNDETERMINED).alias("lang_pred"), F.lit(0.0).alias("score"))
    model = LanguageModel.fit(counts, labels, GRAMS.rarity(learned.select("text")))
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def predicted(batches):
        names = np.array([*shared.value.languages, UNDETERMINED], dtype=object)
        for batch in batches:
            worded = batch.column("worded").to_numpy(zero_copy_only=False)
            for first, counts in GRAMS.runs(batch.column("text")):
                best, score = shared.value.predict(counts)
                own = worded[first : first + len(best)]
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column("doc_id").slice(first, len(best)),
                        pa.array(names[np.where(own, best, -1)], pa.string()),
                        pa.array(np.where(own, score, 0.0), pa.float64()),
                    ],
                    ["doc_id", "lang_pred", "score"],
                )

    key = texts.schema["doc_id"].dataType.simpleString()
    return texts.mapInArrow(predicted, f"doc_id {key}, lang_pred string, score double")
