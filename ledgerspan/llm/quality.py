"""Score the quality of texts by the votes of their nearest labelled neighbours.

Texts become TF-IDF vectors of character n-grams, with case and punctuation
kept, as tables, headings in capitals and stray symbols show there, and the
share of words that repeat the one before.  The strongest directions of the labelled texts (latent semantic analysis) leave
short vectors.  Every text is compared with all labelled vectors by exact cosine
in blocks, and its nearest neighbours vote with their similarity as weight.

Document frequencies cover the whole corpus.  The labelled vectors are a sample
of at most ``SAMPLE`` rows, small enough to send to every task.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerspan.llm.char_features import ROWS, RUN_BYTES, CharGrams, weighted
from ledgerspan.llm.text_arrays import SPACED, text_runs, words_of

SAMPLE, DIRECTIONS, NEIGHBOURS = 4000, 48, 15
#: A sample holds so many rows of each label, if there are as many and all labels fit.
LEAST = 100
GRAMS = CharGrams(sizes=(1, 2, 3), slots=1 << 12, cased=True)


Runs = Callable[[pa.Array], Iterator[tuple[int, np.ndarray]]]


def _described(column: pa.Array) -> Iterator[tuple[int, np.ndarray]]:
    """(first row, counts) for runs of texts: n-grams by slot, then repeated words per thousand."""
    for texts in text_runs(column, RUN_BYTES, ROWS):
        words = words_of(texts, SPACED)
        same = (words.hashes[1:] == words.hashes[:-1]) & (words.text[1:] == words.text[:-1])
        repeats = np.bincount(words.text[1:][same], minlength=len(texts))
        share = 1000 * repeats // np.maximum(np.diff(words.bounds), 1)
        yield texts.first, np.column_stack([GRAMS.counts(texts), share])


def _vectors(counts: np.ndarray, rarity: np.ndarray) -> np.ndarray:
    """What :func:`_described` counted, with n-grams and repetition on the same scale."""
    return np.column_stack([weighted(counts[:, :-1], rarity), counts[:, -1:].astype(np.float32) / 1000])


def sampled_counts(docs: DataFrame, labelled: DataFrame, runs: Runs, size: int) -> tuple[np.ndarray, np.ndarray]:
    """(counts by ``runs``, labels) of at most ``size`` rows of ``labelled`` (doc_id, label) that are in ``docs``.

    The rows are those whose ids hash lowest, so the same tables give the same
    sample; ``LEAST`` of each label come first, so that rare labels are learned.
    """
    labelled = labelled.where("label is not null").dropDuplicates(["doc_id"]).select("doc_id", "label")
    order = [F.xxhash64("doc_id"), F.col("doc_id")]
    first = labelled.withColumn("place", F.row_number().over(Window.partitionBy("label").orderBy(*order))).where(F.col("place") <= LEAST)
    others = labelled.orderBy(*order).limit(size).withColumn("place", F.lit(LEAST + 1))
    chosen = first.unionByName(others).groupBy("doc_id").agg(F.min(F.struct("place", "label")).alias("row"))
    chosen = chosen.orderBy("row.place", *order).limit(size).select("doc_id", "row.label")
    # At most ``size`` narrow rows are sent to the scan of the texts.
    texts = docs.select("doc_id", F.col("text").cast("string").alias("text")).join(F.broadcast(chosen), "doc_id")
    kind = texts.schema["label"].dataType.simpleString()

    def counted(batches):
        for batch in batches:
            for first, counts in runs(batch.column("text")):
                rows = [c.tobytes() for c in np.minimum(counts, 65535).astype(np.uint16)]
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").slice(first, len(rows)), batch.column("label").slice(first, len(rows)), pa.array(rows, pa.binary())],
                    ["doc_id", "label", "counts"],
                )

    key = texts.schema["doc_id"].dataType.simpleString()
    found = texts.mapInArrow(counted, f"doc_id {key}, label {kind}, counts binary").toPandas()
    found = found.sort_values("doc_id").head(size)
    counts = np.array([np.frombuffer(c, np.uint16) for c in found["counts"]])
    return counts, found["label"].to_numpy()


def _directions(vectors: np.ndarray, count: int) -> np.ndarray:
    """The strongest right singular vectors, by subspace iteration from a fixed start."""
    basis = np.random.default_rng(0).standard_normal((vectors.shape[1], count + 16)).astype(np.float32)
    for _ in range(6):
        basis, _ = np.linalg.qr(vectors.T @ (vectors @ basis))
    _, _, turned = np.linalg.svd(vectors @ basis, full_matrices=False)
    return (basis @ turned[:count].T).astype(np.float32)


def _unit(rows: np.ndarray) -> np.ndarray:
    return rows / np.maximum(np.linalg.norm(rows, axis=1, keepdims=True), 1e-12)


@dataclass(frozen=True)
class NeighbourVote:
    """Labelled texts as short unit vectors, and what it takes to place other texts among them."""

    rarity: np.ndarray
    directions: np.ndarray
    vectors: np.ndarray
    labels: np.ndarray

    @staticmethod
    def fit(counts: np.ndarray, labels: np.ndarray, rarity: np.ndarray) -> NeighbourVote:
        if not len(labels):
            return NeighbourVote(rarity, *np.zeros((3, 0), dtype=np.float32))
        vectors = _vectors(counts, rarity)
        directions = _directions(vectors, min(DIRECTIONS, max(1, len(vectors))))
        return NeighbourVote(rarity, directions, _unit(vectors @ directions), labels.astype(np.float32))

    def score(self, counts: np.ndarray) -> np.ndarray:
        """Share of the votes for label 1; a text without characters gets the labels' mean."""
        mean = float(self.labels.mean()) if len(self.labels) else 0.5
        scores = np.full(len(counts), mean)
        full = counts.any(axis=1)
        if not len(self.labels) or not full.any():
            return scores
        cosines = _unit(_vectors(counts[full], self.rarity) @ self.directions) @ self.vectors.T
        k = min(NEIGHBOURS, len(self.labels))
        near = np.argpartition(-cosines, k - 1, axis=1)[:, :k]
        votes = np.maximum(np.take_along_axis(cosines, near, axis=1), 1e-6) ** 4
        scores[full] = (votes * self.labels[near]).sum(axis=1) / votes.sum(axis=1)
        return scores.clip(0, 1)


def score_quality(docs: DataFrame, labelled: DataFrame) -> DataFrame:
    """``docs`` (doc_id, text, ...) with quality_score from 0 to 1, likelier good the higher.

    ``labelled`` (doc_id, label) says which texts are good (1) or bad (0); rows
    without a label or text row are no use and no harm.  Without any labels all
    scores are 0.5.  Null texts count as empty.  A column of ``docs`` named
    quality_score is replaced.
    """
    docs = docs.drop("quality_score")
    rarity = GRAMS.rarity(docs.select(F.col("text").cast("string").alias("text")))
    model = NeighbourVote.fit(*sampled_counts(docs, labelled, _described, SAMPLE), rarity)
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def scored(batches):
        for batch in batches:
            text = batch.column(-1)
            scores = [shared.value.score(counts) for _, counts in _described(text)]
            scores = pa.array(np.concatenate(scores) if scores else np.zeros(0), pa.float64())
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], scores], [*batch.schema.names[:-1], "quality_score"])

    schema = docs.schema.add("quality_score", "double")
    # The name of the added column is replaced and so always free.
    return docs.withColumn("quality_score", F.col("text").cast("string")).mapInArrow(scored, schema)
