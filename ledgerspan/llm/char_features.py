"""TF-IDF vectors of hashed character n-grams, computed for many texts at once."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from ledgerspan.llm.corpus_counts import corpus_counts
from ledgerspan.llm.text_arrays import Texts, text_runs

#: So many texts, and about so many bytes of them, are held at once.
ROWS, RUN_BYTES = 256, 1 << 19


@dataclass(frozen=True)
class CharGrams:
    """Which n-grams count: their sizes, the number of slots (a power of two), and whether case matters."""

    sizes: tuple[int, ...]
    slots: int
    cased: bool

    def runs(self, column: pa.Array):
        """(first row, counts as texts x slots) for runs of the texts of a column."""
        for texts in text_runs(column, RUN_BYTES, ROWS):
            yield texts.first, self.counts(texts)

    def counts(self, texts: Texts) -> np.ndarray:
        """N-grams of each text by slot."""
        codes, owner = _characters(texts, self.cased)
        cells = np.zeros(len(texts) * self.slots, dtype=np.int64)
        shift = np.uint32(32 - (self.slots.bit_length() - 1))
        for size in self.sizes:
            n = len(codes) - size + 1
            if n > 0:
                gram = np.full(n, size, dtype=np.uint32)
                for k in range(size):
                    gram = (gram ^ codes[k : k + n]) * np.uint32(0x9E3779B1)
                at = owner[:n] * self.slots + (gram >> shift)
                cells += np.bincount(at[owner[:n] == owner[size - 1 :]], minlength=len(cells))
        return cells.reshape(len(texts), self.slots)

    def rarity(self, texts: DataFrame) -> np.ndarray:
        """Smoothed inverse document frequency of each slot over all rows of ``texts`` (text)."""

        def tally(batches) -> np.ndarray:
            total = np.zeros(self.slots + 1, dtype=np.int64)
            for batch in batches:
                total[-1] += len(batch)
                for _, counts in self.runs(batch.column("text")):
                    total[:-1] += (counts > 0).sum(axis=0)
            return total

        found = corpus_counts(texts, tally, self.slots + 1)
        return (1 + np.log((1 + found[-1]) / (1 + found[:-1]))).astype(np.float32)


def _characters(texts: Texts, cased: bool) -> tuple[np.ndarray, np.ndarray]:
    """A number for each character and the text it belongs to; bytes of one character are packed together."""
    data = texts.data
    begins = np.flatnonzero((data & 0xC0) != 0x80)
    codes = data[begins].astype(np.uint32)
    if not cased:
        codes[(codes >= 65) & (codes <= 90)] += np.uint32(32)
    wide = np.flatnonzero(codes >= 0xC0)
    for k in range(1, 4):
        wide = wide[begins[wide] + k < len(data)]
        more = data[begins[wide] + k]
        wide, more = wide[(more & 0xC0) == 0x80], more[(more & 0xC0) == 0x80]
        codes[wide] |= more.astype(np.uint32) << np.uint32(8 * k)
    at = np.searchsorted(begins, texts.bounds)
    return codes, np.repeat(np.arange(len(texts)), np.diff(at))


def weighted(counts: np.ndarray, rarity: np.ndarray) -> np.ndarray:
    """Log counts times rarity, each row of length 1; a text without characters stays zero."""
    vectors = np.log1p(counts, dtype=np.float32) * rarity
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-12)
