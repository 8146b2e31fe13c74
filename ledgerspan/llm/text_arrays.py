"""Words and word shingles of many texts at once, as NumPy arrays over Arrow buffers.

Arrow keeps the texts of a batch end to end in one byte buffer.  The functions
here find and hash the words of that whole buffer in a few vector operations
instead of a loop per text.  Hashes are unsigned 64-bit integers; two different
words share one with a probability of about 2**-64.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa

SLICE_BYTES = 1 << 19
_GOLDEN = np.uint64(0x9E3779B97F4A7C15)


def word_bytes(separators: str) -> np.ndarray:
    """A table of 256 flags, false for the ASCII characters in ``separators``.

    Bytes of 128 and above always belong to words: UTF-8 uses them only for
    characters outside ASCII.
    """
    table = np.ones(256, dtype=bool)
    table[[ord(c) for c in separators]] = False
    return table


#: Everything but white space is a word.
SPACED = word_bytes(" \t\n\v\f\r")
#: Letters, digits and all characters outside ASCII are words.
ALPHANUMERIC = word_bytes("".join(chr(c) for c in range(128) if not chr(c).isalnum()))


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit integers, so that any part of them is a good hash."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """At least ``size`` powers of an odd base and of its inverse, modulo 2**64; only the usual number is kept."""
    return _usual_powers() if size <= SLICE_BYTES else _computed_powers(size)


@lru_cache(maxsize=1)
def _usual_powers() -> tuple[np.ndarray, np.ndarray]:
    return _computed_powers(SLICE_BYTES)


def _computed_powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    base = 0x5851F42D4C957F2D
    steps = np.full(size, base, dtype=np.uint64), np.full(size, pow(base, -1, 1 << 64), dtype=np.uint64)
    for column in steps:
        column[0] = 1
        np.multiply.accumulate(column, out=column)
    return steps


@lru_cache(maxsize=1)
def _letters() -> np.ndarray:
    """A random-looking number per byte, with A-Z as a-z."""
    folded = np.arange(256, dtype=np.uint64)
    folded[65:91] += np.uint64(32)
    return mixed((folded + np.uint64(1)) * _GOLDEN)


@dataclass
class Texts:
    """A run of rows of one batch: ``bounds[i]:bounds[i + 1]`` of ``data`` is text ``i``."""

    first: int
    data: np.ndarray
    bounds: np.ndarray

    def __len__(self) -> int:
        return len(self.bounds) - 1


@dataclass
class Words:
    """Hashes of all words of some texts, in order, and ``bounds`` of each text among them.

    ``text`` is the text of each word; ``begins`` and ``ends`` are its first and last byte.
    """

    hashes: np.ndarray
    bounds: np.ndarray
    text: np.ndarray
    begins: np.ndarray
    ends: np.ndarray


def text_runs(column: pa.Array, limit: int = SLICE_BYTES, rows: int = 1 << 20) -> Iterator[Texts]:
    """Cut a string column into runs of about ``limit`` bytes and at most ``rows`` texts.

    A text longer than that is a run of its own.

    Null texts count as empty.
    """
    column = column.cast(pa.large_string())
    if column.null_count:
        column = column.fill_null("")
    if not len(column):
        return
    _, offsets, data = column.buffers()
    bounds = np.frombuffer(offsets, dtype=np.int64, count=column.offset + len(column) + 1)[column.offset :]
    data = np.frombuffer(data, dtype=np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    first = 0
    while first < len(column):
        last = max(first + 1, int(np.searchsorted(bounds, bounds[first] + limit, side="right")) - 1)
        last = min(last, first + rows)
        yield Texts(first, data[bounds[first] : bounds[last]], bounds[first : last + 1] - bounds[first])
        first = last


def words_of(texts: Texts, table: np.ndarray) -> Words:
    """Find and hash the words of ``texts``, A-Z taken as a-z; ``table`` flags the bytes of words."""
    data, bounds = texts.data, texts.bounds
    if not len(data):
        return Words(np.zeros(0, np.uint64), np.zeros(len(bounds), np.int64), *np.zeros((3, 0), np.int64))
    inside = table[data]
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    edges = bounds[:-1][bounds[:-1] < len(data)]
    begins[edges] = inside[edges]
    ends = inside.copy()
    ends[:-1] &= ~inside[1:]
    edges = bounds[1:][bounds[1:] > 0] - 1
    ends[edges] = inside[edges]
    begins, ends = np.flatnonzero(begins), np.flatnonzero(ends)
    power, inverse = _powers(len(data))
    sums = _letters()[data]
    sums *= power[: len(data)]
    np.cumsum(sums, out=sums)
    hashes = sums[ends]
    later = begins > 0
    hashes[later] -= sums[begins[later] - 1]
    hashes *= inverse[begins]
    at = np.searchsorted(begins, bounds)
    return Words(mixed(hashes), at, np.repeat(np.arange(len(texts)), np.diff(at)), begins, ends)


def shingle_hashes(hashes: np.ndarray, size: int) -> np.ndarray:
    """Hashes of all runs of ``size`` consecutive words; run ``i`` starts at word ``i``."""
    n = len(hashes) - size + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    total = np.full(n, size, dtype=np.uint64)
    for k in range(size):
        total *= _GOLDEN
        total += hashes[k : k + n]
    return mixed(total)


def shingle_sets(words: Words, size: int) -> list[np.ndarray]:
    """The sorted distinct shingles of each text.

    A text of fewer than ``size`` words, but not none, has its whole sequence
    as the only shingle; a text without words has none.
    """
    grams, sets = shingle_hashes(words.hashes, size), []
    for a, b in zip(words.bounds[:-1].tolist(), words.bounds[1:].tolist(), strict=True):
        if b - a >= size:
            found = np.sort(grams[a : b - size + 1])
            sets.append(found[np.concatenate(([True], found[1:] != found[:-1]))])
        else:
            sets.append(shingle_hashes(words.hashes[a:b], b - a) if b > a else np.zeros(0, np.uint64))
    return sets
