"""Phrases whose words occur together more often than their parts suggest.

Counts live in sorted streams, not in hash tables.  In prefix order, a phrase
directly follows the phrases it begins with, so one pass hands every phrase the
counts of its beginnings; a second pass in suffix order (words from last to
first) hands it the counts of its endings.  Longer phrases lie next to the one
they extend, so both passes also see the most frequent extension.

Only phrases of ``least`` occurrences matter, and all parts of such a phrase are
as frequent.  So words are counted first, then pairs of frequent words, and so
on, each as one number; only phrases found frequent are then spelled out, by a
few texts each instead of all that hold them.  Filters of fixed size keep most
rare phrases from being shuffled; whatever they let pass is counted exactly.

Words and phrases stand for themselves as 64-bit numbers (:mod:`text_arrays`),
which differ between languages; one shares its number with another of the corpus
with a probability of about 2**-64 times their number.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerspan.llm.key_filter import key_filter, may_hold
from ledgerspan.llm.text_arrays import Words, mixed, shingle_hashes, text_runs, word_bytes, words_of
from ledgerspan.sources import stored

LONGEST = 4
LEAST = 30
#: An extension this frequent, in hundredths of a phrase, takes the phrase's place.
COVERED = 80
SCALE = 2_000_000
NO_LANGUAGE = "und"
FILTER_BITS = 1 << 24
#: The phrases of a language are ranked in so many parts first, then the best of each part together.
PARTS = 256
#: At most about so many phrases are held in a task before their counts are handed on.
HELD = 1 << 20

_BREAKS = ".,;:!?\n\v\f\r"
_INSIDE = word_bytes(" \t" + _BREAKS)
_ENDS_PIECE = ~word_bytes(_BREAKS)
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_COLUMNS = [f"w{i}" for i in range(1, LONGEST + 1)]
_TYPES = "word bigint, lang string, text string, n bigint"


def _seed(lang: str) -> int:
    return int.from_bytes(hashlib.blake2b(lang.encode(), digest_size=8).digest(), "little")


def _spoken(batches) -> Iterator[tuple[np.ndarray, Words, np.ndarray, np.ndarray, list[str]]]:
    """(bytes, words, pieces, language of each text, languages) for runs of texts; word numbers differ by language.

    ``pieces`` has a number for each word that grows from piece to piece.
    """
    for batch in batches:
        langs = batch.column("lang").dictionary_encode()
        names, code = langs.dictionary.to_pylist(), langs.indices.to_numpy()
        seeds = np.array([_seed(n) for n in names], dtype=np.uint64)
        for texts in text_runs(batch.column("text")):
            words = words_of(texts, _INSIDE)
            own = code[texts.first : texts.first + len(texts)]
            words.hashes = mixed(words.hashes ^ seeds[own][words.text])
            pieces = np.cumsum(_ENDS_PIECE[texts.data], dtype=np.int64)[words.begins] + words.text
            yield texts.data, words, pieces, own, names


def _strings(data: np.ndarray, begins: np.ndarray, ends: np.ndarray) -> pa.Array:
    """The lower-case words at the given places."""
    sizes = ends - begins + 1
    offsets = np.concatenate(([0], np.cumsum(sizes)))
    at = np.repeat(begins - offsets[:-1], sizes) + np.arange(offsets[-1])
    return pa.StringArray.from_buffers(len(sizes), pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(_LOWER[data[at]]))


def _count_words(batches, frequent: tuple[np.ndarray, np.ndarray]):
    """(word, lang, text, n) for words that may be frequent; word and text are null for all words of a language."""
    for data, words, _, own, names in _spoken(batches):
        spoken = np.bincount(own[words.text], minlength=len(names))
        yield _words(np.zeros(len(names), np.int64), names, [None] * len(names), spoken, null=True)
        found, first, n = np.unique(words.hashes, return_index=True, return_counts=True)
        known = _may_be_frequent(frequent, shingle_hashes(found, 1))
        found, first, n = found[known], first[known], n[known]
        lang = pa.DictionaryArray.from_arrays(pa.array(own[words.text[first]], pa.int32()), pa.array(names, pa.string()))
        yield _words(found.view(np.int64), lang.cast(pa.string()), _strings(data, words.begins[first], words.ends[first]), n)


def _words(word: np.ndarray, lang, text, n: np.ndarray, null: bool = False) -> pa.RecordBatch:
    columns = [pa.array(word, mask=np.full(len(word), null)), pa.array(lang, pa.string()), pa.array(text, pa.string()), pa.array(n, pa.int64())]
    return pa.RecordBatch.from_arrays(columns, ["word", "lang", "text", "n"])


def _may_be_frequent(filters: tuple[np.ndarray, np.ndarray], prints: np.ndarray) -> np.ndarray:
    """Flags of ``prints`` that pass both filters, which look at different bits: few rare ones do."""
    lower, upper = filters
    return may_hold(lower, prints) & may_hold(upper, prints >> np.uint64(32))


def _marks(words: Words) -> np.ndarray:
    """For each word a number from 1 to 65,536 that depends on the words of its text alone."""
    total = np.concatenate((np.zeros(1, np.uint64), np.cumsum(words.hashes, dtype=np.uint64)))
    marks = mixed(total[words.bounds[1:]] - total[words.bounds[:-1]]) & np.uint64(0xFFFF)
    return marks[words.text] + np.uint64(1)


class _Held:
    """Phrases counted in a task until they are too many different ones.

    A row is the number of a phrase and further columns, of which the smallest
    values stay.  Repeats are added up here, so a phrase is handed on once for
    many occurrences and not again with every run of texts.
    """

    def __init__(self, names: list[str]) -> None:
        self.names = names
        self._clear()

    def _clear(self) -> None:
        self.rows, self.n = np.zeros((0, len(self.names)), np.uint64), np.zeros(0, np.int64)
        self.fresh, self.waiting = [], 0

    def add(self, *columns: np.ndarray) -> bool:
        """Count one row per phrase; true if it is time to hand the counts on."""
        self.fresh.append(np.stack(columns, axis=1))
        self.waiting += len(columns[0])
        if self.waiting >= HELD // 2:
            self._merge()
        return len(self.rows) >= HELD // 2

    def _merge(self) -> None:
        rows = np.concatenate([self.rows, *self.fresh])
        n = np.concatenate([self.n, np.ones(self.waiting, np.int64)])
        self.fresh, self.waiting = [], 0
        if len(rows):
            order = np.argsort(rows[:, 0])
            rows = rows[order]
            new = np.flatnonzero(np.concatenate(([True], rows[1:, 0] != rows[:-1, 0])))
            self.rows, self.n = np.minimum.reduceat(rows, new, axis=0), np.add.reduceat(n[order], new)

    def take(self) -> pa.RecordBatch:
        """The rows so far with their counts n; a zero is a null.  Counting starts anew."""
        self._merge()
        columns = [pa.array(c.view(np.int64), mask=c == 0) for c in np.ascontiguousarray(self.rows.T)]
        batch = pa.RecordBatch.from_arrays([*columns, pa.array(self.n)], [*self.names, "n"])
        self._clear()
        return batch


def _count_runs(batches, size: int, shorter: tuple[np.ndarray, np.ndarray] | None):
    """(print, mark, n): runs of ``size`` words, each as one number, whose shorter runs may both be frequent.

    mark is the smallest of the texts that hold the run.
    """
    held = _Held(["print", "mark"])
    for _, words, pieces, _, _ in _spoken(batches):
        prints = shingle_hashes(words.hashes, size)
        marks = _marks(words)[: len(prints)]
        if shorter is not None and len(prints):
            known = _may_be_frequent(shorter, shingle_hashes(words.hashes, size - 1))
            kept = (pieces[size - 1 :] == pieces[: len(prints)]) & known[1:] & known[:-1]
            prints, marks = prints[kept], marks[kept]
        if held.add(prints, marks):
            yield held.take()
    yield held.take()


def _spell_phrases(batches, marked: dict[int, tuple[np.ndarray, np.ndarray]]):
    """(print, w1, ..., n): the words of phrases whose number and mark pass the filter of their size."""
    held = _Held(["print", *_COLUMNS])
    for _, words, pieces, _, _ in _spoken(batches):
        marks, full = _marks(words), False
        for size, known in marked.items():
            prints = shingle_hashes(words.hashes, size)
            kept = _may_be_frequent(known, _marked(prints, marks[: len(prints)]))
            at = np.flatnonzero(kept & (pieces[size - 1 :] == pieces[: len(prints)]))
            spelled = [words.hashes[at + k] if k < size else np.zeros(len(at), np.uint64) for k in range(LONGEST)]
            full = held.add(prints[at], *spelled)
        if full:
            yield held.take()
    yield held.take()


def _marked(prints, marks):
    """One number for a phrase and a mark, from arrays or columns; the mark changes both halves."""
    if isinstance(prints, Column):
        return prints.bitwiseXOR(marks).bitwiseXOR(F.shiftleft(marks, 32))
    return prints ^ marks ^ (marks << np.uint64(32))


def _with_parts(phrases: DataFrame, words: list[str], counts: str) -> DataFrame:
    """``phrases`` in the order of ``words``, with the counts of what each begins with and its best extension.

    ``counts`` names the new columns: counts1, counts2, ... by length, and
    counts_longer.  The phrases that begin with the same word are one stream.
    """
    phrases = phrases.repartition(words[0])
    stream = Window.partitionBy(words[0]).orderBy(*words).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    size, n = F.col("size"), F.col("n")
    parts = [F.last(F.when(size == k, n), ignorenulls=True).over(stream).alias(f"{counts}{k}") for k in range(1, LONGEST)]
    longer = F.lit(None).cast("long")
    for k in range(2, LONGEST):
        longer = F.when(size == k, F.max(F.when(size == k + 1, n)).over(Window.partitionBy(*words[:k]))).otherwise(longer)
    return phrases.select("*", *parts, longer.alias(f"{counts}_longer"))


def _cut(k: int) -> Column:
    """The score of a phrase cut after ``k`` words, with its parts; null where the phrase is too short."""
    left = F.col(f"prefix{k}")
    right = F.coalesce(*[F.when(F.col("size") == k + rest, F.col(f"suffix{rest}")) for rest in range(1, LONGEST - k + 1)])
    # Decimals, as the product may pass 64 bits.
    score = F.call_function("div", F.lit(SCALE).cast("decimal(10, 0)") * F.col("n").cast("decimal(20, 0)"), (left + right).cast("decimal(20, 0)"))
    return F.when(F.col("size") > k, F.struct(score.alias("score"), F.lit(k).alias("k"), left.alias("l"), right.alias("r")))


def count_phrases(docs: DataFrame, least: int = LEAST) -> tuple[DataFrame, DataFrame]:
    """Words (word, lang, text, n) and phrases (w1 to w4, size, n) of ``docs`` (text, lang) with ``least`` occurrences.

    Phrases of one word are among the phrases.  A row of the words without a
    word counts all words of its language.
    """
    texts = docs.select(F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"), F.coalesce("lang", F.lit(NO_LANGUAGE)).alias("lang"))

    def filters(keys: DataFrame, key: Column) -> tuple[np.ndarray, np.ndarray]:
        keys = keys.select(key.alias("lower"), F.shiftrightunsigned(key, 32).alias("upper"))
        return key_filter(keys, "lower", FILTER_BITS), key_filter(keys, "upper", FILTER_BITS)

    def frequent(size: int, shorter: tuple[np.ndarray, np.ndarray] | None) -> DataFrame:
        runs = texts.mapInArrow(lambda batches: _count_runs(batches, size, shorter), "print bigint, mark bigint, n bigint")
        runs = runs.groupBy("print").agg(F.min("mark").alias("mark"), F.sum("n").alias("n")).where(F.col("n") >= least)
        return stored(runs, f"frequent-runs-of-{size}")

    known = last = filters(frequent(1, None), F.col("print"))
    runs, marked = [], {}
    for size in range(2, LONGEST + 1):
        runs.append(frequent(size, last))
        last = filters(runs[-1], F.col("print"))
        marked[size] = filters(runs[-1], _marked(F.col("print"), F.col("mark")))
    words = texts.mapInArrow(lambda batches: _count_words(batches, known), _TYPES).groupBy("word", "lang", "text").agg(F.sum("n").alias("n"))
    words = stored(words.where(F.col("word").isNull() | (F.col("n") >= least)), "words")
    schema = ", ".join(f"{c} bigint" for c in ["print", *_COLUMNS, "n"])
    spelled = texts.mapInArrow(lambda batches: _spell_phrases(batches, marked), schema).drop("n")
    counted = reduce(DataFrame.unionByName, runs).select("print", "n")
    phrases = spelled.groupBy("print").agg(*[F.min(c).alias(c) for c in _COLUMNS]).join(counted, "print").drop("print")
    single = words.where("word is not null").select(F.col("word").alias("w1"), *[F.lit(None).cast("long").alias(c) for c in _COLUMNS[1:]], "n")
    size = sum((F.col(c).isNotNull().cast("int") for c in _COLUMNS[1:]), F.lit(1))
    return words, stored(phrases.unionByName(single).withColumn("size", size), "phrases")


def find_collocations(docs: DataFrame, top: int, least: int = LEAST) -> DataFrame:
    """The ``top`` phrases of two to four words of each language of ``docs`` (text, lang).

    Words are what spaces and tabs separate, with A-Z as a-z, and phrases never
    cross one of the marks ``. , ; : ! ?`` or a line break.  A phrase with a
    occurrences is cut into a beginning with l and an ending with r; its score
    is the integer part of ``SCALE`` * a / (l + r), for the cut with the lowest
    score (of equals the first).  Phrases with fewer than ``least`` occurrences
    have none, and a phrase goes if one that contains it is nearly as frequent
    (``COVERED``).

    Columns: lang, rank (from 1 on; ties by a, then by phrase), phrase, a, l, r,
    n (words of the language) and score.  A null language is ``und``; null and
    empty texts have no words.
    """
    words, phrases = count_phrases(docs, least)
    backwards = [f"e{i}" for i in range(1, LONGEST + 1)]
    reverse = [F.get(F.array(*_COLUMNS), F.col("size") - i).alias(e) for i, e in enumerate(backwards, 1)]
    phrases = _with_parts(phrases, _COLUMNS, "prefix").select("*", *reverse)
    phrases = _with_parts(phrases, backwards, "suffix").where("size > 1")
    longer = F.greatest("prefix_longer", "suffix_longer").cast("decimal(20, 0)")
    phrases = phrases.where(F.coalesce(100 * longer < COVERED * F.col("n").cast("decimal(20, 0)"), F.lit(True)))
    best = F.array_min(F.array_compact(F.array(*[_cut(k) for k in range(1, LONGEST)])))
    phrases = stored(phrases.select(*_COLUMNS, F.col("n").alias("a"), best.alias("best")), "scored-phrases")

    named = words.where("word is not null")
    for i, column in enumerate(_COLUMNS):
        own = named.select(F.col("word").alias(column), F.col("text").alias(f"t{i}"), *(["lang"] if i == 0 else []))
        phrases = phrases.join(own, column, "inner" if i == 0 else "left")
    phrase = F.concat_ws(" ", *[f"t{i}" for i in range(LONGEST)])
    found = phrases.select("lang", phrase.alias("phrase"), "a", "best.l", "best.r", "best.score")
    for part in (["lang", F.pmod(F.xxhash64("phrase"), F.lit(PARTS))], ["lang"]):
        order = Window.partitionBy(*part).orderBy(F.desc("score"), F.desc("a"), "phrase")
        found = found.withColumn("rank", F.row_number().over(order).cast("long")).where(F.col("rank") <= top)
    totals = words.where("word is null").select("lang", "n")
    return found.join(totals, "lang").select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
