"""Find benchmark passages in a corpus by winnowed fingerprints.

A text is contaminated where it repeats ``WINDOW`` consecutive words of a
benchmark item, or a whole item that is shorter than that.  Comparing all
windows would shuffle one row per word of the corpus.  Instead both sides keep
the smallest hash among every ``STRIDE`` neighbouring runs of ``GRAM`` words.
Since ``GRAM + STRIDE - 1 == WINDOW``, any shared window holds a run that both
sides keep, so the join on kept hashes meets every shared window; each meeting
is then extended word by word to the windows around it.

Null texts have no words and no hits.  Rows with equal or null keys stay rows
of their own.  Words are compared by 64-bit hashes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerspan.llm.key_filter import key_filter, may_hold
from ledgerspan.sources import stored
from ledgerspan.llm.text_arrays import ALPHANUMERIC, shingle_hashes, text_runs, words_of

WINDOW, GRAM = 10, 5
STRIDE = WINDOW - GRAM + 1

_MARKS = "array<struct<print:bigint,size:int,position:int,words:array<bigint>>>"
_MARKS_ARROW = pa.list_(
    pa.struct([("print", pa.int64()), ("size", pa.int32()), ("position", pa.int32()), ("words", pa.list_(pa.int64()))])
)


def _winnowed(grams: np.ndarray) -> np.ndarray:
    """Flags of the hashes that are smallest in a window of ``STRIDE``, ties included."""
    if len(grams) < STRIDE:
        return np.zeros(len(grams), dtype=bool)
    windows = len(grams) - STRIDE + 1
    least = grams[:windows].copy()
    for k in range(1, STRIDE):
        np.minimum(least, grams[k : k + windows], out=least)
    kept = np.zeros(len(grams), dtype=bool)
    for k in range(STRIDE):
        kept[k : k + windows] |= grams[k : k + windows] == least
    return kept


def _prints(words, sizes: list[int]) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(size, positions, hashes): winnowed runs for long spans, all runs of each shorter size.

    The texts lie end to end, so runs can cross from one to the next; those go.
    Windows that cross two texts keep a few more runs than needed, never fewer.
    """
    text = words.text
    for size in [0, *sizes]:
        span = size or GRAM
        grams = shingle_hashes(words.hashes, span)
        if not len(grams):
            continue
        kept = text[: len(grams)] == text[span - 1 :]
        if not size:
            kept &= _winnowed(grams)
        at = np.flatnonzero(kept)
        yield size, at, grams[at]


def _marks(batches, key: str, sizes: list[int] | None, bits: np.ndarray | None):
    """Per row the fingerprints that may match, each with the words around it.

    ``sizes`` None: a benchmark, whose short items are marked whole.
    """
    for batch in batches:
        for texts in text_runs(batch.column("text")):
            words = words_of(texts, ALPHANUMERIC)
            counts = np.diff(words.bounds)
            short = sorted(set(counts[(counts > 0) & (counts < WINDOW)].tolist())) if sizes is None else sizes
            found = []
            for size, at, prints in _prints(words, short):
                if sizes is None:
                    kept = counts[words.text[at]] == size if size else counts[words.text[at]] >= WINDOW
                    at, prints = at[kept], prints[kept]
                if bits is not None:
                    kept = may_hold(bits, prints)
                    at, prints = at[kept], prints[kept]
                found += [(int(words.text[a]), size, int(a), int(p)) for a, p in zip(at, prints.view(np.int64), strict=True)]
            lists: list[list] = [[] for _ in range(len(texts))]
            hashes = words.hashes.view(np.int64)
            for row, size, at, mark in found:
                low, high = int(words.bounds[row]), int(words.bounds[row + 1])
                before, after = (0, size) if size else (STRIDE - 1, WINDOW)
                around = [int(hashes[i]) if low <= i < high else None for i in range(at - before, at + after)]
                lists[row].append({"print": mark, "size": size, "position": at - low, "words": around})
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(key).slice(texts.first, len(texts)),
                    pa.array(counts, pa.int64()),
                    pa.array(lists, _MARKS_ARROW),
                ],
                [key, "n_words", "marks"],
            )


def _marked(df: DataFrame, key: str, sizes: list[int] | None, bits: np.ndarray | None) -> DataFrame:
    narrow = df.select(key, F.col("text").cast("string").alias("text"))
    schema = f"{key} {narrow.schema[key].dataType.simpleString()}, n_words bigint, marks {_MARKS}"
    return narrow.mapInArrow(lambda batches: _marks(batches, key, sizes, bits), schema)


def _shared_spans(mine: Column, theirs: Column, size: Column, position: Column) -> Column:
    """Starts, within the text, of the windows around a common fingerprint whose words all agree."""
    whole = F.when(mine == theirs, F.array(position)).otherwise(F.array().cast("array<int>"))
    shifts = F.filter(
        F.sequence(F.lit(1), F.lit(STRIDE)),
        lambda s: F.slice(mine, s, WINDOW) == F.slice(theirs, s, WINDOW),
    )
    # A window that runs over the end of either text holds a null and never counts.
    inside = F.filter(shifts, lambda s: ~F.exists(F.slice(mine, s, WINDOW), lambda w: w.isNull()))
    return F.when(size > 0, whole).otherwise(F.transform(inside, lambda s: (position + s - STRIDE).cast("int")))


def find_contamination(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """One row per row of ``docs`` (doc_id, text) with what it shares with ``benchmark`` (item_id, text).

    Columns: doc_id, n_words, n_hit (words inside a shared window), n_items
    (items with a shared window), items (their ids as text, sorted).  An item
    without an id counts towards n_hit only.
    """
    prints = stored(_marked(benchmark, "item_id", None, None).select("item_id", F.explode("marks").alias("mark")), "benchmark-prints")
    prints = prints.select("item_id", "mark.*")
    # Nine sizes at most.
    sizes = sorted(r[0] for r in prints.where("size > 0").select("size").distinct().collect())
    bits = key_filter(prints, "print")

    marked = stored(_marked(docs, "doc_id", sizes, bits).withColumn("row", F.monotonically_increasing_id()), "document-prints")
    mine = marked.select("row", F.explode("marks").alias("mark")).select("row", "mark.*")
    met = mine.join(prints.withColumnsRenamed({"position": "item_position", "words": "item_words"}), ["print", "size"])
    spans = stored(
        met.select(
            "row",
            "item_id",
            F.when(F.col("size") > 0, F.col("size")).otherwise(WINDOW).alias("length"),
            F.explode(_shared_spans(F.col("words"), F.col("item_words"), F.col("size"), F.col("position"))).alias("start"),
        ).distinct(),
        "shared-spans",
    )
    items = (
        spans.select("row", "item_id")
        .distinct()
        .groupBy("row")
        .agg(F.count("item_id").alias("n_items"), F.array_sort(F.collect_list(F.col("item_id").cast("string"))).alias("items"))
    )
    # Words in the union of the spans: each span adds what lies beyond all earlier ones.
    ends = spans.groupBy("row", "start").agg((F.col("start") + F.max("length")).alias("end"))
    before = Window.partitionBy("row").orderBy("start").rowsBetween(Window.unboundedPreceding, -1)
    reached = F.greatest("start", F.coalesce(F.max("end").over(before), F.lit(0)))
    hit = (
        ends.select("row", F.greatest(F.lit(0), F.col("end") - reached).alias("new"))
        .groupBy("row")
        .agg(F.sum("new").cast("long").alias("n_hit"))
    )
    none = F.array().cast("array<string>")
    return (
        marked.select("row", "doc_id", "n_words")
        .join(hit.join(items, "row"), "row", "left")
        .select(
            "doc_id",
            "n_words",
            F.coalesce("n_hit", F.lit(0)).alias("n_hit"),
            F.coalesce("n_items", F.lit(0)).alias("n_items"),
            F.coalesce("items", none).alias("items"),
        )
    )
