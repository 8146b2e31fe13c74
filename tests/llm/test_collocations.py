"""Phrases against counts of every phrase in a dictionary."""

from __future__ import annotations

import re
from collections import Counter, defaultdict

import pytest

from ledgerspan.llm.collocations import find_collocations

COLUMNS = ["lang", "rank", "phrase", "a", "l", "r", "n", "score"]
_LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def _expected(rows, top, least):
    counts, totals = defaultdict(Counter), Counter()
    for text, lang in rows:
        lang = "und" if lang is None else lang
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", (text or "").translate(_LOWER)):
            words = tuple(re.findall(r"[^\x20\x09]+", piece))
            totals[lang] += len(words)
            for size in range(1, 5):
                counts[lang].update(words[i : i + size] for i in range(len(words) - size + 1))
    found = []
    for lang, f in counts.items():
        candidates = {p: a for p, a in f.items() if len(p) > 1 and a >= least}
        covered = set()
        for longer, a in candidates.items():
            for size in range(2, len(longer)):
                parts = (longer[i : i + size] for i in range(len(longer) - size + 1))
                covered.update(p for p in parts if 100 * a >= 80 * f[p])
        ranked = []
        for phrase, a in candidates.items():
            if phrase not in covered:
                cuts = [(2_000_000 * a // (f[phrase[:k]] + f[phrase[k:]]), k) for k in range(1, len(phrase))]
                score, k = min(cuts)
                ranked.append((-score, -a, " ".join(phrase).encode(), a, f[phrase[:k]], f[phrase[k:]], score))
        for rank, (_, _, phrase, a, left, right, score) in enumerate(sorted(ranked)[:top], 1):
            found.append((lang, rank, phrase.decode(), a, left, right, totals[lang], score))
    return sorted(found)


@pytest.mark.parametrize("folder", ["odd", "sf0.001", "sf0.01"])
def test_phrases_of_documents(spark, data_root, folder):
    docs = spark.read.parquet(f"{data_root}/{folder}/documents.parquet")
    rows = [(r.text, r.lang) for r in docs.select("text", "lang").collect()]
    found = find_collocations(docs, 2000)
    assert found.columns == COLUMNS
    assert sorted(map(tuple, found.collect())) == _expected(rows, 2000, 30)


def test_odd_texts(spark):
    """Marks between words, repeated words, one very long text, words outside ASCII and the same words in two languages."""
    rows = [
        ("New York, new york. NEW\tYORK", "en"),
        ("new york new york new york", "xx"),
        ("la la la la la la la", "en"),
        ("Ünter Straße und ünter Straße", "de"),
        ("one two three four five " * 40_000, None),
        (None, "en"), ("", "en"), (" ,; \n", None), ("alone", "en"),
    ]
    docs = spark.createDataFrame([(*r, i) for i, r in enumerate(rows)], "text string, lang string, n int")
    for least, top in ((2, 50), (3, 2)):
        assert sorted(map(tuple, find_collocations(docs, top, least).collect())) == _expected(rows, top, least)
    assert find_collocations(docs.limit(0), 5).collect() == []
