"""Shared benchmark passages equal those of a word-by-word search."""

import random
import re

from ledgerspan.llm.decontamination import find_contamination


def _words(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").lower())


def _by_search(docs, items):
    windows = {}
    for item, text in items:
        words = _words(text)
        for k in range(max(1, len(words) - 9) if words else 0):
            windows.setdefault(tuple(words[k : k + 10]), set()).add(str(item))
    found = []
    for doc, text in docs:
        words, hit, shared = _words(text), set(), set()
        for window, owners in windows.items():
            for k in range(len(words) - len(window) + 1):
                if tuple(words[k : k + len(window)]) == window:
                    hit |= set(range(k, k + len(window)))
                    shared |= owners
        found.append((doc, len(words), len(hit), len(shared), sorted(shared)))
    return sorted(found, key=str)


def test_hits_equal_a_word_by_word_search(spark):
    rng = random.Random(5)
    some = lambda n: [f"w{rng.randrange(300)}" for _ in range(n)]
    long, short = [some(n) for n in (10, 11, 14, 40)], [some(n) for n in (1, 4, 9)]
    items = [(i, " ".join(w).upper()) for i, w in enumerate(long + short + [long[3][5:30]])] + [(98, None), (99, " ! ")]
    docs = []
    for i in range(60):
        source = rng.choice(long)
        start = rng.randrange(len(source) - 9)
        part = source[start : start + rng.choice([8, 9, 10, 11, 25])]
        docs.append((i, ", ".join(some(rng.randrange(20)) + part + some(rng.randrange(20)) + part)))
    docs += [(100, None), (101, ""), (102, " ".join(short[1])), (103, " ".join(long[0][:9]))]
    found = find_contamination(
        spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string")
    )
    assert sorted((tuple(r) for r in found.collect()), key=str) == _by_search(docs, items)


def test_odd_tables(spark):
    docs = spark.createDataFrame([(1, "a b c", 0), (1, "x y z", 0), (None, "x y z", 0)], "doc_id long, text string, row int")
    items = spark.createDataFrame([(7, "a b c"), (7, "a b c"), (None, "y z")], "item_id long, text string")
    found = sorted((tuple(r) for r in find_contamination(docs, items).collect()), key=str)
    assert found == [(1, 3, 2, 0, []), (1, 3, 3, 1, ["7"]), (None, 3, 2, 0, [])]
    assert find_contamination(docs.limit(0), items).collect() == []
    assert {r.n_hit for r in find_contamination(docs, items.limit(0)).collect()} == {0}
