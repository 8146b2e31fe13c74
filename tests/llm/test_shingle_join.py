"""Near-duplicate groups equal those of comparing all pairs."""

import random
import re
from itertools import combinations

from pyspark.sql import Row

from ledgerspan.llm import shingle_join
from ledgerspan.llm.shingle_join import near_duplicates

SCHEMA = "doc_id bigint, text string, node string"


def _set(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def _by_all_pairs(docs):
    sets, group = {i: _set(t) for i, t, _ in docs}, {i: i for i, _, _ in docs}
    for a, b in combinations(sets, 2):
        both = len(sets[a] & sets[b])
        if both and 100 * both >= 75 * len(sets[a] | sets[b]) and group[a] != group[b]:
            old, new = max(group[a], group[b]), min(group[a], group[b])
            group = {i: new if g == old else g for i, g in group.items()}
    return {(i, len(sets[i]), group[i]) for i in sets}


def _texts():
    rng = random.Random(3)
    word = lambda: f"w{rng.randrange(4000)}"
    passage = [word() for _ in range(60)]
    docs = []
    for size in (3, 8, 30, 120, 500):
        for _ in range(6):
            base = [word() for _ in range(size)]
            docs.append(base)
            for changes in (0, 1, 2, size // 30, size // 20):
                copy = list(base)
                for _ in range(changes):
                    copy[rng.randrange(size)] = word()
                docs.append(copy)
    docs += [passage + [word() for _ in range(n)] for n in (5, 10, 20, 100, 100)]
    rng.shuffle(docs)
    texts = [" ".join(d) for d in docs] + [None, "", "  \n", "the", "The", "a b c d", "a b c d"]
    return [(i, t, "x") for i, t in enumerate(texts, 10)]


def test_groups_equal_those_of_all_pairs(spark, monkeypatch):
    docs = _texts()
    for leaf in (512, 7):
        monkeypatch.setattr(shingle_join, "LEAF", leaf)
        found = near_duplicates(spark.createDataFrame(docs, SCHEMA).repartition(5))
        assert {tuple(r) for r in found.collect()} == _by_all_pairs(docs)


def test_odd_rows(spark):
    same = "one two three four five six"
    docs = spark.createDataFrame([(4, same, None), (4, same, None), (None, same, None), (9, None, None)], SCHEMA)
    found = sorted(near_duplicates(docs).collect(), key=str)
    row = Row("doc_id", "n_shingles", "component_id")
    assert found == sorted([row(4, 2, 4), row(4, 2, 4), row(None, 2, 4), row(9, 0, 9)], key=str)
    assert near_duplicates(docs.limit(0)).collect() == []
