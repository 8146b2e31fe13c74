"""Words and shingles found on whole Arrow buffers equal those found text by text."""

import re

import pyarrow as pa

from ledgerspan.llm.text_arrays import ALPHANUMERIC, SPACED, shingle_sets, text_runs, words_of

TEXTS = ["One two  three four FIVE six", "", None, "été\tÜBER straße", "one two three four five", "...", "x"]


def _expected(text, pattern):
    return re.findall(pattern, re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def test_words_and_shingles_match_a_plain_search():
    for table, pattern in ((SPACED, r"[^\x20\x09-\x0D]+"), (ALPHANUMERIC, r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")):
        seen = {}
        for limit in (1, 20, 1 << 20):
            for texts in text_runs(pa.array(TEXTS), limit):
                words = words_of(texts, table)
                sets = shingle_sets(words, 5)
                for i in range(len(texts)):
                    wanted = _expected(TEXTS[texts.first + i], pattern)
                    found = words.hashes[words.bounds[i] : words.bounds[i + 1]].tolist()
                    assert len(found) == len(wanted)
                    assert all(seen.setdefault(w, h) == h for w, h in zip(wanted, found, strict=True))
                    runs = {tuple(wanted[k : k + 5]) for k in range(max(1, len(wanted) - 4))} if wanted else set()
                    assert len(sets[i]) == len(runs)
        assert len(set(seen.values())) == len(seen)
