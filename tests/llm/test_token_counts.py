"""Counts of parts add up to those of whole texts, and follow the rule at borders."""

import base64
import os

import pytest
import tiktoken
from pyspark.sql import functions as F

from ledgerspan.llm.token_counts import PATTERN, count_tokens, joined_fields

TEXTS = [(1, "First line.\n\nThird line, ünïcödé 漢字!\n"), (2, None), (3, ""), (4, "no break"), (None, "a\nb")]


@pytest.fixture(scope="module")
def ranks():
    return f"{os.environ['TOKENIZER_DIR']}/byte_bpe_50k.tiktoken"


def test_parts_add_up_to_the_whole(spark, ranks):
    docs = spark.createDataFrame(TEXTS, "doc_id long, text string")
    whole = F.array(F.struct(F.lit("all").alias("name"), F.lit(0).alias("begin"), F.lit(1000).alias("end")))
    wanted = {r.doc_id: r.n_tokens for r in count_tokens(docs, ranks, whole).collect()}
    assert wanted[1] > 10 and wanted[2] == wanted[3] == 0
    for rule in ("start", "end", "split"):
        rows = count_tokens(docs, ranks, rule=rule).collect()
        for doc, text in TEXTS:
            own = sorted((r for r in rows if r.doc_id == doc), key=lambda r: r.part)
            assert sum(r.n_tokens for r in own) == pytest.approx(wanted[doc])
            lines = [(text or "")[r.begin : r.end] for r in own]
            assert lines == ((text or "").splitlines(keepends=True) or [""])


def _byte_by_byte(text, encoding, rule):
    """Tokens of each line, from looking up the line of every byte."""
    lines = [line + "\n" for line in text.split("\n")]
    lines[-1] = lines[-1][:-1]
    if len(lines) > 1 and not lines[-1]:
        lines.pop()
    owner = [i for i, line in enumerate(lines) for _ in line.encode()]
    counts, at = [0.0] * len(lines), 0
    for token in encoding.encode(text, disallowed_special=()):
        size = len(encoding.decode_single_token_bytes(token))
        own = owner[at : at + size]
        for line in {"start": own[:1], "end": own[-1:], "split": own}[rule]:
            counts[line] += 1 / size if rule == "split" else 1
        at += size
    return counts


def test_same_as_byte_by_byte(spark, ranks, small_dir):
    with open(ranks, "rb") as file:
        table = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, file)}
    encoding = tiktoken.Encoding("test", pat_str=PATTERN, mergeable_ranks=table, special_tokens={})
    docs = spark.read.parquet(f"{small_dir}/documents.parquet").select("doc_id", "text")
    odd = [(-1, "\n\n\n  \n x"), (-2, "漢字\r\n\t\n"), (-3, "long wörds \n\n" * 30_000)]
    docs = docs.unionByName(spark.createDataFrame(odd, docs.schema))
    texts = {r.doc_id: r.text or "" for r in docs.collect()}
    for rule in ("start", "end", "split"):
        found = {}
        for r in count_tokens(docs, ranks, rule=rule).orderBy("doc_id", "part").collect():
            found.setdefault(r.doc_id, []).append(r.n_tokens)
        assert found.keys() == texts.keys()
        for doc, text in texts.items():
            assert found[doc] == pytest.approx(_byte_by_byte(text, encoding, rule)), (doc, rule)


def test_a_token_across_a_border_follows_the_rule(spark, ranks):
    docs = spark.createDataFrame([(1, "the")], "doc_id long, text string")  # one token
    parts = F.expr("array(named_struct('name', 'a', 'begin', 0, 'end', 1), named_struct('name', 'b', 'begin', 1, 'end', 3))")
    shares = {rule: [r.n_tokens for r in count_tokens(docs, ranks, parts, rule).orderBy("part").collect()] for rule in ("start", "end", "split")}
    assert shares == {"start": [1, 0], "end": [0, 1], "split": [pytest.approx(1 / 3), pytest.approx(2 / 3)]}
    with pytest.raises(ValueError):
        count_tokens(docs, ranks, rule="middle")


def test_fields(spark, ranks):
    rows = spark.createDataFrame([(1, "Title", "Some body"), (2, None, "x")], "doc_id long, title string, body string")
    text, parts = joined_fields(title=F.col("title"), body=F.col("body"))
    found = count_tokens(rows.select("doc_id", text.alias("text"), parts.alias("parts")), ranks, F.col("parts"))
    assert [(r.doc_id, r.name, r.begin, r.end) for r in found.orderBy("doc_id", "part").collect()] == [
        (1, "title", 0, 6),
        (1, "body", 6, 15),
        (2, "title", 0, 1),
        (2, "body", 1, 2),
    ]
    assert count_tokens(rows.select("doc_id", text.alias("text")).limit(0), ranks).collect() == []
