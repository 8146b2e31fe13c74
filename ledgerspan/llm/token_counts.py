"""Token counts of the parts of a text, from encoding the whole text once.

Counting the tokens of each part by itself gives wrong sums, since tokens run
over the borders of parts.  Here a text is encoded once; the tokens of a
byte-level vocabulary cover its bytes without gaps, so their running lengths
are their spans.  Parts are then laid over those spans.  A token that crosses a
border counts by a rule:

``start``  for the part that holds its first byte;
``end``    for the part that holds its last byte;
``split``  for each part by its share of the token's bytes.

Whatever the rule, the counts of parts that tile a text add up to the text's.
"""

from __future__ import annotations

import base64
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: How texts are split before merges are applied; part of the vocabulary's definition.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

_PARTS = "array<struct<name:string,begin:bigint,end:bigint>>"


@lru_cache(maxsize=2)
def _encoding(ranks: bytes) -> tuple[tiktoken.Encoding, np.ndarray]:
    """The encoder, and the bytes of each token by id."""
    table = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines())}
    lengths = np.zeros(max(table.values()) + 1, dtype=np.int64)
    for token, rank in table.items():
        lengths[rank] = len(token)
    return tiktoken.Encoding("ranks", pat_str=PATTERN, mergeable_ranks=table, special_tokens={}), lengths


def _before(ends: np.ndarray, borders: np.ndarray, rule: str) -> np.ndarray:
    """How many tokens lie before each border (byte offset), given the tokens' ends."""
    if rule == "split":
        return np.interp(borders, np.concatenate(([0], ends)), np.arange(len(ends) + 1))
    if rule == "end":
        return np.searchsorted(ends, borders, side="right").astype(float)
    return np.searchsorted(np.concatenate(([0], ends[:-1])), borders, side="left").astype(float)


def joined_fields(separator: str = "\n", **fields: Column) -> tuple[Column, Column]:
    """One text made of several fields, and where each field lies in it.

    Null fields are empty.  The separator after a field belongs to the field.
    """
    texts = {name: F.coalesce(field.cast("string"), F.lit("")) for name, field in fields.items()}
    last, parts, begin = list(texts)[-1], [], F.lit(0).cast("bigint")
    pieces = [text if name == last else F.concat(text, F.lit(separator)) for name, text in texts.items()]
    for name, piece in zip(texts, pieces, strict=True):
        end = begin + F.char_length(piece)
        parts.append(F.struct(F.lit(name).alias("name"), begin.alias("begin"), end.alias("end")))
        begin = end
    return F.concat(*pieces), F.array(*parts)


def _counted(batches, ranks: bytes, rule: str):
    encoding, lengths = _encoding(ranks)
    for batch in batches:
        rows, owners = [], []
        for at, (text, parts) in enumerate(zip(batch.column("text"), batch.column("parts"), strict=True)):
            text, parts = text.as_py() or "", parts.as_py()
            data = np.frombuffer(text.encode(), np.uint8)
            ends = np.cumsum(lengths[encoding.encode_to_numpy(text, disallowed_special=())])
            starts = np.append(np.flatnonzero((data & 0xC0) != 0x80), len(data))  # byte offset of each character
            if parts is None:
                borders = np.concatenate(([0], np.flatnonzero(data == 10) + 1, [len(data)]))
                borders = borders[: len(borders) - (len(borders) > 2 and borders[-1] == borders[-2])]
                characters = np.searchsorted(starts, borders)
                names, begins, stops = [None] * (len(borders) - 1), characters[:-1], characters[1:]
            else:
                names = [p["name"] for p in parts]
                begins, stops = (np.array([p[side] for p in parts], dtype=np.int64).clip(0, len(starts) - 1) for side in ("begin", "end"))
            counts = _before(ends, starts[stops], rule) - _before(ends, starts[begins], rule)
            rows.append((names, begins, stops, counts))
            owners.append(np.full(len(names), at))
        if not rows:
            continue
        names, *numbers = zip(*rows, strict=True)
        begins, stops, counts = map(np.concatenate, numbers)
        part = np.concatenate([np.arange(len(n)) for n in names])
        yield pa.RecordBatch.from_arrays(
            [
                batch.column("doc_id").take(pa.array(np.concatenate(owners))),
                pa.array(part, pa.int32()),
                pa.array([name for own in names for name in own], pa.string()),
                pa.array(begins, pa.int64()),
                pa.array(stops, pa.int64()),
                pa.array(counts, pa.float64()),
            ],
            ["doc_id", "part", "name", "begin", "end", "n_tokens"],
        )


def count_tokens(docs: DataFrame, ranks: str, parts: Column | None = None, rule: str = "start") -> DataFrame:
    """Tokens of each part of each text of ``docs`` (doc_id, text).

    ``ranks`` is the path of a byte-level vocabulary in the tiktoken format,
    read by Spark.  ``parts`` gives spans in characters as an array of (name,
    begin, end); without it, or where it is null, the parts are the lines, each
    with its line break.  A null or empty text has one empty line.  Spans
    outside the text are cut to it.

    Returns doc_id, part (number from 0), name, begin, end, n_tokens (double).
    """
    if rule not in ("start", "end", "split"):
        raise ValueError(f"unknown rule for tokens that cross a border: {rule!r}")
    spark = docs.sparkSession
    vocabulary = spark.read.format("binaryFile").load(ranks).select("content").first()[0]
    shared = spark.sparkContext.broadcast(bytes(vocabulary))
    parts = F.lit(None) if parts is None else parts
    narrow = docs.select("doc_id", F.col("text").cast("string").alias("text"), parts.cast(_PARTS).alias("parts"))
    key = narrow.schema["doc_id"].dataType.simpleString()
    return narrow.mapInArrow(
        lambda batches: _counted(batches, shared.value, rule),
        f"doc_id {key}, part int, name string, begin bigint, end bigint, n_tokens double",
    )
