"""Encode and decode with a SentencePiece model on the Tokenizers library.

The model file is a protobuf.  Its normaliser, word marker, scores and byte
fallback are rebuilt as a Tokenizers pipeline, which encodes a batch of texts
on several threads.  Both kinds of model are supported: unigram, whose pieces
carry log probabilities, and byte-pair encoding, whose scores order the merges.
Every text can be checked against the SentencePiece library itself.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor, sentencepiece_model_pb2
from tokenizers import Regex, Tokenizer, models, normalizers, pre_tokenizers

MARK = "▁"
_NORMAL, _UNKNOWN, _CONTROL, _USER, _BYTE = 1, 2, 3, 4, 6
_UNIGRAM, _BPE = 1, 2
#: Texts are encoded in runs of about so many characters, which bounds what a task holds.
RUN_CHARS = 1 << 19


class Codec:
    """A SentencePiece model as a Tokenizers pipeline."""

    def __init__(self, model: bytes) -> None:
        proto = sentencepiece_model_pb2.ModelProto()
        proto.ParseFromString(model)
        self._marks_start = proto.normalizer_spec.add_dummy_prefix
        self._tokenizer = Tokenizer(_model(proto))
        self._tokenizer.normalizer = _normalizer(proto.normalizer_spec)
        inner = any(MARK in p.piece.lstrip(MARK) for p in proto.pieces)
        if not inner:  # no piece runs over the start of a word, so words can be encoded one by one
            self._tokenizer.pre_tokenizer = pre_tokenizers.Split(Regex(f"{MARK}+[^{MARK}]*"), "isolated")
        added = [p.piece for p in proto.pieces if p.type == _USER]
        if added:
            self._tokenizer.add_tokens(added)
        self._bytes = [
            bytes([int(p.piece[3:-1], 16)])
            if p.type == _BYTE
            else b""
            if p.type == _CONTROL
            else p.piece.replace(MARK, " ").encode()
            for p in proto.pieces
        ]
        self._bytes[proto.trainer_spec.unk_id] = proto.trainer_spec.unk_surface.encode()
        self._original = SentencePieceProcessor(model_proto=model)

    def encode(self, texts: list[str]) -> list[list[int]]:
        return [e.ids for e in self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def decode(self, ids: list[int]) -> str:
        """The text of ``ids``: the normalised text that was encoded."""
        text = b"".join(map(self._bytes.__getitem__, ids))
        if self._marks_start and text[:1] == b" ":
            text = text[1:]
        return text.decode("utf-8", "replace")

    def original(self, texts: list[str]) -> list[list[int]]:
        """What the SentencePiece library makes of the same texts."""
        return self._original.encode(texts, num_threads=1)


def _model(proto) -> models.Model:
    pieces, spec = proto.pieces, proto.trainer_spec
    if spec.model_type == _UNIGRAM:
        # Control pieces keep their ids but must not match text.
        names = [f"\x00{i}" if p.type in (_CONTROL, _UNKNOWN) else p.piece for i, p in enumerate(pieces)]
        scores = [(name, p.score) for name, p in zip(names, pieces, strict=True)]
        return models.Unigram(scores, spec.unk_id, spec.byte_fallback)
    if spec.model_type != _BPE:
        raise ValueError(f"SentencePiece models of type {spec.model_type} are not supported")
    ids = {p.piece: i for i, p in enumerate(pieces)}
    score = {p.piece: p.score for p in pieces if p.type == _NORMAL}
    merges = [
        (piece[:k], piece[k:])
        for piece in sorted(score, key=lambda p: -score[p])
        for k in range(1, len(piece))
        if piece[:k] in score and piece[k:] in score
    ]
    unknown = pieces[spec.unk_id].piece
    return models.BPE(ids, merges, unk_token=unknown, fuse_unk=True, byte_fallback=spec.byte_fallback)


def _normalizer(spec) -> normalizers.Normalizer:
    steps = [normalizers.Precompiled(spec.precompiled_charsmap)] if spec.precompiled_charsmap else []
    if spec.remove_extra_whitespaces:
        steps += [normalizers.Strip(), normalizers.Replace(Regex(" {2,}"), " ")]
    if spec.add_dummy_prefix:
        steps.append(normalizers.Prepend(MARK))
    return normalizers.Sequence([*steps, normalizers.Replace(" ", MARK)])


@lru_cache(maxsize=2)
def _codec(model: bytes) -> Codec:
    return Codec(model)


def _runs(texts: list[str]) -> Iterator[tuple[int, list[str]]]:
    first, size = 0, 0
    for i, text in enumerate(texts):
        size += len(text)
        if size >= RUN_CHARS:
            yield first, texts[first : i + 1]
            first, size = i + 1, 0
    if first < len(texts):
        yield first, texts[first:]


def _encoded(batches, model: bytes, threads: int, verify: bool):
    os.environ.setdefault("RAYON_NUM_THREADS", str(threads))
    os.environ["TOKENIZERS_PARALLELISM"] = "true"
    codec = _codec(model)
    for batch in batches:
        for first, texts in _runs([t or "" for t in batch.column("text").to_pylist()]):
            ids = codec.encode(texts)
            lengths = np.array([len(i) for i in ids])
            same = [a == b for a, b in zip(ids, codec.original(texts), strict=True)] if verify else [None] * len(ids)
            flat = np.fromiter((i for own in ids for i in own), np.int32, int(lengths.sum()))
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("key").slice(first, len(texts)),
                    pa.ListArray.from_arrays(pa.array(np.concatenate(([0], np.cumsum(lengths))), pa.int32()), pa.array(flat)),
                    pa.array([codec.decode(i) for i in ids], pa.string()),
                    pa.array(same, pa.bool_()),
                ],
                ["key", "ids", "decoded", "same_as_sentencepiece"],
            )


def encode_and_decode(
    df: DataFrame, model: str, key: str = "doc_id", text: str = "text", threads: int = 2, verify: bool = True
) -> DataFrame:
    """(key, ids, decoded, same_as_sentencepiece) for each row of ``df``.

    ``model`` is the path of a SentencePiece model, read by Spark.  ``decoded``
    is the text of the ids.  ``verify`` encodes every text with the SentencePiece
    library too and says whether the ids agree; without it that column is null.
    A null or empty text has no ids and decodes to an empty one.
    """
    spark = df.sparkSession
    content = spark.read.format("binaryFile").load(model).select("content").first()[0]
    shared = spark.sparkContext.broadcast(bytes(content))
    narrow = df.select(F.col(key).alias("key"), F.col(text).cast("string").alias("text"))
    schema = f"key {narrow.schema['key'].dataType.simpleString()}, ids array<int>, decoded string, same_as_sentencepiece boolean"
    return narrow.mapInArrow(lambda batches: _encoded(batches, shared.value, threads, verify), schema).withColumnRenamed("key", key)
