"""Ids equal those of the SentencePiece library and decode to the text."""

import os

from sentencepiece import sentencepiece_model_pb2

from ledgerspan.llm.sentencepiece_codec import Codec, encode_and_decode

TEXTS = ["Hello world", " two  spaces   three ", "line\nbreak\ttab", "漢字 😀 é", "<s> </s> <unk> <0x0A>", "a" * 3000, "▁mark ▁▁", "", "x y", "\u0000"]


def _model() -> str:
    return f"{os.environ['TOKENIZER_DIR']}/piece_bpe_32k.model"


def test_same_ids_and_texts(spark):
    rows = [(i, t) for i, t in enumerate(TEXTS)] + [(99, None), (None, "again"), (None, "again")]
    found = encode_and_decode(spark.createDataFrame(rows, "doc_id long, text string"), _model()).collect()
    assert len(found) == len(rows) and all(r.same_as_sentencepiece for r in found)
    texts = {r.doc_id: r.decoded for r in found}
    for i, text in rows:
        assert texts[i] == (text or "").replace("▁", " ")
    assert encode_and_decode(spark.createDataFrame(rows, "doc_id long, text string").limit(0), _model()).collect() == []


def test_unigram_model_with_normaliser():
    """A small unigram model, made up here: pieces with scores, byte fallback and trimmed white space."""
    model = sentencepiece_model_pb2.ModelProto()
    kinds = [("<unk>", 0, 2), ("<s>", 0, 3), ("</s>", 0, 3), *((f"<0x{b:02X}>", -20, 6) for b in range(256))]
    words = [("▁", -3), ("▁the", -2), ("▁cat", -4), ("s", -3.5), ("t", -5), ("h", -5), ("e", -4.5), ("▁t", -4), ("he", -3), ("c", -6), ("a", -5)]
    for piece, score, kind in kinds + [(w, s, 1) for w, s in words]:
        model.pieces.add(piece=piece, score=score, type=kind)
    model.trainer_spec.model_type, model.trainer_spec.byte_fallback = 1, True
    model.normalizer_spec.add_dummy_prefix = model.normalizer_spec.remove_extra_whitespaces = True
    codec, texts = Codec(model.SerializeToString()), ["the cats", "  the   cat ", "hat é", "<s>"]
    ids = codec.encode(texts)
    assert ids == codec.original(texts)
    assert [codec.decode(i) for i in ids] == ["the cats", "the cat", "hat é", "<s>"]
