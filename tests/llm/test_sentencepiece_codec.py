"""The numpy searches against SentencePiece's own engines, and exact round trips."""

from __future__ import annotations

import os
import random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor, sentencepiece_model_pb2

from geotrack.llm.sentencepiece_codec import PieceCodec, decode_pieces, encode_pieces

TEXTS = ["", " ", "a", "Hello there, world!", "  two  spaces ", "tab\tand\nlines\n", "naïve café 東京 🙂", "x" * 300,
         "\x00", "<s> </s> <0x41> <unk>", "the theory of the thing " * 30]


@pytest.fixture(scope="module")
def model_file():
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


@pytest.fixture(scope="module")
def codec(model_file):
    return PieceCodec(model_file)


def random_texts():
    rng = random.Random(3)
    letters = "etaoin shrdlu,. ETAÉß\n"
    return TEXTS + ["".join(rng.choices(letters, k=rng.randrange(1, 120))) for _ in range(400)]


def test_equals_the_model(model_file, codec):
    """Many words of one length are merged together, single and long ones one by one; both ways are met here."""
    engine = SentencePieceProcessor(model_file=model_file)
    assert codec.encode(["engineer"])[0].tolist() == [engine.piece_to_id("▁engineer")]
    texts = random_texts() + [" ".join(random_texts()), "aab" * 2000, " " * 77 + "x", "engineering internationalisation"]
    for some in (texts, texts[::-1]):
        fresh = PieceCodec(model_file)
        for text, ids in zip(some, fresh.encode(some), strict=True):
            assert ids.tolist() == engine.encode(text), text[:200]
    words = [w for w in {"▁" + w for t in texts for w in t.split(" ")} if len(w) == 6]
    assert len(words) > 50 and (codec.merge(words) == codec.merge_few(words)).all()


def test_equals_the_unigram_engine(model_file, tmp_path):
    """The engine gets the same pieces and scores, with the model's type set to unigram.

    Scores of -1e9 are raised first: beside them the engine's 32-bit sums lose the differences between the others.
    """
    proto = sentencepiece_model_pb2.ModelProto()
    with open(model_file, "rb") as f:
        proto.ParseFromString(f.read())
    proto.trainer_spec.model_type = 1
    for piece in proto.pieces:
        piece.score = max(piece.score, -40_000)
    changed = tmp_path / "unigram.model"
    changed.write_bytes(proto.SerializeToString())
    engine, codec = SentencePieceProcessor(model_file=str(changed)), PieceCodec(str(changed))
    texts = random_texts()
    for text, ids in zip(texts, codec.encode(texts), strict=True):
        assert ids.tolist() == engine.encode(text), text


@settings(max_examples=200, deadline=None)
@given(st.text(st.characters(exclude_categories=["Cs"], exclude_characters="▁"), max_size=80))
def test_round_trip(codec, text):
    assert codec.decode(codec.encode([text])[0]) == text


def test_columns(spark, model_file):
    rows = [(i, t) for i, t in enumerate([*TEXTS, None, "y" * 50_000, "b▁c"])]
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("ids", encode_pieces("text", model_file))
    found = docs.withColumn("back", decode_pieces("ids", model_file)).orderBy("doc_id").collect()
    assert [r.back for r in found] == [*TEXTS, "", "y" * 50_000, "b c"]
    assert found[len(TEXTS)].ids == [] and docs.filter("doc_id < 0").count() == 0
