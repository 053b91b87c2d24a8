"""Stages of the corpus pipeline on a few made-up documents."""

from __future__ import annotations

import os
import random

import numpy as np
import pytest

import corpus_pipeline
from corpus_pipeline import drop_common_lines, keep_good_documents, keep_one_near_duplicate, mix_sources
from geotrack.llm.line_dedup import LineIndex
from geotrack.llm.sentencepiece_codec import load_codec

COPIED = "\n".join(f"line {i} of a text with copies, number {i * i}" for i in range(9))


def documents(spark, texts):
    rows = [(i, t, "en", "web", len(t)) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")


def test_one_of_many_copies_is_left(spark):
    own = [f"Menu\nonly text {i} says {i * 7919} and {i * 104729}" for i in range(12)]
    docs = documents(spark, [COPIED] * 15 + own + ["Menu\n "])
    cleaned = drop_common_lines(spark, docs, "")
    found = {r.doc_id: (r.text, r.n_chars) for r in cleaned.collect()}
    wanted = [COPIED] * 15 + [t.removeprefix("Menu\n") for t in own] + ["Menu\n "]
    assert found == {i: (t, len(t)) for i, t in enumerate(wanted)}
    left = keep_one_near_duplicate(spark, cleaned, "").filter("text like 'line 0 %'")
    assert [r.doc_id for r in left.collect()] == [0]


def test_index_that_counts_copies_once_stays_as_it_is(spark):
    docs = documents(spark, [COPIED] * 3)
    with pytest.raises(ValueError):
        LineIndex.build(docs, 2, copies_once=True).delete(docs)


def prose(i: int) -> str:
    """Made-up words among common ones, different for every number."""
    draw = random.Random(i)
    common = "the of and to a in is that for it as was with be by on are this from or".split()
    own = lambda: "".join(draw.choices("abcdefghijklmnopqrstuvwxyz", k=7))
    return " ".join(draw.choice(common) if draw.random() < 0.5 else own() for _ in range(400)) + "."


def test_whole_pipeline(spark, tmp_path):
    texts = [prose(i) for i in range(30)] + [prose(3)] * 2 + ["too short", "", None]
    documents(spark, [t or "" for t in texts]).write.parquet(str(tmp_path / "documents.parquet"))
    docs = documents(spark, [t or "" for t in texts])
    good = keep_good_documents(spark, docs, "")
    assert {r.doc_id for r in good.collect()} == set(range(32))
    mixed = {r.doc_id: r.text for r in mix_sources(spark, keep_one_near_duplicate(spark, good, ""), "").collect()}
    assert sum(len(t.split()) for t in mixed.values()) == sum(len(prose(i).split()) for i in range(30))
    codec = load_codec(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    found = {r.doc_id: codec.decode(np.array(r.pieces)) for r in corpus_pipeline.run(spark, str(tmp_path)).collect()}
    assert found == mixed


def test_pipeline_on_an_empty_table(spark, tmp_path):
    documents(spark, []).write.parquet(str(tmp_path / "documents.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
