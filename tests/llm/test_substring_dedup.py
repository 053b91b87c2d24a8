"""Substring dedup against a plain search for repeated windows."""

from __future__ import annotations

import random

import pytest

from geotrack.llm.substring_dedup import COVERS, drop_repeated_passages

SCHEMA = "doc_id long, words string, text string, _pack int"


def plain(rows, window):
    last = float("inf")
    split = [(last if i is None else i, (t or "").split()) for i, t in rows]
    first = {}
    for i, w in split:
        for k in range(len(w) - window + 1):
            key = tuple(w[k:k + window])
            first[key] = min(first.get(key, last), i)
    out = []
    for i, w in split:
        gone = {k + j for k in range(len(w) - window + 1) if first[tuple(w[k:k + window])] < i for j in range(window)}
        out.append((None if i == last else i, " ".join(x for k, x in enumerate(w) if k not in gone), len(w), len(gone)))
    return sorted(out, key=str)


def cut(spark, rows, window):
    docs = spark.createDataFrame([(i, "x", t, 1) for i, t in rows], SCHEMA)
    found = drop_repeated_passages(docs, window)
    assert found.columns == ["doc_id", "text", "_pack", "words"]
    return sorted(((r.doc_id, r.text, r.words.n_words, r.words.n_removed) for r in found.collect()), key=str)


@pytest.mark.parametrize("period", COVERS)
def test_covers_hold_every_difference(period):
    assert {(a - b) % period for a in COVERS[period] for b in COVERS[period]} == set(range(period))


@pytest.mark.parametrize("window", [2, 13, 26])
def test_matches_plain_search(spark, window):
    rng = random.Random(window)
    source = [f"w{rng.randrange(4000)}" for _ in range(900)]
    rows = []
    for i in range(160):
        text = []
        while rng.random() < 0.8:
            at = rng.randrange(860)
            text += source[at:at + rng.choice([window - 1, window, window + 1, 40])] + [f"u{rng.random()}"] * rng.randrange(3)
        rows.append((rng.choice([i, i, i, 7, None]), rng.choice([" ", "\n", " \t"]).join(text)))
    rows += [(500, None), (501, ""), (502, "a " * 300), (1, "a " * 300), (503, "b " * 300)] + rows[:5]
    assert cut(spark, rows, window) == plain(rows, window)


def test_empty_table(spark):
    assert cut(spark, [], 13) == []
