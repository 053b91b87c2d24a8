"""Fingerprints against the exact generalised Jaccard similarity."""

from __future__ import annotations

import random
from collections import Counter

from pyspark.sql import functions as F

from geotrack.llm.fingerprints import fingerprint_text, fingerprint_texts, likeness, word_counts

SCHEMA = "doc_id long, text string, samples int, term string"


def similarity(a: str, b: str) -> float:
    x, y = Counter(a.split()), Counter(b.split())
    return sum((x & y).values()) / sum((x | y).values())


def test_word_counts(spark):
    texts = ["a b a\nc  a", "", None, " \t", "x", "b b b"]
    rows = spark.createDataFrame([(i, t, 0, "") for i, t in enumerate(texts)], SCHEMA)
    found = rows.select("doc_id", word_counts(F.col("text")).alias("w")).collect()
    assert [sorted(w.n for w in r.w) for r in found] == [[1, 1, 3], [], [], [], [1], [3]]


def test_likeness_estimates_similarity(spark):
    rng = random.Random(8)
    rows, exact = [], {}
    for i in range(60):
        base = [f"w{min(rng.randrange(40), rng.randrange(40))}" for _ in range(200)]
        other = base[:rng.randrange(200)] + [f"v{rng.randrange(9)}" for _ in range(rng.randrange(200))]
        rows += [(i, " ".join(base), 0, "a"), (i, " ".join(other), 0, "b")]
        exact[i] = similarity(" ".join(base), " ".join(other))
    found = fingerprint_texts(spark.createDataFrame(rows, SCHEMA), "doc_id", "term", samples=64)
    pairs = found.filter("term = 'a'").alias("a").join(found.filter("term = 'b'").alias("b"), "doc_id")
    errors = [r.near - exact[r.doc_id] for r in pairs.select("doc_id", likeness(F.col("a.samples"), F.col("b.samples")).alias("near")).collect()]
    assert len(errors) == 60 and abs(sum(errors) / 60) < 0.03 and max(map(abs, errors)) < 0.25


def test_odd_rows(spark):
    rows = [(1, "a b", 0, "x"), (1, "a b", 0, "x"), (None, "a\tb", 0, "x"), (2, None, 0, "x"), (3, "", 0, "x"), (1, "c", 0, "x")]
    found = fingerprint_texts(spark.createDataFrame(rows, SCHEMA), "doc_id").select("doc_id", fingerprint_text(F.col("samples")).alias("f")).collect()
    by_id = Counter(r.doc_id for r in found)
    assert by_id == {1: 3, None: 1, 2: 1, 3: 1} and {len(r.f) for r in found} == {128}
    assert len({r.f for r in found if r.doc_id in (2, 3)}) == 1 and len({r.f for r in found if r.doc_id in (1, None)}) == 2
    assert fingerprint_texts(spark.createDataFrame([], SCHEMA), "doc_id").count() == 0
