"""Mixing: targets against step-by-step resharing, permutations, and what the mix takes."""

from __future__ import annotations

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from geotrack.llm.mixing import mixed_blocks, permuted, plan_mix, source_targets

SCHEMA = "doc_id long, text string, source string, slot string, _doc int"


def reshared(sizes, weights, most=3):
    """Share by weight, cap, share the excess among the rest, until no target is above its cap."""
    capped, total = set(), sum(sizes)
    while True:
        free = [i for i in range(len(sizes)) if i not in capped]
        left = total - sum(most * sizes[i] for i in capped)
        target = [most * s if i in capped else left * weights[i] / sum(weights[k] for k in free) for i, s in enumerate(sizes)]
        above = {i for i in free if target[i] > most * sizes[i]}
        if not above:
            return target
        capped |= above


def test_targets_match_resharing(spark):
    rng = random.Random(4)
    for n in (1, 2, 9, 40):
        sizes = [rng.choice([0, 3, 50, 1000, 90_000]) for _ in range(n)]
        weights = [1 + i % 3 for i in range(n)]
        rows = spark.createDataFrame([(i, s, w) for i, (s, w) in enumerate(zip(sizes, weights))],
                                     "source_rank int, source_size long, weight int")
        found = [r.target for r in source_targets(rows).orderBy("source_rank").collect()]
        assert found == pytest.approx(reshared(sizes, weights))


def test_permutations(spark):
    for n in (1, 2, 97, 1000):
        rows = spark.range(n).select(*[permuted(F.col("id"), F.lit(n), F.lit(k)).alias(f"p{k}") for k in (1, 2)]).collect()
        assert sorted(r.p1 for r in rows) == sorted(r.p2 for r in rows) == list(range(n))
    assert [r.p1 for r in rows] != [r.p2 for r in rows] and sum(r.p1 == i for i, r in enumerate(rows)) < 10


@pytest.fixture(scope="module")
def documents(spark):
    rng = random.Random(9)
    text = lambda i: None if i % 50 == 0 else " \n"[i % 2].join(f"d{i}w{k}" for k in range(rng.choice([0, 1, 30, 300])))
    rows = [(i, text(i), rng.choice(["a", "a", "a", "b", "c", None]), "x", 1) for i in range(400)]
    rows += rows[:9] + [(None, "no id here", "b", "x", 1), (900, "tiny", "d", "x", 1), (901, None, "e", "x", 1)]
    return spark.createDataFrame(rows, SCHEMA)


def test_words_taken(spark, documents):
    rows = plan_mix(documents, block_words=16).taken().collect()
    assert len(rows) == documents.count()
    assert all(0 <= r.taken <= 3 * r["size"] for r in rows)
    taken = Counter()
    for r in rows:
        taken[r.source] += r.taken
    for source, target in {(r.source, r.target) for r in rows}:
        assert abs(taken[source] - target) <= 24
    again = plan_mix(documents.repartition(3), block_words=16).taken().collect()
    key = lambda r: str((r.doc_id, r.text_key, r.source, r.taken))
    assert sorted(map(key, rows)) == sorted(map(key, again))


def test_mixed_text_is_what_was_planned(documents):
    mix = plan_mix(documents, block_words=16)
    out = mixed_blocks(documents, mix)
    assert out.columns == documents.columns
    planned, found = Counter(), Counter()
    for r in mix.taken().collect():
        planned[r.source] += r.taken
    rows = out.collect()
    assert len({r.doc_id for r in rows}) == len(rows)
    for r in rows:
        found[r.source] += len(r.text.split())
        assert len(r.text.split()) <= 16 and r._doc == 1 and r.slot == "x"
    assert +planned == +found


def test_blocks_keep_white_space_and_order(spark):
    docs = spark.createDataFrame([(1, "  a b\n\n c ", "s", "x", 1), (2, "d\te", "s", "y", 1)], SCHEMA)
    (row,) = mixed_blocks(docs, plan_mix(docs, block_words=16)).collect()
    assert row.text in ("  a b\n\n c \nd\te", "d\te\n  a b\n\n c ") and (row.slot, row._doc) == (None, 1)


def shuffled_columns(node):
    """Columns that each exchange of a physical plan moves."""
    below = node.children()
    found = [x for i in range(below.size()) for x in shuffled_columns(below.apply(i))]
    return found + [node.output().mkString(" ")] * (node.nodeName() == "Exchange")


def test_texts_are_shuffled_once_before_they_are_cut(documents, spark):
    mix = plan_mix(documents, block_words=16)
    settings = {"spark.sql.adaptive.enabled": "false", "spark.sql.autoBroadcastJoinThreshold": "-1"}
    before = {k: spark.conf.get(k) for k in settings}
    try:
        for k, v in settings.items():
            spark.conf.set(k, v)
        plan = mixed_blocks(documents, mix)._jdf.queryExecution().executedPlan()
        assert sum("_extract_text#" in x for x in shuffled_columns(plan)) == 1
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)


def test_slots_are_not_broadcast(documents):
    """They grow with the words of the mix, though Spark takes them for a small table."""
    plan = mixed_blocks(documents, plan_mix(documents, block_words=16))._jdf.queryExecution().toString()
    assert "ShuffledHashJoin [source_rank" in plan


def test_empty_table(spark):
    docs = spark.createDataFrame([], SCHEMA)
    mix = plan_mix(docs)
    assert mix.taken().count() == 0 and mixed_blocks(docs, mix).count() == 0
