"""Approximate nearest neighbours against a full comparison."""

from __future__ import annotations

import numpy as np
import pytest

from geotrack.llm import nearest_vectors as module
from geotrack.llm.nearest_vectors import nearest_vectors

SCHEMA = "vec_id long, embedding array<double>"


def answers(spark, vectors: dict[int, list], queries: list[int], k: int) -> dict[int, list[tuple[int, float]]]:
    df = spark.createDataFrame(list(vectors.items()), SCHEMA).repartition(3)
    found = {}
    for row in sorted(nearest_vectors(df, df.filter(df.vec_id.isin(queries)), k).collect()):
        found.setdefault(row.query_id, []).append((row.vec_id, row.score))
        assert row.rank == len(found[row.query_id])
    return found


def compared(vectors: dict[int, list], query: int, k: int) -> list[tuple[int, float]]:
    scores = {i: float(np.dot(v, vectors[query])) for i, v in vectors.items() if i != query}
    return sorted(scores.items(), key=lambda x: (-x[1], x[0]))[:k]


@pytest.mark.parametrize("block", [300, 1 << 14])
def test_recall_and_scores(spark, monkeypatch, block):
    monkeypatch.setattr(module, "VECTORS_PER_BLOCK", block)
    monkeypatch.setattr(module, "QUERIES_PER_BLOCK", 20)
    draw = np.random.default_rng(3)
    data = draw.standard_normal((1500, 24)) * draw.uniform(0.5, 2, (1500, 1))
    data[:400] = data[0] + 0.01 * draw.standard_normal((400, 24))  # a crowd of near copies
    vectors = {i: v.tolist() for i, v in enumerate(data)}
    queries = list(range(0, 1500, 25))
    found, right = answers(spark, vectors, queries, 10), 0
    assert sorted(found) == queries
    for query, hits in found.items():
        assert len({i for i, _ in hits}) == 10 and query not in {i for i, _ in hits}
        assert [s for _, s in hits] == pytest.approx([float(np.dot(vectors[i], vectors[query])) for i, _ in hits])
        right += len({i for i, _ in hits} & {i for i, _ in compared(vectors, query, 10)})
    assert right >= 0.95 * 10 * len(queries)


def test_few_and_odd_vectors(spark):
    vectors = {0: [1.0, 0.0], 1: [2.0, 0.0], 2: [2.0, 0.0], 3: [-1.0, 1.0], 4: None, 5: [0.0, 0.0], 6: [None, 1.0],
               7: [float("nan"), 1.0], 8: [float("inf"), 1.0], 9: [1.0, 1.0, 1.0], 10: []}
    assert answers(spark, vectors, list(vectors), 20) == {
        0: [(1, 2.0), (2, 2.0), (3, -1.0)], 1: [(2, 4.0), (0, 2.0), (3, -2.0)], 2: [(1, 4.0), (0, 2.0), (3, -2.0)],
        3: [(0, -1.0), (1, -2.0), (2, -2.0)]}


def test_empty_table(spark):
    df = spark.createDataFrame([], SCHEMA)
    assert nearest_vectors(df, df).collect() == []
