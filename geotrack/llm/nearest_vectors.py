"""Approximate nearest neighbours by counting collisions on single projections.

Every vector is projected on ``PROJECTIONS`` random lines, and each line keeps its projections as a sorted array. A query
opens a window around its own projection on every line; a vector that lies in enough of these windows at once is
verified by its exact inner product. Windows start narrow and widen step by step (virtual rehashing) until a vector nearer
than the worst of the answers so far would have been verified with high probability.

Inner products become distances when a last component brings all vectors to the length of the longest one.
Vectors are indexed in blocks, all of them, and a query searches every block, so the work spreads evenly whatever groups of equal
vectors there are. Nothing is capped: a crowd of equal vectors is verified as a whole.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from geotrack.llm.storage import stored

PROJECTIONS = 64
SHARE = 0.6  # of the windows that must hold a vector before it is verified
SURE = 1.05  # half window over the distance of a vector that is then verified with high probability
WIDER = 1.5
FIRST_SHARE = 0.3  # of a block that the first windows hold
VECTORS_PER_BLOCK = 1 << 14
QUERIES_PER_BLOCK = 1 << 14
SEED = 7
FOUND = "query long, query_id long, vec_id long, score double"


class VectorBlock:
    """Sorted projections of some vectors."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, longest: float):
        self.ids, self.vectors = ids, vectors
        self.squares = np.einsum("ij,ij->i", vectors, vectors)
        missing = np.sqrt(np.maximum(longest ** 2 - self.squares, 0))
        self.lines = np.random.default_rng(SEED).standard_normal((vectors.shape[1] + 1, PROJECTIONS))
        projected = (np.column_stack([vectors, missing]) @ self.lines).T
        self.order = np.argsort(projected, axis=1).astype(np.int32)
        self.longest = longest
        # the lines end to end in one sorted array, each moved behind the one before
        self.shift = 2 * (np.abs(projected).max() + 1) * np.arange(PROJECTIONS)
        self.sorted = (np.take_along_axis(projected, self.order, axis=1) + self.shift[:, None]).reshape(-1)
        self.order = self.order.reshape(-1)

    def search(self, query_id: int, query: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids and inner products of the ``k`` nearest vectors found, nearest first, smaller ids first among equals."""
        length = np.sqrt(query @ query)
        query_at = (query * (self.longest / length)) @ self.lines[:-1]  # of the same length as the indexed vectors
        query_at = np.clip(query_at, -self.shift[1] / 2, self.shift[1] / 2) + self.shift
        n, needed = len(self.ids), int(np.ceil(SHARE * PROJECTIONS))
        counts, left = np.zeros(n, np.int64), np.ones(n, bool)
        ids, scores = np.zeros(0, np.int64), np.zeros(0)
        first, last = np.arange(PROJECTIONS) * n, np.arange(1, PROJECTIONS + 1) * n
        low = high = np.searchsorted(self.sorted, query_at)
        reach = int(FIRST_SHARE * n / 2) + 1
        window = float(np.median(self.sorted[np.minimum(low + reach, last - 1)] - self.sorted[np.maximum(low - reach, first)])) / 2 or 1.0
        while True:
            wider_low = np.minimum(low, np.maximum(np.searchsorted(self.sorted, query_at - window), first))
            wider_high = np.maximum(high, np.minimum(np.searchsorted(self.sorted, query_at + window, "right"), last))
            new = [self.order[a:b] for a, b in zip(np.append(wider_low, high).tolist(), np.append(low, wider_high).tolist())]
            counts += np.bincount(np.concatenate(new), minlength=n)
            low, high = wider_low, wider_high
            met = np.flatnonzero(left & (counts >= needed))
            left[met] = False
            met = met[self.ids[met] != query_id]
            ids, scores = np.concatenate([ids, self.ids[met]]), np.concatenate([scores, self.vectors[met] @ query])
            best = np.lexsort([ids, -scores])[:k]
            ids, scores = ids[best], scores[best]
            if not left.any():
                return ids, scores
            if len(ids) == k:
                worst = np.sqrt(max(2 * self.longest ** 2 - 2 * scores[-1] * self.longest / length, 0))
                if window >= SURE * worst:
                    return ids, scores
                window = min(window * WIDER, SURE * worst) if worst else window * WIDER
            else:
                window *= WIDER


def nearest_vectors(vectors: DataFrame, queries: DataFrame, k: int = 20, vec_id: str = "vec_id",
                    embedding: str = "embedding") -> DataFrame:
    """The ``k`` rows of ``vectors`` with the largest inner product for each row of ``queries``: ``query_id``, ``rank`` (from 1),
    ``vec_id`` and ``score``, equal scores by smaller id.

    A query's own id is no answer; with fewer than ``k`` candidates all of them are. Rows without an id and vectors that are
    null, zero or hold a null or non-finite number take no part, nor do vectors of another length than the query's.
    Answers are approximate, scores exact. Repeated rows count as often as they occur.
    """
    rows, asked = (_usable(df, vec_id, embedding) for df in (vectors, queries))
    n_vectors, longest = rows.agg(F.count("*"), F.sqrt(F.max("square"))).first()
    blocks, query_blocks = (1 + n // size for n, size in ((n_vectors, VECTORS_PER_BLOCK), (asked.count(), QUERIES_PER_BLOCK)))

    def search(_: tuple, candidates: pd.DataFrame, wanted: pd.DataFrame) -> pd.DataFrame:
        found = []
        if len(candidates) and len(wanted):
            block = VectorBlock(candidates["vec_id"].to_numpy(), np.stack(candidates["vector"]), longest)
            for row, query_id, query in zip(wanted["row"], wanted["vec_id"], wanted["vector"]):
                ids, scores = block.search(query_id, query, k)
                found.append(pd.DataFrame({"query": row, "query_id": query_id, "vec_id": ids, "score": scores}))
        return pd.concat(found) if found else pd.DataFrame({"query": [], "query_id": [], "vec_id": [], "score": []})

    def dealt(df: DataFrame, own: str, n_own: int, other: str, n_other: int) -> DataFrame:
        return df.withColumn(own, F.pmod(F.xxhash64("row"), F.lit(n_own))).withColumn(
            other, F.explode(F.sequence(F.lit(0).cast("long"), F.lit(n_other - 1).cast("long"))))

    keys = ["size", "block", "query_block"]
    found = dealt(rows, "block", blocks, "query_block", query_blocks).groupBy(*keys).cogroup(
        dealt(asked, "query_block", query_blocks, "block", blocks).groupBy(*keys)).applyInPandas(search, FOUND)
    nearest = Window.partitionBy("query").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(nearest)).filter(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def _usable(df: DataFrame, vec_id: str, embedding: str) -> DataFrame:
    vector = F.col(embedding).cast("array<double>")
    rows = df.select(F.col(vec_id).cast("long").alias("vec_id"), vector.alias("vector"), F.monotonically_increasing_id().alias("row"))
    rows = rows.withColumn("square", F.aggregate("vector", F.lit(0.0), lambda total, x: total + x * x))
    # a null or non-finite component makes the square null, NaN or infinite
    usable = F.col("vec_id").isNotNull() & (F.col("square") > 0) & (F.col("square") < float("inf"))
    return stored(rows.filter(usable).withColumn("size", F.size("vector")), "usable-vectors")
