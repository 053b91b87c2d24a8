"""Substring dedup: cut word sequences that a document with a smaller id also has.

A long match is found by short windows, the anchors, at some positions only. Positions are taken modulo a
period, and the kept remainders form a difference cover: whatever the two offsets of a match are, among
``period`` neighbouring positions one is kept on both sides. So every match has an anchor in common, and the
rest of the text never leaves its place. From a shared anchor the match is extended to the full windows
around it, and the hashes of those windows decide.

Documents are dealt into packs of a bounded text size. A pack names each hash once, however often its
documents repeat it, so passages that a large part of all documents share do not pile up anywhere.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Perfect difference covers by period.
COVERS = {1: (0,), 3: (0, 1), 7: (0, 1, 3), 13: (0, 1, 3, 9), 21: (0, 1, 4, 14, 16), 31: (0, 1, 3, 8, 12, 18)}
PACK_BYTES = 8 << 20
FACTOR = np.uint64(0x9E3779B97F4A7C15)
NO_ID = np.iinfo(np.int64).max


def word_hashes(words: list[bytes]) -> np.ndarray:
    return np.fromiter(map(xxhash.xxh64_intdigest, words), np.uint64, len(words))


def window_hashes(words: np.ndarray, width: int) -> np.ndarray:
    """Hash of every run of ``width`` words; empty for fewer words."""
    count = max(0, len(words) - width + 1)
    out = np.zeros(count, np.uint64)
    for i in range(width):
        out = out * FACTOR + words[i:i + count]
    return out


def anchor_plan(window: int) -> tuple[int, np.ndarray]:
    """Anchor length in words and, for each position modulo the period, whether it holds an anchor."""
    period = max(p for p in COVERS if p <= (window + 1) // 2)
    kept = np.zeros(period, bool)
    kept[list(COVERS[period])] = True
    return window - period + 1, kept


class Pack:
    """The documents of one group, in ascending order of id, as word hashes."""

    def __init__(self, table: pa.Table, window: int):
        self.ids = table["_id"].to_numpy()
        self.order = np.argsort(self.ids, kind="stable")
        self.bodies, self.window = table["_body"], window
        self.words = [word_hashes((self.bodies[i].as_py() or b"").split()) for i in self.order.tolist()]

    def windows(self) -> tuple[np.ndarray, np.ndarray]:
        """Hashes of all full windows and the id of each one's document."""
        found = [window_hashes(w, self.window) for w in self.words]
        ids = np.repeat(self.ids[self.order], [len(x) for x in found])
        return np.concatenate([*found, np.zeros(0, np.uint64)]), ids

    def anchors(self) -> list[tuple[np.ndarray, np.ndarray]]:
        """Positions and hashes of each document's anchors."""
        width, kept = anchor_plan(self.window)
        out = []
        for words in self.words:
            hashes = window_hashes(words, width) if len(words) >= self.window else np.zeros(0, np.uint64)
            at = np.flatnonzero(np.resize(kept, len(hashes)))
            out.append((at, hashes[at]))
        return out

    def candidates(self, elsewhere: np.ndarray) -> np.ndarray:
        """For every full window, whether it holds an anchor that also lies elsewhere or twice in the pack."""
        period = len(anchor_plan(self.window)[1])
        anchors = self.anchors()
        values, counts = np.unique(np.concatenate([*[h for _, h in anchors], np.zeros(0, np.uint64)]), return_counts=True)
        shared = np.union1d(values[counts > 1], elsewhere)
        out = [np.zeros(0, bool)]
        for words, (at, hashes) in zip(self.words, anchors):
            marks = np.zeros(len(words) + 1, np.int64)
            marks[at[_within(hashes, shared)] + 1] = 1
            total = np.cumsum(marks)
            count = max(0, len(words) - self.window + 1)
            out.append(total[period:period + count] > total[:count])
        return np.concatenate(out)


def _within(values: np.ndarray, ordered: np.ndarray) -> np.ndarray:
    if not len(ordered):
        return np.zeros(len(values), bool)
    return ordered[np.minimum(np.searchsorted(ordered, values), len(ordered) - 1)] == values


def _lists(values: np.ndarray, ends: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(np.concatenate([[0], ends]), pa.int32()), pa.array(values.view(np.int64)))


def _hashes(table: pa.Table) -> np.ndarray:
    """All hashes of a reply to a pack, in order."""
    if not len(table):
        return np.zeros(0, np.uint64)
    return np.sort(table["hashes"].combine_chunks().flatten().to_numpy().view(np.uint64))


def _by_range(pack: int, hashes: np.ndarray, ids: np.ndarray, ranges: int) -> pa.Table:
    """Ascending hashes as one row for each range of the hash space."""
    ends = np.append(np.searchsorted(hashes, np.array([(i << 64) // ranges for i in range(1, ranges)], np.uint64)), len(hashes))
    table = pa.table({"part": pa.array(np.arange(ranges), pa.int32()), "pack": pa.array(np.full(ranges, pack), pa.int32()),
                      "hashes": _lists(hashes, ends), "ids": _lists(ids, ends)})
    return table.filter(pa.array(np.diff(ends, prepend=0) > 0))


def _answer(rows: pa.Table, first_only: bool) -> pa.Table:
    """For each pack, its hashes that other packs have too or, with ``first_only``, have with a smaller id."""
    rows = rows.combine_chunks()
    hashes, ids = (rows[c].combine_chunks().flatten().to_numpy() for c in ("hashes", "ids"))
    order = np.lexsort((ids, hashes))
    new = np.append(True, hashes[order][1:] != hashes[order][:-1])
    group = np.cumsum(new) - 1
    told = ids[order] > ids[order][new][group] if first_only else np.bincount(group)[group] > 1
    mask = np.zeros(len(hashes), bool)
    mask[order[told]] = True
    lengths = rows["hashes"].combine_chunks().value_lengths().to_numpy()
    ends = np.concatenate([[0], np.cumsum(mask)])[np.cumsum(lengths)]
    return pa.table({"pack": rows["pack"], "hashes": _lists(hashes[mask], ends)})


def _cut(table: pa.Table, earlier: np.ndarray, window: int, text: str) -> pa.Table:
    pack = Pack(table, window)
    hashes, ids = pack.windows()
    _, first, group = np.unique(hashes, return_index=True, return_inverse=True)
    again = _within(hashes, earlier) | (ids[first][group] < ids) if len(hashes) else np.zeros(0, bool)
    bodies, n_words, n_removed = ([None] * len(table) for _ in range(3))
    start = 0
    for i, words in zip(pack.order.tolist(), pack.words):
        count = max(0, len(words) - window + 1)
        at = start + np.flatnonzero(again[start:start + count]) - start
        start += count
        edges = np.zeros(len(words) + window + 1, np.int64)
        edges[at] += 1
        edges[at + window] -= 1
        stay = np.cumsum(edges)[:len(words)] == 0
        split = (pack.bodies[i].as_py() or b"").split()
        bodies[i] = b" ".join(w for w, s in zip(split, stay.tolist()) if s)
        n_words[i], n_removed[i] = len(words), len(words) - int(stay.sum())
    table = table.drop_columns(["_pack", "_id", "_body"])
    return table.append_column("_text", pa.array(bodies, pa.binary())).append_column(
        "_n_words", pa.array(n_words, pa.int64())).append_column("_n_removed", pa.array(n_removed, pa.int64()))


def drop_repeated_passages(docs: DataFrame, window: int = 13, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` without words that lie in a repeated window, and a ``words`` struct with ``n_words``, ``n_removed``.

    A window is ``window`` consecutive words; it is repeated if a document with a smaller id has the same
    words in a row anywhere. Windows are judged on the texts as given. The words that stay are joined by one
    space; a null text gives an empty one. Rows with the same id do not take words from each other. Documents
    without an id count as last. Other columns pass through, but for one named ``words``.
    """
    spark = docs.sparkSession
    size = docs.agg(F.sum(F.octet_length(text))).first()[0] or 0
    packs = max(size // PACK_BYTES + 1, int(spark.conf.get("spark.sql.shuffle.partitions")))
    others = [c for c in docs.columns if c not in (text, "words")]
    dealt = docs.select(
        F.pmod(F.xxhash64(doc_id, text), F.lit(packs)).cast("int").alias("_pack"),
        F.coalesce(F.col(doc_id).cast("long"), F.lit(int(NO_ID))).alias("_id"), F.col(text).cast("binary").alias("_body"),
        F.struct(*[F.col(c).alias(f"c{i}") for i, c in enumerate(others)]).alias("_others"))
    by_pack = lambda: dealt.groupBy("_pack")
    asked, answered = "part int, pack int, hashes array<long>, ids array<long>", "pack int, hashes array<long>"

    def name_anchors(table: pa.Table) -> pa.Table:
        found = np.unique(np.concatenate([h for _, h in Pack(table, window).anchors()]))
        return _by_range(table["_pack"][0].as_py(), found, np.zeros(len(found), np.int64), packs)

    def name_windows(table: pa.Table, met: pa.Table) -> pa.Table:
        if not len(table):
            return _by_range(0, np.zeros(0, np.uint64), np.zeros(0, np.int64), packs)
        pack = Pack(table, window)
        hashes, ids = pack.windows()
        near = pack.candidates(_hashes(met))
        found, first = np.unique(hashes[near], return_index=True)
        return _by_range(table["_pack"][0].as_py(), found, ids[near][first], packs)

    anchors = by_pack().applyInArrow(name_anchors, asked)
    met = anchors.groupBy("part").applyInArrow(lambda t: _answer(t, first_only=False), answered)
    windows = by_pack().cogroup(met.groupBy("pack")).applyInArrow(name_windows, asked)
    earlier = windows.groupBy("part").applyInArrow(lambda t: _answer(t, first_only=True), answered)
    schema = dealt.select("_others").withColumns({
        "_text": F.lit(b""), "_n_words": F.lit(0).cast("long"), "_n_removed": F.lit(0).cast("long")}).schema
    cut = by_pack().cogroup(earlier.groupBy("pack")).applyInArrow(lambda t, e: _cut(t, _hashes(e), window, text), schema)
    columns = [F.col("_text").cast("string").alias(c) if c == text else F.col(f"_others.c{others.index(c)}").alias(c)
               for c in docs.columns if c != "words"]
    return cut.select(*columns, F.struct(F.col("_n_words").alias("n_words"), F.col("_n_removed").alias("n_removed")).alias("words"))
