"""SimHash near-dedup: documents whose fingerprints differ in a few bits belong together.

A fingerprint's 64 bits are split into blocks, ``SHARED_BLOCKS`` more than the bits that may differ. Two
close fingerprints then agree in at least ``SHARED_BLOCKS`` whole blocks, so they meet in the group of that
choice of blocks. A group holds different fingerprints that agree in all but a few blocks' bits, which
bounds its size whatever the table holds. Inside a group the Hamming distance is checked, and each member
is linked only to its cluster's smallest one, so that crowds of near copies do not give all their pairs.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from geotrack.llm.components import connected_components
from geotrack.llm.storage import spread, stored

SEED = 42
BITS = 64
SHARED_BLOCKS = 6
CHUNK = 1 << 16


def fingerprint(text: Column, shingle_words: int) -> Column:
    """64-bit SimHash of a text: bit i is set if it is set in over half of the shingles' hashes.

    A to Z are lower-cased first. Shorter texts are one shingle; texts without a word, and null, give 0.
    """
    def simhash(body: bytes | None) -> int:
        words = (body or b"").lower().split()
        if not words:
            return 0
        joined, width = b" ".join(words), min(shingle_words, len(words))
        ends = np.cumsum([len(w) + 1 for w in words])
        starts = np.concatenate([[0], ends[:-1]])[:len(words) - width + 1].tolist()
        spans = list(zip(starts, (ends[width - 1:] - 1).tolist()))
        ones = np.zeros(BITS, np.int64)
        for i in range(0, len(spans), CHUNK):
            part = spans[i:i + CHUNK]
            hashes = np.fromiter((xxhash.xxh64_intdigest(joined[a:b], SEED) for a, b in part), ">u8", len(part))
            ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
        return int(np.packbits(2 * ones > len(spans)).view(">i8")[0])

    @F.pandas_udf(T.LongType())
    def of_batch(texts: pd.Series) -> pd.Series:
        return pd.Series([simhash(x) for x in texts], dtype="int64")

    return of_batch(text.cast("binary"))


def _block_masks(max_bits: int) -> list[int]:
    """For every choice of ``SHARED_BLOCKS`` blocks, the bits that they cover, as signed 64-bit numbers."""
    edges = np.linspace(0, BITS, max_bits + SHARED_BLOCKS + 1).round().astype(int)
    blocks = [(1 << int(b)) - (1 << int(a)) for a, b in zip(edges, edges[1:])]
    masks = [sum(chosen) for chosen in combinations(blocks, SHARED_BLOCKS)]
    return [m - (1 << BITS) if m >> BITS - 1 else m for m in masks]


def cluster(values: np.ndarray, max_bits: int) -> np.ndarray:
    """For each value, the smallest one that it reaches by steps of ``max_bits`` or fewer differing bits."""
    values = np.sort(values)
    label, left = values.copy(), np.arange(len(values))
    while len(left):
        root, queue, left = values[left[0]], [left[0]], left[1:]
        while queue and len(left):
            near = np.bitwise_count((values[left] ^ values[queue.pop()]).view(np.uint64)) <= max_bits
            label[left[near]] = root
            queue += left[near].tolist()
            left = left[~near]
    return np.stack([values, label])


def link_fingerprints(fingerprints: DataFrame, max_bits: int) -> DataFrame:
    """Links ``a``, ``b`` that join exactly those different fingerprints which short steps connect."""
    @F.pandas_udf(T.ArrayType(T.StructType().add("a", "long").add("b", "long")))
    def links(groups: pd.Series) -> pd.Series:
        found = (cluster(np.asarray(g, np.int64), max_bits) for g in groups)
        return pd.Series([[{"a": a, "b": b} for a, b in zip(*x[:, x[0] != x[1]].tolist())] for x in found])

    choices = F.array(*[F.struct(F.lit(i).alias("choice"), F.col("fingerprint").bitwiseAND(F.lit(m)).alias("shared"))
                        for i, m in enumerate(_block_masks(max_bits))])
    # dealt by a hash: rows that already lie by fingerprint would stay in the few partitions that Spark joined up
    different = spread(fingerprints.select("fingerprint").distinct(), F.xxhash64("fingerprint"))
    met = different.select("fingerprint", F.explode(choices).alias("block"))
    groups = met.groupBy("block.choice", "block.shared").agg(F.collect_list("fingerprint").alias("group"))
    return groups.filter(F.size("group") > 1).select(F.explode(links("group")).alias("link")).select("link.*").distinct()


def near_duplicate_groups(docs: DataFrame, shingle_words: int = 3, max_bits: int = 2, doc_id: str = "doc_id",
                          text: str = "text") -> DataFrame:
    """One row per document: its id, ``text_key``, ``fingerprint``, ``group`` and ``component_id``.

    ``component_id`` is the smallest id among the documents that steps of ``max_bits`` or fewer differing bits
    connect, null if all of them lack an id. ``group`` is the same for exactly the documents of a component,
    and ``text_key`` is a hash of the text. Repeated rows stay repeated.
    """
    rows = stored(docs.select(F.col(doc_id).alias("doc_id"), F.xxhash64(text).alias("text_key"),
                              fingerprint(F.col(text), shingle_words).alias("fingerprint")), "fingerprints")
    least = rows.groupBy("fingerprint").agg(F.min("doc_id").alias("least"))
    labels = connected_components(link_fingerprints(least, max_bits))
    least = least.join(labels.withColumnRenamed("node", "fingerprint"), "fingerprint", "left").select(
        "fingerprint", "least", F.coalesce("label", "fingerprint").alias("group"))
    components = least.groupBy("group").agg(F.min("least").alias("component_id"))
    return rows.join(least.select("fingerprint", "group").join(components, "group"), "fingerprint").select(
        "doc_id", "text_key", "fingerprint", "group", "component_id")


def drop_near_duplicates(docs: DataFrame, shingle_words: int = 3, max_bits: int = 2, doc_id: str = "doc_id",
                         text: str = "text") -> DataFrame:
    """``docs`` with one document of each near-duplicate group: the one with the smallest id.

    Documents without an id stay only if their group has none with one; ties are settled by the text's hash.
    """
    groups = near_duplicate_groups(docs, shingle_words, max_bits, doc_id, text)
    first = F.min(F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "text_key"))
    keep = groups.groupBy("group").agg(first.alias("first")).select(
        F.col("first.doc_id").alias("_doc_id"), F.col("first.text_key").alias("_text_key"))
    rows = docs.select(F.struct("*").alias("_doc"), F.col(doc_id).alias("_doc_id"), F.xxhash64(text).alias("_text_key"))
    same = rows["_doc_id"].eqNullSafe(keep["_doc_id"]) & (rows["_text_key"] == keep["_text_key"])
    once = rows.join(keep, same, "left_semi").dropDuplicates(["_doc_id", "_text_key"])
    return once.select(*[F.col("_doc")[c].alias(c) for c in docs.columns])
