"""Line dedup that can be undone: drop lines that many documents share.

An exact table counts in how many documents each line key occurs. Adding documents raises counts and
deleting them lowers them again, so the index always equals one built from the documents still there.
Keys common enough to be dropped are also kept in cuckoo filters, one per shard of the key space. The
lines of the documents to clean visit their shard's filter, which turns most of them away, and only the
rest are looked up in the exact table.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from geotrack.llm.cuckoo import CuckooFilter
from geotrack.llm.storage import stored

SPACES = b" \t\n\x0b\x0c\r"
KEYS_PER_SHARD = 50_000
ROWS_PER_SLICE = 2_000_000
KEY = ["key_high", "key_low"]


def _key(line: bytes, min_chars: int) -> int | None:
    """128-bit hash of a line, stripped and with A to Z lower-cased; None if it is too short to count."""
    line = line.strip(SPACES).lower()
    if not line or min_chars > 1 and len(line.decode("utf-8", "replace")) < min_chars:
        return None
    return xxhash.xxh3_128_intdigest(line)


def line_keys(docs: DataFrame, text: str = "text", min_chars: int = 1) -> DataFrame:
    """One row per document and different line key: the text's hash and the key's two halves.

    Every row of ``docs`` is a document of its own; a null text has no keys.
    """
    def keys(batches):
        for batch in batches:
            texts, high, low = [], [], []
            for text_key, body in zip(*(c.to_pylist() for c in batch.columns)):
                found = {_key(x, min_chars) for x in (body or b"").split(b"\n")} - {None}
                texts += [text_key] * len(found)
                high += [k >> 64 for k in found]
                low += [k & (1 << 64) - 1 for k in found]
            halves = [pa.array(np.array(x, np.uint64).view(np.int64)) for x in (high, low)]
            yield pa.record_batch([pa.array(texts, pa.int64()), *halves], ["text_key", *KEY])

    bodies = docs.select(F.xxhash64(text).alias("text_key"), F.col(text).cast("binary").alias("body"))
    return bodies.mapInArrow(keys, "text_key long, key_high long, key_low long")


@dataclass(frozen=True)
class LineIndex:
    """Exact document counts per line key and the filters over the common ones."""

    counts: DataFrame
    filters: DataFrame
    shards: int
    min_documents: int
    min_chars: int
    copies_once: bool = False

    @classmethod
    def build(cls, docs: DataFrame, min_documents: int, min_chars: int = 1, text: str = "text",
              copies_once: bool = False) -> LineIndex:
        """The index of ``docs``. With ``copies_once`` equal texts count as one document; it cannot be changed later."""
        keys = line_keys(docs, text, min_chars)
        keys = keys.distinct() if copies_once else keys
        counts = stored(keys.groupBy(*KEY).agg(F.count("*").alias("n")), "line-counts")
        common = counts.filter(F.col("n") >= min_documents)
        shards = common.count() // KEYS_PER_SHARD + 1
        empty = docs.sparkSession.range(shards).select(
            F.col("id").cast("int").alias("shard"), F.lit(None).cast("binary").alias("slots"))
        changes = common.select(*KEY, F.lit(1).alias("change"))
        filters = stored(_change_filters(empty, changes, shards, new=True), "line-filters")
        return cls(counts, filters, shards, min_documents, min_chars, copies_once)

    def insert(self, docs: DataFrame, text: str = "text") -> LineIndex:
        """The index with the lines of further documents counted."""
        return self._changed(docs, text, 1)

    def delete(self, docs: DataFrame, text: str = "text") -> LineIndex:
        """The index without documents that it holds: the reverse of :meth:`insert`."""
        return self._changed(docs, text, -1)

    def _changed(self, docs: DataFrame, text: str, sign: int) -> LineIndex:
        if self.copies_once:
            raise ValueError("an index that counts copies once does not know how many there are")
        delta = line_keys(docs, text, self.min_chars).groupBy(*KEY).agg((F.count("*") * sign).alias("change"))
        both = self.counts.withColumn("change", F.lit(0).cast("long")).unionByName(
            delta.withColumn("n", F.lit(0).cast("long")))
        both = stored(both.groupBy(*KEY).agg(F.sum("n").alias("before"), F.sum("change").alias("change")), "line-changes")
        after = F.col("before") + F.col("change")
        was, now = F.col("before") >= self.min_documents, after >= self.min_documents
        crossed = both.filter(was != now).select(*KEY, F.when(now, 1).otherwise(-1).alias("change"))
        filters = stored(_change_filters(self.filters, crossed, self.shards), "line-filters")
        return replace(self, counts=both.filter(after > 0).select(*KEY, after.alias("n")), filters=filters)

    def common_lines(self, docs: DataFrame, text: str = "text") -> DataFrame:
        """Per text hash of ``docs``, the low key halves of its lines that are common."""
        spark = docs.sparkSession
        shard = F.pmod("key_high", F.lit(self.shards)).cast("int")
        load = self.counts.groupBy(shard.alias("shard")).agg(F.sum("n").alias("rows"))
        total = load.agg(F.sum("rows")).first()[0] or 0
        size = min(ROWS_PER_SLICE, total // int(spark.conf.get("spark.sql.shuffle.partitions")) + 1)
        slices = F.broadcast(load.select("shard", F.ceil(F.col("rows") / size).alias("slices")))
        lines = line_keys(docs, text, self.min_chars).distinct()  # copies of a text ask once
        lines = lines.withColumn("shard", shard).join(slices, "shard", "left").select(
            "shard", F.pmod("text_key", F.coalesce("slices", F.lit(1))).alias("slice"), "text_key", *KEY)
        filters = self.filters.join(slices, "shard", "left").select(
            "shard", F.explode(F.sequence(F.lit(0).cast("long"), F.coalesce("slices", F.lit(1)) - 1)).alias("slice"),
            "slots")
        asked = lines.groupBy("shard", "slice").cogroup(filters.groupBy("shard", "slice")).applyInArrow(
            _ask_filter, "text_key long, key_high long, key_low long")
        common = self.counts.filter(F.col("n") >= self.min_documents).select(*KEY)
        return asked.join(common, KEY, "left_semi").groupBy("text_key").agg(F.collect_set("key_low").alias("dropped"))

    def drop_lines(self, docs: DataFrame, text: str = "text", keep_emptied: bool = False) -> DataFrame:
        """``docs`` without its common lines, and a ``lines`` struct with ``n_lines`` and ``n_dropped``.

        The lines that stay are joined by ``\\n``. A null text counts as one empty line and comes back as an
        empty text. Repeated rows get equal results; other columns pass through, but for one named ``lines``.
        With ``keep_emptied`` a text of which only white space would be left keeps all its lines.
        """
        common = self.common_lines(docs, text).select(F.col("text_key").alias("_text_key"),
                                                      F.col("dropped").alias("_dropped"))
        rows = docs.select(F.struct("*").alias("_doc"), F.xxhash64(text).alias("_text_key"))
        rows = rows.join(common, "_text_key", "left")
        rows = rows.withColumn("_cut", _cut_lines(F.col("_doc")[text].cast("binary"), F.col("_dropped"), F.lit(keep_emptied)))
        columns = [F.col("_cut.text").cast("string").alias(c) if c == text else F.col("_doc")[c].alias(c)
                   for c in docs.columns if c != "lines"]
        return rows.select(*columns, F.struct("_cut.n_lines", "_cut.n_dropped").alias("lines"))


def _change_filters(filters: DataFrame, changes: DataFrame, shards: int, new: bool = False) -> DataFrame:
    """Add the keys with a positive ``change`` to their shard's filter and take the others out."""
    def change(old: pa.Table, keys: pa.Table) -> pa.Table:
        key, sign = keys["key_low"].to_numpy(), keys["change"].to_numpy()
        held = CuckooFilter.sized(len(key)) if new else CuckooFilter.from_bytes(old["slots"][0].as_py())
        held.remove(key[sign < 0])
        held.add(key[sign > 0])
        return pa.table({"shard": old["shard"], "slots": pa.array([held.to_bytes()], pa.binary())})

    changes = changes.withColumn("shard", F.pmod("key_high", F.lit(shards)).cast("int"))
    return filters.groupBy("shard").cogroup(changes.groupBy("shard")).applyInArrow(change, "shard int, slots binary")


def _ask_filter(lines: pa.Table, held: pa.Table) -> pa.Table:
    """The lines whose key may be common."""
    lines = lines.select(["text_key", *KEY])
    if not len(lines) or not len(held):
        return lines.slice(0, 0)
    return lines.filter(pa.array(CuckooFilter.from_bytes(held["slots"][0].as_py()).contains(lines["key_low"].to_numpy())))


@F.pandas_udf(T.StructType().add("text", "binary").add("n_lines", "long").add("n_dropped", "long"))
def _cut_lines(text: pd.Series, dropped: pd.Series, keep_emptied: pd.Series) -> pd.DataFrame:
    out = []
    for body, keys, keep in zip(text, dropped, keep_emptied):
        lines = (body or b"").split(b"\n")
        stay = lines
        if keys is not None and len(keys):
            gone = set(np.asarray(keys, np.int64).view(np.uint64).tolist())
            low = [(_key(x, 1) or 0) & (1 << 64) - 1 for x in lines]
            stay = [x for x, k in zip(lines, low) if k not in gone]
            if keep and not b"".join(stay).strip(SPACES):
                stay = lines
        out.append((b"\n".join(stay), len(lines), len(lines) - len(stay)))
    return pd.DataFrame(out, columns=["text", "n_lines", "n_dropped"])
