"""Mix sources to target weights.

Each source's documents are strung together and packed into blocks of a fixed number of words. A source
fills a quota of output slots that matches its target; every slot falls into one of the output shards at
random, which makes a source's counts per shard a multinomial draw. Slots take blocks through a
pseudorandom permutation of the source's block indexes, so a source larger than its target gives a random
part and a smaller one repeats evenly, and blocks are joined to the slots by index. All random choices are
hashes of a seed and the position, so reruns agree. Everything is built-in column functions.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from geotrack.llm.storage import spread, stored
from geotrack.llm.texts import word_count

BLOCK_WORDS = 128
SHARD_BLOCKS = 8192
MAX_REPEATS = 3
ROUNDS = 16
ROWS_PER_RUN = 1_000_000
SLOTS_PER_ROW = 4096
PLACE_BITS = 20


def permuted(index: Column, size: Column, *key: Column) -> Column:
    """``index`` moved by a pseudorandom permutation of 0 to ``size`` - 1 that ``key`` selects.

    A swap-or-not shuffle: each round pairs every index with its mirror around a random point and lets a
    hash of the pair decide whether the two change places.
    """
    def step(x: Column, i: Column) -> Column:
        mirror = F.pmod(F.pmod(F.xxhash64(*key, i), size) - x, size)
        return F.when(F.xxhash64(*key, i, F.greatest(x, mirror)).bitwiseAND(F.lit(1)) == 1, mirror).otherwise(x)

    return F.aggregate(F.sequence(F.lit(1), F.lit(ROUNDS)), index.cast("long"), step)


def source_targets(sources: DataFrame, max_repeats: int = MAX_REPEATS) -> DataFrame:
    """Add ``target`` to rows of ``source_size`` and ``weight``, a row per source.

    Sources share the sum of all sizes by weight. A target stops at ``max_repeats`` times its source's size
    and the excess goes to the others by weight: all targets are the smaller of their cap and one common
    level times their weight. With the sources in the order in which they reach their caps, that level is
    the highest one that any number of capped sources leaves to the rest.
    """
    cap = max_repeats * F.col("source_size")
    order = W.orderBy(cap / F.col("weight"), "source_rank")
    before, everything = order.rowsBetween(W.unboundedPreceding, -1), W.partitionBy()
    none = F.lit(0)
    left = F.sum("source_size").over(everything) - F.coalesce(F.sum(cap).over(before), none)
    weights = F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(before), none)
    levels = sources.withColumn("_level", left / weights)
    return levels.withColumn("target", F.least(cap.cast("double"), F.max("_level").over(everything) * F.col("weight"))).drop("_level")


@dataclass(frozen=True)
class Mix:
    """``sources`` (a row each), ``documents`` with their place in the source's stream, and output ``slots``."""

    sources: DataFrame
    documents: DataFrame
    slots: DataFrame
    block_words: int

    def pieces(self) -> DataFrame:
        """For each document and block that it reaches into: the first word taken, from 1, and their number."""
        first, last = F.col("start"), F.col("start") + F.col("size") - 1
        size = F.lit(self.block_words)
        block = F.explode(F.sequence(F.floor(first / size), F.floor(last / size))).alias("block")
        held = self.documents.filter("size > 0").select("*", block)
        begin = F.greatest(F.col("block") * size, first)
        return held.withColumn("first_word", begin - first + 1).withColumn(
            "n_words", F.least((F.col("block") + 1) * size - 1, last) - begin + 1)

    def taken(self) -> DataFrame:
        """``documents`` with ``taken``, the words that the mix takes of each, repeats counted."""
        times = self.slots.groupBy("source_rank", "block").agg(F.count("*").alias("times"))
        place = ["source_rank", "start"]
        words = self.pieces().join(times, ["source_rank", "block"]).groupBy(*place).agg(
            F.sum(F.col("n_words") * F.col("times")).alias("taken"))
        found = self.documents.join(words, place, "left")
        return found.withColumn("taken", F.when(F.col("size") > 0, F.coalesce("taken", F.lit(0))).otherwise(0).cast("long"))


def plan_mix(docs: DataFrame, weights: tuple[int, ...] = (1, 2, 3), block_words: int = BLOCK_WORDS, seed: int = 7,
             max_repeats: int = MAX_REPEATS, doc_id: str = "doc_id", text: str = "text", source: str = "source") -> Mix:
    """Plan a mix of all documents with as many words as they hold together.

    Sources in ascending order, null last, get ``weights`` in turn. A null text holds no word. A source without
    words has the target 0. Repeated rows are documents of their own. No block, and so no document, is taken
    more than ``max_repeats`` times, and a source's words come within about a block of its target.
    """
    sized = stored(docs.select(F.col(doc_id).alias("doc_id"), F.xxhash64(text).alias("text_key"),
                               F.col(source).alias("source"), word_count(F.col(text)).alias("size")), "mix-sizes")
    sources = sized.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("n"))
    sources = sources.withColumn("source_rank", F.row_number().over(W.orderBy(F.col("source").asc_nulls_last())))
    weight = F.array(*map(F.lit, weights))[F.pmod(F.col("source_rank") - 1, F.lit(len(weights)))]
    sources = source_targets(sources.withColumn("weight", weight), max_repeats)
    blocks = F.ceil(F.col("source_size") / block_words)
    quota = F.round(F.col("target") * blocks / F.col("source_size")).cast("long")
    sources = stored(sources.withColumn("blocks", blocks).withColumn(
        "quota", F.when(F.col("source_size") > 0, F.least(quota, blocks * max_repeats)).otherwise(0)), "mix-sources")

    # running sums in runs of a bounded length, then over the runs: a large source is spread over many tasks
    run = F.pmod(F.xxhash64("doc_id", "text_key"), F.ceil(F.col("n") / ROWS_PER_RUN) + F.lit(63))
    placed = sized.withColumnRenamed("source", "_source").join(
        sources, F.col("_source").eqNullSafe(F.col("source"))).drop("_source").withColumn("run", run)
    runs = placed.groupBy("source_rank", "run").agg(F.sum("size").alias("words"))
    earlier = W.partitionBy("source_rank").orderBy("run").rowsBetween(W.unboundedPreceding, -1)
    runs = runs.select("source_rank", "run", F.coalesce(F.sum("words").over(earlier), F.lit(0)).alias("offset"))
    within = W.partitionBy("source_rank", "run").orderBy("text_key", "doc_id").rowsBetween(W.unboundedPreceding, -1)
    documents = placed.withColumn("before", F.coalesce(F.sum("size").over(within), F.lit(0))).join(
        runs, ["source_rank", "run"]).withColumn("start", F.col("offset") + F.col("before"))
    documents = stored(documents.select("doc_id", "text_key", "source", "source_rank", "size", "source_size", "target",
                                        "start"), "mix-documents")

    shards = F.ceil(F.sum("quota").over(W.partitionBy()) / SHARD_BLOCKS)
    rows = sources.withColumn("shards", shards).filter("quota > 0").withColumn(
        "first", F.explode(F.sequence(F.lit(0).cast("long"), F.col("quota") - 1, F.lit(SLOTS_PER_ROW).cast("long"))))
    last = F.least(F.col("first") + SLOTS_PER_ROW, F.col("quota")) - 1
    slots = spread(rows, "source_rank", "first").withColumn("slot", F.explode(F.sequence("first", last)))
    key = (F.lit(seed), F.col("source_rank"), F.floor(F.col("slot") / F.col("blocks")))
    slots = slots.select("source_rank", "slot", F.pmod(F.xxhash64(F.lit(seed), "source_rank", "slot"), "shards").alias("shard"),
                         permuted(F.pmod("slot", "blocks"), F.col("blocks"), *key).alias("block"))
    return Mix(sources, documents, slots, block_words)


def mixed_blocks(docs: DataFrame, mix: Mix, doc_id: str = "doc_id", text: str = "text", source: str = "source") -> DataFrame:
    """The mix itself, in the columns of ``docs``: a row for each block that fills a slot.

    The id is the block's number in the mix: its shard, shifted left by ``PLACE_BITS``, plus its place there, which is random.
    The text is that of the documents in the block with all their white space, a line break between two documents. Other
    columns have the value that the block's documents share, else null.
    """
    # rows that are equal in id, text and source are told apart by their number only; a struct holds nulls as equal values
    pieces = mix.pieces().groupBy(F.struct("doc_id", "text_key", "source").alias("_same"), "start", "source_rank").agg(
        F.collect_list(F.struct("block", "first_word", "n_words")).alias("pieces"))
    pieces = pieces.groupBy("_same").agg(F.sort_array(F.collect_list(F.struct("start", "source_rank", "pieces"))).alias("_copies"))
    same = F.struct(F.col(doc_id).alias("doc_id"), F.xxhash64(text).alias("text_key"), F.col(source).alias("source"))
    # of the very type of the pieces' key, nullable fields included: the join then finds the texts where the numbering put them
    rows = docs.select(F.struct("*").alias("_doc"), same.cast(pieces.schema["_same"].dataType).alias("_same"))
    copy = F.row_number().over(W.partitionBy("_same").orderBy(F.lit(0)))
    at = F.get("_copies", F.col("_copy") - 1)
    joined = rows.withColumn("_copy", copy).join(pieces, "_same").select(
        "_doc", at["source_rank"].alias("source_rank"), at["start"].alias("piece"), at["pieces"].alias("_pieces"))
    joined = joined.withColumn("_words", F.regexp_extract_all(F.col("_doc")[text], F.lit(r"(?:^[\x20\x09-\x0D]+)?[^\x20\x09-\x0D]+[\x20\x09-\x0D]*"), F.lit(0)))
    cut = F.transform("_pieces", lambda p: F.struct(p["block"].alias("block"), F.array_join(
        F.slice("_words", p["first_word"].cast("int"), p["n_words"].cast("int")), "").alias("text")))
    parts = joined.select("_doc", "source_rank", "piece", F.explode(cut).alias("_piece"))
    parts = parts.withColumn("block", F.col("_piece.block"))
    others = [c for c in docs.columns if c not in (doc_id, text)]
    shared = [F.when(F.min(F.col("_doc")[c]) == F.max(F.col("_doc")[c]), F.min(F.col("_doc")[c])).alias(f"_{i}") for i, c in enumerate(others)]
    texts = F.sort_array(F.collect_list(F.struct("piece", "_piece.text")))["text"]
    blocks = parts.groupBy("source_rank", "block").agg(F.array_join(texts, "\n").alias("_text"), *shared)
    order = W.partitionBy("shard").orderBy(F.xxhash64("source_rank", "slot"), "source_rank", "slot")
    number = F.shiftleft(F.col("shard").cast("long"), PLACE_BITS) + F.row_number().over(order) - 1
    # slots grow with the words, which Spark cannot foresee: they go to the blocks by a shuffle, never whole to every task
    filled = blocks.join(mix.slots.withColumn("_number", number).hint("shuffle_hash"), ["source_rank", "block"])
    names = {doc_id: "_number", text: "_text"} | {c: f"_{i}" for i, c in enumerate(others)}
    return filled.select(*[F.col(names[c]).cast(docs.schema[c].dataType).alias(c) for c in docs.columns])
