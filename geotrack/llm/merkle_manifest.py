"""Merkle manifest of a dataset: a digest for every row, every group and the whole, and a proof for every row.

The rows of a group are the leaves of a tree in which two neighbours, or a last one alone, make the node above. The
groups' roots are the leaves of one more tree, whose root stands for the dataset. Trees are built ``LEVELS_AT_ONCE``
levels at a time, in blocks that any task can hold, and stored as node rows: each has the siblings on the way through its
block and a link to the block's top. A recursive query climbs these links from every row, appending the siblings and
folding the row's digest into them; a dataset of any size takes few steps, since each covers many levels.

Rows may repeat or have nulls anywhere; rows that are equal in ``order`` are told apart by their digest. An empty table
gives an empty result.
"""

from __future__ import annotations

import uuid
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from geotrack.llm.ordering import numbered
from geotrack.llm.storage import stored

LEVELS_AT_ONCE = 10
NODE = "struct<tree:long,height:int,position:long>"
TOP_TREE = -1

CLIMB = """
WITH RECURSIVE climb AS (
  SELECT row, leaf, parent, path.proof AS proof, path.folded AS folded, CAST(NULL AS STRING) AS subroot
  FROM (SELECT row, leaf, parent, {start} AS path FROM {leaves})
  UNION ALL
  SELECT row, leaf, parent, path.proof, path.folded, subroot
  FROM (SELECT c.row, c.leaf, n.parent, {step} AS path, coalesce(c.subroot, n.subroot) AS subroot
        FROM climb c JOIN {nodes} n ON n.node = c.parent)
)
SELECT row, leaf, subroot, lower(hex(proof)) AS proof, folded FROM climb WHERE parent IS NULL
"""
# appends the siblings to a proof and folds a digest into them; siblings are kept as bytes, which take half the space
PASS = """named_struct('proof', aggregate(siblings, {proof}, (p, s) -> concat(p, s.before, s.after)),
 'folded', aggregate(siblings, {digest}, (d, s) -> sha2(concat(lower(hex(s.before)), d, lower(hex(s.after))), 256)))"""


def row_digest(*values: Column) -> Column:
    """SHA-256 of the values in turn, each as its UTF-8 byte count, ``:`` and its text; null as ``-``."""
    texts = [v.cast("string") for v in values]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-"))
                             for t in texts]), 256)


def _blocks(nodes: DataFrame) -> DataFrame:
    """Blocks of ``nodes`` (``tree``, ``size``, ``position``, ``digest``, ``row``) with all levels inside the block.

    ``levels[0]`` has the digests of the block's nodes and the last level its top alone.
    """
    members = F.sort_array(F.collect_list(F.struct("position", "digest", "row"))).alias("members")
    block = F.shiftright("position", LEVELS_AT_ONCE).alias("block")
    found = nodes.groupBy("tree", "size", block).agg(members)
    height = F.least(F.lit(LEVELS_AT_ONCE), F.ceil(F.log2("size")).cast("int"))
    above = """aggregate(sequence(1, height), array(members.digest), (levels, k) -> concat(levels, array(transform(
        sequence(0, (size(element_at(levels, -1)) - 1) div 2),
        i -> sha2(concat(element_at(levels, -1)[2 * i], coalesce(get(element_at(levels, -1), 2 * i + 1), '')), 256)))))"""
    levels = F.when(F.col("size") == 1, F.array("members.digest")).otherwise(F.expr(above))
    return found.withColumn("height", height).withColumn("levels", levels)


def _node_rows(blocks: DataFrame, height: int) -> DataFrame:
    """One row per node of the blocks: its link to the block's top and the siblings on the way there."""
    siblings = """transform(slice(levels, 1, height), (level, k) -> named_struct(
        'before', if(shiftright(i, k) % 2 = 1, unhex(get(level, shiftright(i, k) - 1)), X''),
        'after', if(shiftright(i, k) % 2 = 0, coalesce(unhex(get(level, shiftright(i, k) + 1)), X''), X'')))"""
    each = F.expr(f"inline(transform(members, (m, i) -> named_struct('at', m.position, 'digest', m.digest, 'row', m.row, "
                  f"'siblings', {siblings})))")
    whole = F.col("size") <= 1 << LEVELS_AT_ONCE  # the block's top is the tree's root
    up = F.when(~whole, F.struct("tree", F.lit(height + 1).alias("height"), F.col("block").alias("position"))).when(
        F.col("tree") != TOP_TREE, F.struct(F.lit(TOP_TREE).cast("long").alias("tree"), F.lit(0).alias("height"),
                                            F.col("tree").alias("position")))
    rows = blocks.select("tree", up.cast(NODE).alias("parent"), each)
    return rows.select(F.struct("tree", F.lit(height).alias("height"), F.col("at").alias("position")).cast(NODE).alias("node"),
                       "parent", "digest", "siblings", "row")


def _grow(nodes: DataFrame) -> tuple[list[DataFrame], DataFrame]:
    """Node rows of every height of the given trees, and the root of each tree."""
    rows, roots = [], []
    while True:
        blocks = stored(_blocks(nodes), "manifest-levels")
        rows.append(_node_rows(blocks, len(rows)))
        top = F.element_at("levels", -1)[0]
        whole = F.col("size") <= 1 << LEVELS_AT_ONCE
        roots.append(blocks.filter(whole).select("tree", top.alias("digest")))
        size = F.shiftright(F.col("size") + (1 << LEVELS_AT_ONCE) - 1, LEVELS_AT_ONCE)
        nodes = blocks.filter(~whole).select("tree", size.alias("size"), F.col("block").alias("position"), top.alias("digest"),
                                             F.lit(None).cast(nodes.schema["row"].dataType).alias("row"))
        if nodes.isEmpty():
            every = roots[0]
            for more in roots[1:]:
                every = every.union(more)
            return rows, every


def _with_top(levels: list[DataFrame], top_levels: list[DataFrame]) -> DataFrame:
    """Node rows above the leaves' blocks; a group's last ones go on through the first block of the top tree."""
    first = top_levels[0].select("node", "parent", "siblings", F.col("digest").alias("subroot"))
    nodes = first
    for more in top_levels[1:]:
        nodes = nodes.union(more.select("node", "parent", "siblings", F.lit(None).cast("string")))
    on = first.select(*[F.col(c).alias(f"top_{c}") for c in first.columns])
    for level in levels:
        ends = F.col("top_node").isNotNull()
        nodes = nodes.union(level.join(on, F.col("parent") == F.col("top_node"), "left").select(
            "node", F.when(ends, F.col("top_parent")).otherwise(F.col("parent")),
            F.when(ends, F.concat("siblings", "top_siblings")).otherwise(F.col("siblings")), "top_subroot"))
    return nodes


@contextmanager
def _unlimited_recursion(spark: SparkSession):
    """Spark stops recursive queries at a number of rows that is meant to catch endless ones; this one always ends."""
    key = "spark.sql.cteRecursionRowLimit"
    before = spark.conf.get(key)
    spark.conf.set(key, "-1")
    try:
        yield
    finally:
        spark.conf.set(key, before)


def prove_rows(rows: DataFrame, group: str, order: str, digest: str, presented: str) -> DataFrame:
    """Build the manifest of ``rows`` and check a presented digest of each row against it.

    ``digest`` is the column of the row's true digest and ``presented`` that of the digest to check. The result has the
    other columns of ``rows`` and ``leaf``, ``subroot`` (the group's root), ``root``, ``proof`` (the siblings from the row
    up to the root, as one text), ``folded_root`` (the root that the presented digest leads to) and ``verified``.
    """
    spark = rows.sparkSession
    carried = F.struct(*[F.col(c) for c in rows.columns if c != digest]).alias("row")
    leaves = numbered(stored(rows, "manifest-leaves").select(
        F.col(group).alias("group"), F.col(order).alias("order"), F.col(digest).alias("digest"), carried), "group", "order", "digest")
    sizes = leaves.groupBy("group").agg(F.count("*").alias("size")).withColumn("all", F.lit(0))
    trees = numbered(sizes, "all", "group", name="tree").withColumnRenamed("group", "tree_group")
    leaves = leaves.join(trees, leaves["group"].eqNullSafe(trees["tree_group"]))
    levels, subroots = _grow(leaves.select("tree", "size", "position", "digest", "row"))
    top = subroots.select(F.lit(TOP_TREE).cast("long").alias("tree"), F.lit(trees.count()).cast("long").alias("size"),
                          F.col("tree").alias("position"), "digest", F.lit(None).cast(leaves.schema["row"].dataType).alias("row"))
    top_levels, roots = _grow(top)
    views = {name: f"manifest_{name}_{uuid.uuid4().hex}" for name in ("leaves", "nodes")}
    levels[0].withColumnRenamed("digest", "leaf").createTempView(views["leaves"])
    stored(_with_top(levels[1:], top_levels), "manifest-nodes").createTempView(views["nodes"])
    query = CLIMB.format(start=PASS.format(proof="X''", digest=f"row.`{presented}`"),
                         step=PASS.format(proof="c.proof", digest="c.folded"), **views)
    with _unlimited_recursion(spark):
        climbed = stored(spark.sql(query), "manifest-proofs")
    for view in views.values():
        spark.catalog.dropTempView(view)
    root = F.lit((roots.first() or {"digest": None})["digest"]).cast("string")
    return climbed.select(*[F.col("row")[c].alias(c) for c in rows.columns if c not in (digest, presented)], "leaf", "subroot",
                          root.alias("root"), "proof", F.col("folded").alias("folded_root"), (F.col("folded") == root).alias("verified"))
