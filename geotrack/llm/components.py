"""Connected components of a link table, as repeated joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from geotrack.llm.storage import stored


def connected_components(links: DataFrame) -> DataFrame:
    """Label every linked node with the smallest node it can reach.

    ``links`` has long columns ``a`` and ``b``; the result has ``node`` and ``label``, one row per node of a
    link between different nodes. Each step hangs a node's larger neighbours, then its smaller ones, on the
    smallest; the links end up as stars after a number of steps that grows with the logarithm of the largest
    component. Every step's links are written to the shared work folder.
    """
    links = stored(links.filter("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                   .distinct(), "component-links")
    state = None
    while (now := _digest(links)) != state:
        state = now
        links = stored(_small_star(_large_star(links)), "component-links")
    return links.select(F.col("a").alias("node"), F.col("b").alias("label"))


def _digest(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())


def _large_star(links: DataFrame) -> DataFrame:
    both = links.union(links.select("b", "a"))
    least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m"))
    # b is below a in every link, so b's larger neighbours are the link's a side
    return links.join(least.withColumnRenamed("a", "b"), "b").select("a", F.col("m").alias("b")).distinct()


def _small_star(links: DataFrame) -> DataFrame:
    least = links.groupBy("a").agg(F.min("b").alias("m"))
    moved = links.join(least, "a").filter("b <> m").select(F.col("b").alias("a"), F.col("m").alias("b"))
    return moved.union(least.select("a", F.col("m").alias("b"))).distinct()
