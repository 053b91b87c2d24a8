"""Layout, ordering and sampling operators: sort, sample, key, range and cell layouts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from geotrack.functions.keys import z2
from geotrack.session import work_dir


def sort_rows(df: DataFrame, keys: list[Column]) -> DataFrame:
    """Global sort (range-partitioned by Spark, so it spreads over all tasks)."""
    return df.orderBy(*keys)


def _by_range(df: DataFrame, partitions: int | None, *order: Column | str) -> DataFrame:
    """Range partitions in ``order``; without a number, Spark sizes them to the data."""
    return df.repartitionByRange(partitions, *order) if partitions else df.repartitionByRange(*order)


def add_surrogate_key(df: DataFrame, order: list[Column], partitions: int | None = None, name: str = "gid") -> DataFrame:
    """Number rows 1..n in ``order`` without a single-partition window.

    Rows are range-partitioned and sorted on ``order``; within a partition the
    position is the consecutive part of ``monotonically_increasing_id``; each
    partition's offset is the running total of the partition sizes before it, a
    table with one row per partition. The keyed layout is checkpointed to the work
    folder so that sizes and positions come from one evaluation.
    """
    laid_out = _by_range(df, partitions, *order).sortWithinPartitions(*order)
    keyed = laid_out.withColumn("_mid", F.monotonically_increasing_id()) \
        .withColumn("_pid", F.shiftright(F.col("_mid"), 33))
    # range bounds come from sampling seeded per evaluation, so the layout is
    # materialised once and both the sizes and the positions are read from it
    work_dir(df.sparkSession)
    keyed = keyed.checkpoint(eager=True)
    sizes = keyed.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    offsets = sizes.withColumn("_offset", F.coalesce(
        F.sum("_n").over(Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
    local = F.col("_mid") - F.shiftleft(F.col("_pid"), 33)
    return (keyed.join(F.broadcast(offsets.select("_pid", "_offset")), on="_pid")
            .withColumn(name, (F.col("_offset") + local + 1).cast("long"))
            .drop("_mid", "_pid", "_offset"))


def sample_every_nth(df: DataFrame, order: list[Column], n: int = 4, partitions: int | None = None) -> DataFrame:
    """Rows whose 1-based position in ``order`` is divisible by ``n``."""
    keyed = add_surrogate_key(df, order, partitions, name="_pos")
    return keyed.filter(F.col("_pos") % n == 0).drop("_pos")


def sample_rows(df: DataFrame, key: str, k: int, seed: int) -> DataFrame:
    """``k`` distinct rows in a repeatable random order: top-k on a seeded hash of the key."""
    return df.orderBy(F.xxhash64(F.col(key), F.lit(seed)), F.col(key)).limit(k)


def partition_by_key(df: DataFrame, keys: list[Column], n: int) -> DataFrame:
    return df.repartition(n, *keys)


def partition_by_range(df: DataFrame, key: Column, n: int) -> DataFrame:
    """Ordered, non-overlapping key ranges per partition (NULLs in the first)."""
    return df.repartitionByRange(n, key)


def partition_sizes(df: DataFrame) -> DataFrame:
    """Rows per physical partition."""
    return df.groupBy(F.spark_partition_id().alias("partition_id")).agg(F.count(F.lit(1)).alias("row_count"))


def percent_rank_buckets(df: DataFrame, value: str, n: int = 100, partitions: int | None = None) -> DataFrame:
    """``bucket`` = integer part of percent_rank(value) * n, without a one-task window.

    rank = 1 + rows with a smaller value. Counts per distinct value are laid out in
    value ranges; each range's running total comes from its own sorted partition plus
    the totals of the ranges before it (a table with one row per partition).
    """
    v = F.col(value)
    counts = df.filter(v.isNotNull()).groupBy(value).agg(F.count(F.lit(1)).alias("_c"))
    cum = running_total(counts, value, "_c", partitions)
    total = counts.agg(F.sum("_c").alias("_total"))
    ranks = cum.join(F.broadcast(total), how="cross").withColumn(
        "_pr", F.when(F.col("_total") > 1, F.col("_before") / (F.col("_total") - 1)).otherwise(F.lit(0.0)))
    buckets = ranks.select(value, (F.col("_pr") * n).cast("int").alias("bucket"))
    return df.join(buckets, on=value, how="left")


def running_total(df: DataFrame, order_col: str, value_col: str, partitions: int | None = None) -> DataFrame:
    """Add ``_before``: sum of ``value_col`` over rows earlier in ``order_col`` (distinct keys)."""
    laid_out = (_by_range(df, partitions, order_col).sortWithinPartitions(order_col)
                .withColumn("_p", F.spark_partition_id()))
    schema = T.StructType(list(laid_out.schema.fields) + [T.StructField("_local_before", T.LongType())])

    def local_sums(batches):
        carried = 0
        for pdf in batches:
            vals = pdf[value_col].astype("int64")
            pdf["_local_before"] = vals.cumsum() - vals + carried
            carried += int(vals.sum())
            yield pdf

    work_dir(df.sparkSession)
    local = laid_out.mapInPandas(local_sums, schema).checkpoint(eager=True)
    sums = local.groupBy("_p").agg(F.sum(value_col).alias("_ps"))
    offsets = sums.withColumn("_off", F.coalesce(
        F.sum("_ps").over(Window.orderBy("_p").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
    return (local.join(F.broadcast(offsets.select("_p", "_off")), on="_p")
            .withColumn("_before", F.col("_off") + F.col("_local_before"))
            .drop("_p", "_off", "_local_before"))


def balanced_cells(points: DataFrame, x: str = "x", y: str = "y", max_rows: int = 5000,
                   bits: int = 18) -> DataFrame:
    """Z-order quadtree cells holding at most ``max_rows`` points each.

    Counts are taken once at the finest level and rolled up level by level on the
    count tables (never on the points); a cell is final when it is within the cap
    (or at the finest level) and its parent is not.
    """
    keyed = points.filter(F.col(x).isNotNull() & F.col(y).isNotNull()).select(z2(F.col(x), F.col(y), bits).alias("z"))
    level_counts = keyed.groupBy("z").agg(F.count(F.lit(1)).alias("point_count")) \
        .select(F.lit(bits).alias("level"), F.col("z").alias("cell"), "point_count")
    # roll the counts up one level at a time; each level's table is at most a quarter
    # of the one below, so all levels together cost about a third more than the finest
    per_level = [level_counts]
    for level in range(bits - 1, -1, -1):
        level_counts = level_counts.groupBy(F.shiftright(F.col("cell"), 2).alias("cell")).agg(
            F.sum("point_count").alias("point_count")).select(F.lit(level).alias("level"), "cell", "point_count")
        per_level.append(level_counts)
    counts = per_level[0]
    for more in per_level[1:]:
        counts = counts.unionByName(more)
    work_dir(points.sparkSession)
    counts = counts.checkpoint(eager=True)
    parents = counts.select((F.col("level") + 1).alias("level"), F.col("cell").alias("parent"),
                            F.col("point_count").alias("parent_count"))
    with_parent = counts.withColumn("parent", F.shiftright(F.col("cell"), 2)) \
        .join(parents, on=["level", "parent"], how="left")
    final = with_parent.filter(((F.col("point_count") <= max_rows) | (F.col("level") == bits))
                               & (F.col("parent_count").isNull() | (F.col("parent_count") > max_rows)))

    def compact(v: Column, offset: int) -> Column:
        out = F.lit(0).cast("long")
        for k in range(bits):
            out = out.bitwiseOR(F.shiftleft(F.shiftright(v, 2 * k + offset).bitwiseAND(F.lit(1)), k))
        return out

    cx, cy = compact(F.col("cell"), 0), compact(F.col("cell"), 1)
    width = F.lit(360.0) / F.pow(F.lit(2.0), F.col("level"))
    height = F.lit(180.0) / F.pow(F.lit(2.0), F.col("level"))
    return final.select(
        F.col("level").cast("int").alias("level"), F.col("cell").cast("long").alias("cell"),
        F.col("point_count").cast("long").alias("point_count"),
        (cx * width - 180.0).alias("xmin"), (cy * height - 90.0).alias("ymin"),
        ((cx + 1) * width - 180.0).alias("xmax"), ((cy + 1) * height - 90.0).alias("ymax"))
