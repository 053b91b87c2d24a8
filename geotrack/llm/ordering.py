"""Row positions inside groups of any size, without sending a group to one task."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from geotrack.llm.storage import stored


def numbered(df: DataFrame, group: str, *order: Column | str, name: str = "position") -> DataFrame:
    """``df`` with each row's place in its group, from 0, by ``order``; null is a group of its own.

    Rows are sorted into ranges over all tasks and counted there. Only a group that goes on from the range before
    needs an offset, so at most one row per range is broadcast. Rows equal in ``order`` follow each other in any order.
    """
    at = df.columns.index(group)
    schema = T.StructType([*df.schema.fields, T.StructField("_range", T.IntegerType()), T.StructField(name, T.LongType())])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, seen = None, 0
        for batch in batches:
            if not batch.num_rows:
                continue
            keys = batch.column(at)
            codes = keys.dictionary_encode(null_encoding="encode").indices.to_numpy(zero_copy_only=False)
            starts = np.concatenate([[0], np.flatnonzero(np.diff(codes)) + 1])
            place = np.arange(batch.num_rows) - np.repeat(starts, np.diff([*starts, batch.num_rows]))
            if last is not None and keys[0].as_py() == last[0]:
                place[:starts[1] if len(starts) > 1 else None] += seen
            last, seen = (keys[-1].as_py(),), int(place[-1]) + 1
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(place, pa.int64())], names=[f.name for f in schema])

    laid = df.repartitionByRange(group, *order).sortWithinPartitions(group, *order)
    rows = stored(laid.withColumn("_range", F.spark_partition_id()).mapInArrow(count, schema), "numbered")
    before = F.sum("_n").over(Window.partitionBy(group).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1))
    sizes = rows.groupBy(group, "_range").agg(F.count("*").alias("_n"))
    offsets = sizes.select(F.col(group).alias("_group"), F.col("_range").alias("_at"), before.alias("_before")).filter("_before > 0")
    same = rows[group].eqNullSafe(offsets["_group"]) & (rows["_range"] == offsets["_at"])
    return rows.join(F.broadcast(offsets), same, "left").select(
        *df.columns, (F.col(name) + F.coalesce("_before", F.lit(0))).alias(name))
