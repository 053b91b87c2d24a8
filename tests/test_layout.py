"""Layouts and samples: balanced cells, sampling, ranks and range layouts on real tables."""

from __future__ import annotations

from pyspark.sql import functions as F

from geotrack.plans import layouts, preparation


def test_balanced_cells_partition_the_points(spark, data_root):
    data = f"{data_root}/sf0.01"
    cells = preparation.balanced_cells(spark, data, max_rows=300)
    rows = cells.collect()
    pts = spark.read.parquet(f"{data}/address_points.parquet").filter(
        "longitude IS NOT NULL AND latitude IS NOT NULL").count()
    assert sum(r.point_count for r in rows) == pts
    assert all(r.point_count <= 300 or r.level == 18 for r in rows)
    # no final cell contains another: no cell is an ancestor of a different final cell
    keys = {(r.level, r.cell) for r in rows}
    for level, cell in keys:
        for up in range(1, level + 1):
            assert (level - up, cell >> (2 * up)) not in keys


def test_sample_rows_is_repeatable_and_distinct(spark, small_dir):
    a = [r.gid for r in layouts.sample_rows(spark, small_dir).collect()]
    b = [r.gid for r in layouts.sample_rows(spark, small_dir).collect()]
    assert a == b and len(a) == len(set(a)) == 100


def test_longitude_ranges_are_ordered(spark, small_dir):
    df = layouts.partition_by_longitude_range(spark, small_dir, 8)
    bounds = (df.groupBy(F.spark_partition_id().alias("p"))
              .agg(F.min("longitude").alias("lo"), F.max("longitude").alias("hi")).orderBy("p").collect())
    filled = [(r.lo, r.hi) for r in bounds if r.lo is not None]
    assert all(a[1] <= b[0] for a, b in zip(filled, filled[1:]))
