"""Values at the edge of what the expressions and writers handle. All rows are made up."""

from __future__ import annotations

import glob

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from geotrack.functions.csvline import optional_decimal
from geotrack.functions.keys import xz2
from geotrack.functions.wkt import parse_wkt, to_wkt
from geotrack.operators.geometry_ops import centroid_sums
from geotrack.operators.spatial_join import part_contains_sql
from geotrack.plans.preparation import prepare_boundary_layer, subdivide_boundaries
from geotrack.session import new_output_path
from geotrack.sources.feeds import points_from_lines
from geotrack.sources.geoparquet import write_geoparquet


def parsed(spark, *texts):
    return parse_wkt(spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, w string"), "w", "g")


def test_wkt_has_no_exponents(spark):
    text = parsed(spark, "LINESTRING (1E7 -2.5E-31, 3 1.25E9, 0.0001 -4)").select(to_wkt(F.col("g"))).first()[0]
    assert text == "LINESTRING (10000000.0 -0." + "0" * 30 + "25, 3.0 1250000000.0, 0.0001 -4.0)"


def test_ring_without_area_adds_nothing(spark):
    rows = parsed(spark, "MULTIPOLYGON (((0 0, 2 0, 2 2, 0 2, 0 0)), ((5 5, 6 6, 7 7, 5 5)))", "POLYGON ((1 1, 2 2, 3 3, 1 1))")
    sums = [tuple(r.s) for r in rows.orderBy("i").select(centroid_sums(F.col("g.parts")).alias("s")).collect()]
    assert sums == [(4.0, 4.0, 4.0), (0.0, 0.0, 0.0)]


def test_numbers_beyond_a_double_are_refused(spark):
    value, ok = optional_decimal(F.col("t"))
    rows = spark.createDataFrame([("1e999",), ("-1e999",), ("1e300",), ("",), ("x",)], "t string").select(ok).collect()
    assert [r[0] for r in rows] == [False, False, True, True, False]


def test_lines_without_a_point_give_no_row(spark):
    lines = [("f", i, t) for i, t in enumerate(["a,1.5,2,x", "", "a", "a,1", "a,1e999,2", "a,1,b", "a,3,4\r"])]
    found = points_from_lines(spark.createDataFrame(lines, "file_name string, line_no long, line string")).collect()
    assert sorted((r.line_no, r.x, r.y, r.carry) for r in found) == [(0, 1.5, 2.0, "a\tx"), (6, 3.0, 4.0, "a")]


def test_xz2_keys_tell_places_apart(spark):
    boxes = [(140 + i / 10, -30 - i / 20, 140 + i / 10 + size, -30 - i / 20 + size) for i in range(40) for size in (0.01, 0.5)]
    keys = spark.createDataFrame(boxes, "a double, b double, c double, d double").select(
        xz2(F.col("a"), F.col("b"), F.col("c"), F.col("d"), 18)).collect()
    assert len(set(keys)) > 40


def test_geoparquet_files_follow_the_sort(spark):
    points = spark.range(2000).withColumn("w", F.concat(F.lit("POINT ("), "id", F.lit(" 1)")))
    ordered = parse_wkt(points, "w", "geom").drop("w").repartitionByRange(7, "id").sortWithinPartitions("id")
    path = new_output_path(spark, "points")
    write_geoparquet(ordered, path, geometry_types=["Point"])
    files = sorted(glob.glob(path.removeprefix("file:") + "/part-*.parquet"))
    assert len(files) > 1 and [i for f in files for i in pq.read_table(f)["id"].to_pylist()] == list(range(2000))


@pytest.mark.parametrize("edges, inside", [(5000, True), (4999, True)])
def test_many_edges_through_one_point(spark, edges, inside):
    """However many edges meet the point, it lies on them."""
    edge = "named_struct('x1', 0D, 'y1', 0D, 'x2', 2D, 'y2', 2D)"
    part = f"named_struct('full', false, 'edges', array_repeat({edge}, {edges}))"
    row = spark.sql(f"SELECT {part} AS p, 1D AS x, 1D AS y").selectExpr(part_contains_sql("p", "x", "y")).first()
    assert row[0] is inside


@pytest.mark.parametrize("job, limit", [(subdivide_boundaries, 100), (prepare_boundary_layer, 512)])
def test_pieces_count_their_vertices(spark, small_dir, job, limit):
    rows = job(spark, small_dir).select("vertex_count", (F.regexp_count("wkt", F.lit(",")) + 1).alias("pairs"))
    worst = rows.agg(F.max("vertex_count"), F.max(F.abs(F.col("vertex_count") - F.col("pairs"))), F.min("vertex_count")).first()
    assert limit / 2 < worst[0] <= limit and worst[1] == 0 and worst[2] >= 4
