"""Shapes in several coordinate systems brought to longitude and latitude, and their export."""

from __future__ import annotations

import glob
import os

import pytest
from pyspark.sql import functions as F

from geotrack.functions.projection import AUSTRALIAN_ALBERS
from geotrack.functions.unproject import to_degrees
from geotrack.plans.source_layers import export_pieces, export_source_layers, project_source_shapes, shapes_in_degrees


def test_known_positions(spark):
    albers = [(3577, *AUSTRALIAN_ALBERS.forward_py(lon, lat), lon, lat) for lon, lat in ((112.5, -43.2), (153.6, -9.1), (132.0, -25.0))]
    rows = [(3577, 1755399.60, -3829168.38, 151.15, -33.88), (28355, 273741.297, 5796489.777, 144.42486789, -37.95103342),
            (28356, 500000.0, 10000000.0, 153.0, 0.0), (4283, 150.0, -30.0, 150.0, -30.0), *albers]
    found = spark.createDataFrame(rows, "srid int, x double, y double, lon double, lat double").select(
        "srid", "lon", "lat", to_degrees(F.struct("x", "y"), F.col("srid")).alias("at")).collect()
    for row in found:
        assert (row["at"].x, row["at"].y) == pytest.approx((row.lon, row.lat), abs=2e-7 if row.srid == 3577 else 2e-8)


SHAPES = [
    (1, "a", "marks", 4326, "point(150 -30)"), (2, None, "marks", 4283, "POINT Z (150 -30 2)"), (3, "c", "marks", None, "POINT (1 2)"),
    (4, "d", "marks", 4326, "POINT EMPTY"), (5, "e", "gone", 4326, None), (6, "f", "gone", 9999, "MULTIPOINT (1 2, 3 4)"),
    (7, "g", "lines", 4326, "LINESTRING (" + ", ".join(f"{140 + i / 100} -30" for i in range(1200)) + ")"),
    (8, "h", "lines", 4326, "POLYGON ((0 0, 0 1, 1 1, 1 0))"),
]
COLUMNS = "shape_id long, label string, layer string, srid int, geom_text string"


def test_errors_and_empty_shapes(spark, tmp_path):
    spark.createDataFrame(SHAPES, COLUMNS).write.parquet(f"{tmp_path}/source_shapes.parquet")
    rows = {r.shape_id: r for r in project_source_shapes(spark, str(tmp_path)).collect()}
    assert {k: r.error for k, r in rows.items() if r.error} == {2: "unreadable", 3: "unknown srid", 5: "missing", 6: "unknown srid"}
    assert (rows[1].kind, rows[1].wkt, rows[1].vertex_count) == ("POINT", "POINT (150.0 -30.0)", 1)
    assert (rows[4].vertex_count, rows[4].xmin, rows[4].wkt) == (0, None, "POINT EMPTY")
    assert (rows[6].kind, rows[6].vertex_count, rows[6].xmin, rows[6].wkt) == (None, None, None, None)

    report = {r.layer: r for r in export_source_layers(spark, str(tmp_path)).collect()}
    assert (report["marks"].row_count, report["marks"].exported_count, report["marks"].kinds, report["marks"].srids) == (4, 1, ["POINT"], [4326])
    assert (report["gone"].status, report["gone"].kinds, report["gone"].srids, report["gone"].xmin) == ("skipped", [], [], None)
    work = spark.sparkContext.getConf().get("spark.checkpoint.dir")
    written = max(glob.glob(f"{work}/source-layers/*"), key=os.path.getmtime)
    assert sorted(x for x in os.listdir(f"{written}/pieces") if "=" in x) == ["layer=lines", "layer=marks"]
    assert {r.shape_id: r.error for r in spark.read.parquet(f"{written}/rejected").collect()} == {
        2: "unreadable", 3: "unknown srid", 4: "empty", 5: "missing", 6: "unknown srid"}


def test_long_lines_are_cut_and_joined_at_their_ends(spark):
    pieces = export_pieces(shapes_in_degrees(spark.createDataFrame(SHAPES[6:7], COLUMNS))).select("piece.parts").collect()
    lines = sorted([[(v.x, v.y) for v in p.parts[0][0]] for p in pieces])
    assert [len(x) for x in lines] == [512, 512, 178]
    assert all(a[-1] == b[0] for a, b in zip(lines, lines[1:]))
    assert len(set().union(*lines)) == 1200
