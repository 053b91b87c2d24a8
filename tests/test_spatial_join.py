"""Point-in-polygon tagging: edge cases, strategies and a brute-force comparison."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from geotrack.functions.wkt import parse_wkt
from geotrack.operators.spatial_join import (index_polygons, polygon_parts, shared_layout, tag_points,
                                             tag_points_copartitioned)

# two squares sharing the edge x = 2, the left one with a hole; a concave U on the right
POLYGONS = [
    ("A", "POLYGON ((0 0, 2 0, 2 2, 0 2, 0 0), (0.5 0.5, 1.5 0.5, 1.5 1.5, 0.5 1.5, 0.5 0.5))"),
    ("B", "POLYGON ((2 0, 4 0, 4 2, 2 2, 2 0))"),
    ("U", "POLYGON ((5 0, 8 0, 8 3, 7 3, 7 1, 6 1, 6 3, 5 3, 5 0))"),
    ("M", "MULTIPOLYGON (((10 10, 11 10, 11 11, 10 10)), ((12 12, 13 12, 13 13, 12 13, 12 12)))"),
    ("E", "POLYGON EMPTY"),
    ("X", None),
]

CASES = {
    "inside A": ((0.25, 0.25), {"A"}),
    "in the hole": ((1.0, 1.0), set()),
    "on the hole edge": ((0.5, 1.0), {"A"}),
    "on the shared edge": ((2.0, 1.0), {"A", "B"}),
    "on a shared vertex": ((2.0, 2.0), {"A", "B"}),
    "outside": ((-1.0, 1.0), set()),
    "level with a vertex": ((-1.0, 2.0), set()),
    "inside level with a vertex": ((3.0, 1.5), {"B"}),
    "in the U's notch": ((6.5, 2.0), set()),
    "in the U's arm": ((5.5, 2.0), {"U"}),
    "on the notch bottom": ((6.5, 1.0), {"U"}),
    "second part of M": ((12.5, 12.5), {"M"}),
    "negative": ((-3.0, -3.0), set()),
}


@pytest.fixture(scope="module")
def index(spark, tmp_path_factory):
    df = spark.createDataFrame(POLYGONS, "bdy_id string, wkt string")
    parts = polygon_parts(parse_wkt(df, "wkt", "geom").select("bdy_id", "geom"))
    return index_polygons(parts, ["bdy_id"], scale=4, stage_path=str(tmp_path_factory.mktemp("idx")))


@pytest.fixture(scope="module")
def points(spark):
    rows = [(i, float(x), float(y)) for i, (_, ((x, y), _)) in enumerate(CASES.items())]
    rows.append((len(rows), None, 1.0))
    return spark.createDataFrame(rows, "gid long, x double, y double")


def _pairs(df):
    return {(r.gid, r.bdy_id) for r in df.select("gid", "bdy_id").collect() if r.bdy_id is not None}


def expected_pairs():
    return {(i, b) for i, (_, (_, hits)) in enumerate(CASES.items()) for b in hits}


@pytest.mark.parametrize("strategy", ["broadcast", "shuffle", "auto"])
def test_edge_cases(index, points, strategy):
    assert _pairs(tag_points(points, index, strategy=strategy)) == expected_pairs()


def test_copartitioned_join_matches(index, points):
    assert _pairs(tag_points_copartitioned(points, index, 4)) == expected_pairs()


def test_busy_city_spreads_over_partitions(spark, index):
    # nine of ten points lie in one grid cell, across an edge of the hole in A
    draw = random.Random(5)
    rows = [(k, draw.uniform(0.4, 0.49) if k % 2 else draw.uniform(0.5, 0.6), draw.uniform(0.4, 0.6)) for k in range(3600)]
    rows += [(k, draw.uniform(-4, 14), draw.uniform(-4, 14)) for k in range(3600, 4000)]
    city = spark.createDataFrame(rows, "gid long, x double, y double")
    assert _pairs(tag_points_copartitioned(city, index, 8)) == _pairs(tag_points(city, index))
    laid_out, _ = shared_layout(city, index, 8)
    sizes = [r["count"] for r in laid_out.groupBy(F.spark_partition_id()).count().collect()]
    assert max(sizes) < 2.5 * len(rows) / 8


def test_left_join_keeps_every_point(index, points):
    out = tag_points(points, index, how="left").collect()
    assert {r.gid for r in out} == set(range(len(CASES) + 1))
    assert {(r.gid, r.bdy_id) for r in out if r.bdy_id} == expected_pairs()


def test_first_match_takes_smallest_key(index, points):
    out = {r.gid: r.bdy_id for r in tag_points(points, index, how="left", match="first").collect()}
    shared = list(CASES).index("on the shared edge")
    assert out[shared] == "A"


def test_no_nested_loop_or_cartesian_join(index, points):
    plan = tag_points(points, index)._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastNestedLoopJoin" not in plan and "CartesianProduct" not in plan


def _brute(polys, x, y):
    hits = set()
    for name, rings_list in polys:
        for rings in rings_list:
            inside = on = False
            for ring in rings:
                for (x1, y1), (x2, y2) in zip(ring, ring[1:]):
                    o = (x2 - x1) * (y - y1) - (y2 - y1) * (x - x1)
                    if o == 0 and min(x1, x2) <= x <= max(x1, x2) and min(y1, y2) <= y <= max(y1, y2):
                        on = True
                    if (y1 <= y < y2 and o > 0) or (y2 <= y < y1 and o < 0):
                        inside = not inside
            if inside or on:
                hits.add(name)
    return hits


def test_random_points_match_brute_force(spark, tmp_path):
    rnd = random.Random(7)
    polys = []
    rows = []
    for k in range(6):
        cx, cy = rnd.uniform(0, 3), rnd.uniform(0, 3)
        ring = []
        for i in range(12):
            import math
            a = 2 * math.pi * i / 12
            r = rnd.uniform(0.3, 1.2)
            ring.append((round(cx + r * math.cos(a), 3), round(cy + r * math.sin(a), 3)))
        ring.append(ring[0])
        polys.append((f"P{k}", [[ring]]))
        rows.append((f"P{k}", "POLYGON ((" + ", ".join(f"{x} {y}" for x, y in ring) + "))"))
    df = spark.createDataFrame(rows, "bdy_id string, wkt string")
    parts = polygon_parts(parse_wkt(df, "wkt", "geom").select("bdy_id", "geom"))
    pts = [(i, round(rnd.uniform(-1, 5), 3), round(rnd.uniform(-1, 5), 3)) for i in range(400)]
    # also every vertex, which lies on two edges
    pts += [(1000 + i, x, y) for i, (x, y) in enumerate(p for _, rl in polys for p in rl[0][0])]
    pdf = spark.createDataFrame(pts, "gid long, x double, y double")
    want = {(g, b) for g, x, y in pts for b in _brute(polys, x, y)}
    for scale in (1, 8, 64):
        idx = index_polygons(parts, ["bdy_id"], scale=scale, stage_path=str(tmp_path / f"s{scale}"))
        assert _pairs(tag_points(pdf, idx)) == want
