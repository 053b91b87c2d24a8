"""Which polygons shapes of every kind intersect, on small shapes with answers worked out by hand."""

from __future__ import annotations

from pyspark.sql import functions as F

from geotrack.functions.wkt import parse_wkt
from geotrack.operators.intersect import intersecting_pairs
from geotrack.operators.spatial_join import index_polygons, polygon_parts

POLYGONS = {
    "west": "POLYGON ((0 0, 1 0, 1 1, 0 1, 0 0))",
    "east": "POLYGON ((1 0, 2 0, 2 1, 1 1, 1 0))",
    "ring": "POLYGON ((4 0, 7 0, 7 3, 4 3, 4 0), (5 1, 6 1, 6 2, 5 2, 5 1))",
    "island": "POLYGON ((5.4 1.4, 5.6 1.4, 5.6 1.6, 5.4 1.6, 5.4 1.4))",
}
SHAPES = {
    "POINT (0.5 0.5)": {"west"},
    "point(1 0.5)": {"west", "east"},
    "SRID=4326;POINT (5.5 1.2)": set(),
    "POINT (5.5 1)": {"ring"},
    "MULTIPOINT ((0.1 0.1), (5.5 1.5), (9 9))": {"west", "island"},
    "LINESTRING (-1 0.52, 3 0.52)": {"west", "east"},
    "LINESTRING (-1 2, 3 2)": set(),
    "LINESTRING (0.5 1, 0.5 2)": {"west"},
    "LINESTRING (-1 1, 0 1)": {"west"},
    "LINESTRING (0.25 1, 0.75 1)": {"west"},
    "LINESTRING (5.1 1.1, 5.9 1.1)": set(),
    "MULTILINESTRING ((8 8, 9 9), (1.5 -1, 1.5 -0.1, 1.5 0))": {"east"},
    "POLYGON ((5.2 1.2, 5.8 1.2, 5.8 1.8, 5.2 1.8, 5.2 1.2))": {"island"},
    "POLYGON ((-1 -1, 3 -1, 3 3, -1 3))": {"west", "east"},
    "POLYGON ((-1 -1, 3 -1, 3 3, -1 3, -1 -1), (-0.5 -0.5, 2.5 -0.5, 2.5 2.5, -0.5 2.5, -0.5 -0.5))": set(),
    "MULTIPOLYGON (((8 8, 9 8, 9 9, 8 8)), ((6.5 0.5, 6.6 0.5, 6.6 0.6, 6.5 0.5)))": {"ring"},
    "POLYGON EMPTY": set(), "LINESTRING (0 0, 1": set(), None: set(),
}


def test_every_kind_of_shape(spark):
    polygons = parse_wkt(spark.createDataFrame(list(POLYGONS.items()), "bdy_id string, wkt string"), "wkt", "geom").cache()
    shapes = spark.createDataFrame([(i, t) for i, t in enumerate(SHAPES)], "shape_id long, wkt string")
    index = index_polygons(polygon_parts(polygons.select("bdy_id", "geom")), ["bdy_id"])
    pairs = intersecting_pairs(parse_wkt(shapes, "wkt", "geom").cache(), polygons, index).groupBy("shape_id").agg(F.collect_list("bdy_id"))
    found = {shape: sorted(names) for shape, names in pairs.collect()}
    assert {t: found.get(i, []) for i, t in enumerate(SHAPES)} == {t: sorted(names) for t, names in SHAPES.items()}
