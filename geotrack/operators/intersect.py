"""Which polygons of a layer share a position with shapes of any kind.

A shape and a polygon share a position if a vertex of the shape lies in the polygon, if an edge of one meets an edge of the
other, or if the shape is a polygon around the whole other one. Each of these is an equi-join on grid cells: vertices look
up the layer's cell index, edges meet only where both pass through a cell, and a polygon of the layer asks with one vertex
per part which shapes could lie around it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from geotrack.operators.spatial_join import CellIndex, cell_key, part_contains_sql, polygon_parts, ring_edges, tag_points

CELLS_A_DEGREE = 16


def _cells(x1: Column, y1: Column, x2: Column, y2: Column) -> Column:
    """One row for each grid cell of a box."""
    def along(a: Column, b: Column) -> Column:
        return F.sequence(F.floor(F.least(a, b) * CELLS_A_DEGREE), F.floor(F.greatest(a, b) * CELLS_A_DEGREE))

    return F.explode(F.flatten(F.transform(along(x1, x2), lambda cx: F.transform(along(y1, y2), lambda cy: cell_key(
        cx / CELLS_A_DEGREE, cy / CELLS_A_DEGREE, CELLS_A_DEGREE)))))


def _edges(df: DataFrame, name: str, *keys: str) -> DataFrame:
    """Edges of lines and rings, once for each cell of their box."""
    edges = df.select(*keys, F.explode(ring_edges(F.flatten("geom.parts"))).alias(name))
    return edges.select("*", _cells(*[F.col(f"{name}.{c}") for c in ("x1", "y1", "x2", "y2")]).alias("cell"))


def _meet(a: str, b: str) -> Column:
    """Whether two edges, ends included, share a position."""
    def side(e: str, x: str, y: str) -> str:
        return f"signum(({e}.x2 - {e}.x1) * ({y} - {e}.y1) - ({e}.y2 - {e}.y1) * ({x} - {e}.x1))"

    boxes = " AND ".join(f"greatest({p}.{c}1, {p}.{c}2) >= least({q}.{c}1, {q}.{c}2)" for p, q in ((a, b), (b, a)) for c in "xy")
    apart = [f"{side(p, f'{q}.x1', f'{q}.y1')} * {side(p, f'{q}.x2', f'{q}.y2')} <= 0" for p, q in ((a, b), (b, a))]
    return F.expr(f"{boxes} AND {' AND '.join(apart)}")


def intersecting_pairs(shapes: DataFrame, polygons: DataFrame, index: CellIndex, shape: str = "shape_id",
                       polygon: str = "bdy_id") -> DataFrame:
    """Distinct pairs of ``shape`` and ``polygon`` ids that share at least one position.

    ``shapes`` and ``polygons`` have a parsed ``geom``, and both should be stored tables, because they are read more than once;
    ``index`` is the cell index of the same polygons. Unreadable and empty geometry meets nothing.
    """
    vertices = shapes.select(shape, F.explode(F.flatten(F.flatten("geom.parts"))).alias("v")).select(shape, "v.x", "v.y")
    inside = tag_points(vertices, index).select(shape, polygon)
    crossing = _edges(shapes, "a", shape).join(_edges(polygons, "b", polygon), "cell").filter(_meet("a", "b")).select(shape, polygon)

    start = polygon_parts(polygons.select(polygon, "geom")).select(polygon, F.col("rings")[0][0].alias("v"))
    start = start.select(polygon, "v.x", "v.y", cell_key(F.col("v.x"), F.col("v.y"), CELLS_A_DEGREE).alias("cell"))
    around = polygon_parts(shapes.select(shape, "geom")).withColumn("part", F.struct(F.lit(False).alias("full"), ring_edges(F.col("rings")).alias("edges")))
    reach = [f(F.col("rings")[0][c]) for f in (F.array_min, F.array_max) for c in ("x", "y")]
    around = around.select(shape, "part", _cells(*reach).alias("cell"))
    covered = around.join(start, "cell").filter(part_contains_sql("part", "x", "y")).select(shape, polygon)
    return inside.union(crossing).union(covered).distinct()
