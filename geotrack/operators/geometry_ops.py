"""Geometry table jobs: dump parts, repair polygons, centroids, crossings and extents."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from geotrack.functions.measures import centroid_terms, polygon_area, signed_area

VERTEX_ARRAY = "array<struct<x:double,y:double>>"


def dump_parts(df: DataFrame, geom_col: str = "geom") -> DataFrame:
    """One row per part (attributes repeated) with ``part_no``, counts and the part's box."""
    exploded = df.select("*", F.posexplode(F.col(geom_col)["parts"]).alias("_pos", "rings")).drop(geom_col)
    verts = F.flatten(F.col("rings"))
    return (exploded.withColumn("part_no", (F.col("_pos") + 1).cast("int"))
            .withColumn("ring_count", F.size("rings").cast("int"))
            .withColumn("vertex_count", F.size(verts).cast("int"))
            .withColumn("xmin", F.array_min(F.transform(verts, lambda v: v["x"])))
            .withColumn("ymin", F.array_min(F.transform(verts, lambda v: v["y"])))
            .withColumn("xmax", F.array_max(F.transform(verts, lambda v: v["x"])))
            .withColumn("ymax", F.array_max(F.transform(verts, lambda v: v["y"])))
            .drop("_pos"))


def _dedupe_ring(ring: Column) -> Column:
    return F.filter(ring, lambda v, i: (i == 0) | ~((v["x"] == ring[i - 1]["x"]) & (v["y"] == ring[i - 1]["y"])))


def _orient(ring: Column, shell: bool) -> Column:
    area = signed_area(ring)
    wrong = area < 0 if shell else area > 0
    return F.when(wrong, F.reverse(ring)).otherwise(ring)


def repair_parts(parts: Column) -> Column:
    """Closed rings, no consecutive repeated vertices, no ring under 4 vertices or of zero
    area, shells counter-clockwise and holes clockwise; a part losing its shell is dropped.
    """
    cleaned = F.transform(parts, lambda p: F.transform(p, _dedupe_ring))
    kept = F.transform(cleaned, lambda p: F.transform(
        p, lambda r: F.when((F.size(r) >= 4) & (signed_area(r) != 0), r)))
    valid = F.filter(kept, lambda p: p[0].isNotNull())
    return F.transform(valid, lambda p: F.transform(
        F.filter(p, lambda r: r.isNotNull()),
        lambda r, i: F.when(i == 0, _orient(r, True)).otherwise(_orient(r, False))))


def with_repaired(df: DataFrame, geom_col: str = "geom", out_col: str = "repaired") -> DataFrame:
    """Add ``out_col``: the geometry struct with repaired parts (kind and SRID kept)."""
    g = F.col(geom_col)
    staged = df.withColumn("_rparts", repair_parts(g["parts"]))
    return staged.withColumn(out_col, F.struct(
        g["kind"].alias("kind"), g["srid"].alias("srid"), F.col("_rparts").alias("parts"),
        g["error"].alias("error"))).drop("_rparts")


def ring_edges_rows(df: DataFrame, key: str, parts_col: str) -> DataFrame:
    """One row per ring edge: key, part, ring, edge index, edge count and endpoints."""
    parts = df.select(key, F.posexplode(parts_col).alias("part_i", "rings"))
    rings = parts.select(key, "part_i", F.posexplode("rings").alias("ring_i", "ring"))
    edges = rings.select(key, "part_i", "ring_i", (F.size("ring") - 1).alias("n_edges"),
                         F.posexplode(F.arrays_zip(F.slice("ring", 1, F.greatest(F.size("ring") - 1, F.lit(1))),
                                                   F.slice("ring", 2, F.greatest(F.size("ring") - 1, F.lit(1)))))
                         .alias("i", "pair"))
    return edges.select(key, "part_i", "ring_i", "n_edges", "i",
                        F.col("pair")["0"]["x"].alias("x1"), F.col("pair")["0"]["y"].alias("y1"),
                        F.col("pair")["1"]["x"].alias("x2"), F.col("pair")["1"]["y"].alias("y2"))


def _orient3(ax, ay, bx, by, cx, cy) -> Column:
    return (bx - ax) * (cy - ay) - (by - ay) * (cx - ax)


def _on_segment(ax, ay, bx, by, px, py) -> Column:
    return (px >= F.least(ax, bx)) & (px <= F.greatest(ax, bx)) & (py >= F.least(ay, by)) & (py <= F.greatest(ay, by))


def self_crossing_keys(df: DataFrame, key: str, parts_col: str, scale: int = 64) -> DataFrame:
    """Keys of rows with a ring whose edges meet other than at a shared neighbour vertex.

    Edges are bucketed into grid cells and paired inside each cell (an equi-join),
    so the test never forms all edge pairs of a ring.
    """
    s = float(scale)
    e = ring_edges_rows(df, key, parts_col)
    e = (e.withColumn("cx", F.explode(F.sequence(F.floor(F.least("x1", "x2") * s), F.floor(F.greatest("x1", "x2") * s))))
         .withColumn("cy", F.explode(F.sequence(F.floor(F.least("y1", "y2") * s), F.floor(F.greatest("y1", "y2") * s)))))
    a = e.select(*[F.col(c).alias(f"a_{c}") if c not in (key, "part_i", "ring_i", "cx", "cy") else F.col(c)
                   for c in e.columns])
    b = e.select(*[F.col(c).alias(f"b_{c}") if c not in (key, "part_i", "ring_i", "cx", "cy") else F.col(c)
                   for c in e.columns])
    j = a.join(b, on=[key, "part_i", "ring_i", "cx", "cy"]).filter(F.col("a_i") < F.col("b_i"))
    ax, ay, bx, by = F.col("a_x1"), F.col("a_y1"), F.col("a_x2"), F.col("a_y2")
    cx, cy, dx, dy = F.col("b_x1"), F.col("b_y1"), F.col("b_x2"), F.col("b_y2")
    d1 = _orient3(cx, cy, dx, dy, ax, ay)
    d2 = _orient3(cx, cy, dx, dy, bx, by)
    d3 = _orient3(ax, ay, bx, by, cx, cy)
    d4 = _orient3(ax, ay, bx, by, dx, dy)
    proper = (((d1 > 0) & (d2 < 0)) | ((d1 < 0) & (d2 > 0))) & (((d3 > 0) & (d4 < 0)) | ((d3 < 0) & (d4 > 0)))
    touch = (((d1 == 0) & _on_segment(cx, cy, dx, dy, ax, ay)) | ((d2 == 0) & _on_segment(cx, cy, dx, dy, bx, by))
             | ((d3 == 0) & _on_segment(ax, ay, bx, by, cx, cy)) | ((d4 == 0) & _on_segment(ax, ay, bx, by, dx, dy)))
    adjacent = (F.col("b_i") == F.col("a_i") + 1) | ((F.col("a_i") == 0) & (F.col("b_i") == F.col("a_n_edges") - 1))
    # neighbours share a vertex; they also cross if they fold back along one line
    fold = (d3 == 0) & (d4 == 0) & (((bx - ax) * (dx - cx) + (by - ay) * (dy - cy)) < 0) & (
        F.col("b_i") == F.col("a_i") + 1)
    closing_fold = (d3 == 0) & (d4 == 0) & (((bx - ax) * (dx - cx) + (by - ay) * (dy - cy)) < 0) & (
        F.col("a_i") == 0) & (F.col("b_i") == F.col("a_n_edges") - 1)
    hit = (~adjacent & (proper | touch)) | fold | closing_fold
    return j.filter(hit).select(key).distinct()


def centroid_sums(parts: Column) -> Column:
    """Per row: ``struct<w, sx, sy>``, signed-area-weighted centroid sums (holes negative)."""
    terms = F.flatten(F.transform(parts, lambda p: F.transform(p, lambda r, i: F.struct(
        F.when(i == 0, F.lit(1.0)).otherwise(F.lit(-1.0)).alias("sign"), centroid_terms(r).alias("t")))))
    return F.aggregate(terms, F.struct(F.lit(0.0).alias("w"), F.lit(0.0).alias("sx"), F.lit(0.0).alias("sy")),
                       lambda acc, t: F.struct(
                           (acc["w"] + t["sign"] * t["t"]["a"]).alias("w"),
                           (acc["sx"] + F.when(t["t"]["a"] > 0, t["sign"] * t["t"]["a"] * t["t"]["cx"])
                            .otherwise(0.0)).alias("sx"),
                           (acc["sy"] + F.when(t["t"]["a"] > 0, t["sign"] * t["t"]["a"] * t["t"]["cy"])
                            .otherwise(0.0)).alias("sy")))
