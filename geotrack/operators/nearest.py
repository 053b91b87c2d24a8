"""Nearest-neighbour join over nested grid cells.

Targets and points are put in square cells of several sizes, each an eighth of the one above. The largest cells of points meet
the largest cells of targets; going down one size at a time, each cell of points keeps the cells that can still hold the nearest
target of one of its points, and drops the others. Points in one place share this search, and each meets only the few
positions left at the end. So the work of a point depends neither on how far away its nearest target lies nor on
how many targets crowd in one place, and no point meets all targets.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from geotrack.session import new_output_path

CELL_SIDES = [float(32 * 8 ** k) for k in range(5, -1, -1)]
ROUNDING = 1e-6


def _key(side: float | None) -> Column:
    """Cell of a position, or the position itself, as one comparable value."""
    x, y = F.col("x"), F.col("y")
    return F.struct(x, y) if side is None else F.struct(F.floor(x / side).cast("double").alias("x"), F.floor(y / side).cast("double").alias("y"))


def cell_tree(targets: DataFrame) -> DataFrame:
    """Cells of every size (``level``, ``cell``) with their parts: box and one target of each.

    ``targets`` has ``id``, ``x`` and ``y``; a position counts once, for its smallest id, and one that is not finite never.
    """
    return _cells(targets.groupBy("x", "y").agg(F.min("id").alias("id")), F.min(F.struct("id", "x", "y")).alias("one"))


def _cells(spots: DataFrame, *more: Column) -> DataFrame:
    """Cells of every size with the boxes of their parts and ``more`` aggregates of each part."""
    sides = [None, *reversed(CELL_SIDES)]
    levels = F.explode(F.array(*[F.struct(F.lit(len(CELL_SIDES) - 1 - i).alias("level"), _key(above).alias("cell"), _key(own).alias("part"))
                                 for i, (own, above) in enumerate(zip(sides, sides[1:]))]))
    finite = (F.abs("x") < float("inf")) & (F.abs("y") < float("inf"))
    parts = spots.filter(finite).select(*spots.columns, levels.alias("at")).groupBy("at").agg(
        F.min("x").alias("x0"), F.max("x").alias("x1"), F.min("y").alias("y0"), F.max("y").alias("y1"), *more)
    part = F.struct(F.col("at.part").alias("cell"), *[c for c in parts.columns if c != "at"])
    return parts.groupBy("at.level", "at.cell").agg(F.collect_list(part).alias("parts"))


def _length(dx: Column, dy: Column) -> Column:
    return F.sqrt(dx * dx + dy * dy)


def _gap(a: Column, b: Column) -> Column:
    """Distance between two boxes, 0 where they touch."""
    apart = lambda low, high: F.greatest(a[low] - b[high], b[low] - a[high], F.lit(0.0))
    return _length(apart("x0", "x1"), apart("y0", "y1"))


def _farthest(box: Column, spot: Column) -> Column:
    """Distance from a position to the farthest point of a box."""
    reach = lambda low, high, at: F.greatest(box[high] - at, at - box[low])
    return _length(reach("x0", "x1", spot["x"]), reach("y0", "y1", spot["y"]))


def nearest_targets(points: DataFrame, tree: DataFrame) -> DataFrame:
    """``points`` (distinct ``x``, ``y``) with ``nearest``: distance and smallest id of the nearest target.

    ``tree`` comes from :func:`cell_tree` and should be stored, best by ``level``, because every size reads a part of it.
    Without targets no point is returned, nor is one without a finite position.
    """
    spark = points.sparkSession
    largest = [r.cell for r in tree.filter("level = 0").select("cell").collect()]  # a few at most: they are 1,000 km wide
    if not largest:
        return points.limit(0).withColumn("nearest", F.struct(F.lit(0.0).alias("distance"), F.lit(0).cast("long").alias("id")))
    path = new_output_path(spark, "point-cells")
    _cells(points.select("x", "y")).write.partitionBy("level").parquet(path)
    groups = spark.read.parquet(path).select("level", F.col("cell").alias("place"), F.col("parts").alias("groups"))
    cells = F.array(*[F.struct(F.lit(c.x).alias("x"), F.lit(c.y).alias("y")) for c in largest])
    found = groups.filter("level = 0").select("place", F.explode(cells).alias("cell"))
    group = F.col("group")
    for level in range(len(CELL_SIDES)):
        step = tree.filter(F.col("level") == level).select("cell", "parts")
        met = found.join(step, "cell").groupBy("place").agg(F.flatten(F.collect_list("parts")).alias("parts"))
        met = met.join(groups.filter(F.col("level") == level).drop("level"), "place").select("parts", F.explode("groups").alias("group"))
        if level < len(CELL_SIDES) - 1:
            most = F.array_min(F.transform("parts", lambda p: _farthest(group, p["one"])))
            # as the one element of an array it is computed once for a group; a column would be computed again for each part
            near = F.flatten(F.transform(F.array(most), lambda m: F.filter("parts", lambda p: _gap(group, p) <= m + ROUNDING)))
            found = met.select("group.cell", near.alias("near")).select(
                F.col("cell").alias("place"), F.explode(F.transform("near", lambda p: p["cell"])).alias("cell"))
    distance = lambda p: F.hypot(p["one"]["x"] - group["x0"], p["one"]["y"] - group["y0"])
    nearest = F.array_min(F.transform("parts", lambda p: F.struct(distance(p).alias("distance"), p["one"]["id"].alias("id"))))
    return met.select("group.cell.x", "group.cell.y", nearest.alias("nearest"))
