"""Point-in-polygon tagging as an equi-join on grid cells.

The polygon side is small next to the point side, so the polygons are cut into a
table of grid cells once, and every point looks up its single cell:

* Cells are squares of ``1/scale`` degrees (``scale`` a power of two, so a point's
  cell, ``floor(x * scale)``, and the cell borders are exact in binary floating point).
* A cell that no edge of a polygon part touches is wholly inside the part (the point
  test is skipped) or wholly outside (the cell is dropped).
* A cell that an edge touches keeps only the edges of its row band that reach the
  cell's left border or further right: exactly the edges a rightward ray from a point
  of the cell can cross, and every edge a point of the cell can lie on.
* All candidates of one cell are pre-grouped into one row, so the join emits at most
  one row per point and no pair twice; the point side is never grouped or shuffled.

Membership is the even-odd rule per polygon part plus "on any ring edge": a point on
an edge shared by two polygons matches both, and a point strictly inside a hole
matches neither.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from geotrack.session import work_dir

DEFAULT_SCALE = 16
BROADCAST_LIMIT_BYTES = 512 * 1024 * 1024
SPLIT_LEVELS = 6  # how often a busy cell may be quartered in a shared layout
_OFFSET = 1 << 30

_O = "(({e}.x2 - {e}.x1) * ({y} - {e}.y1) - ({e}.y2 - {e}.y1) * ({x} - {e}.x1))"


def _orient(e: str, x: str, y: str) -> str:
    return _O.format(e=e, x=x, y=y)


def _crosses(e: str, x: str, y: str) -> str:
    o = _orient(e, x, y)
    return (f"(({e}.y1 <= {y} AND {y} < {e}.y2 AND {o} > 0) OR "
            f"({e}.y2 <= {y} AND {y} < {e}.y1 AND {o} < 0))")


def _on_edge(e: str, x: str, y: str) -> str:
    return (f"({_orient(e, x, y)} = 0 AND {x} BETWEEN least({e}.x1, {e}.x2) AND greatest({e}.x1, {e}.x2)"
            f" AND {y} BETWEEN least({e}.y1, {e}.y2) AND greatest({e}.y1, {e}.y2))")


def part_contains_sql(p: str, x: str, y: str) -> str:
    """SQL test: is point (x, y) in cell part ``p`` (struct of ``full`` and ``edges``).

    One pass over the edges with two bits: an edge the point lies on sets the higher one, a
    crossed edge flips the lower one; the point is in the part if either is set at the end.
    """
    step = f"CASE WHEN {_on_edge('e', x, y)} THEN n | 2 WHEN {_crosses('e', x, y)} THEN n ^ 1 ELSE n END"
    return (f"({p}.full OR aggregate({p}.edges, 0, (n, e) -> {step}, n -> n > 0))")


def cell_key(x: Column, y: Column, scale: int = DEFAULT_SCALE) -> Column:
    """The single grid cell of a point, as one long."""
    cx = F.floor(x * F.lit(float(scale))) + _OFFSET
    cy = F.floor(y * F.lit(float(scale))) + _OFFSET
    return (cx * F.lit(1 << 32) + cy).cast("long")


def ring_edges(rings: Column) -> Column:
    """All edges of a list of closed rings as ``struct<x1, y1, x2, y2>``."""
    return F.flatten(F.transform(rings, lambda r: F.when(F.size(r) >= 2, F.transform(
        F.sequence(F.lit(0), F.size(r) - 2),
        lambda i: F.struct(r[i]["x"].alias("x1"), r[i]["y"].alias("y1"),
                           r[i + 1]["x"].alias("x2"), r[i + 1]["y"].alias("y2")),
    )).otherwise(F.array().cast("array<struct<x1:double,y1:double,x2:double,y2:double>>"))))


def polygon_parts(df: DataFrame, geom_col: str = "geom") -> DataFrame:
    """One row per polygon part of readable, non-empty polygonal geometry.

    Adds ``part_no`` (1-based position in the text) and ``rings``; drops the geometry.
    Rows without parts simply explode to nothing: a filter on the parsed geometry
    would be pushed below the parse and run it twice.
    """
    g = F.col(geom_col)
    polygonal = F.when(g["kind"].isin("POLYGON", "MULTIPOLYGON"), g["parts"])
    return (df.select("*", F.posexplode(polygonal).alias("_pos", "rings"))
            .withColumn("part_no", (F.col("_pos") + 1).cast("int"))
            .drop("_pos", geom_col))


@dataclass(frozen=True)
class CellIndex:
    """A polygon layer cut into grid cells, ready to be joined with points."""

    cells: DataFrame
    scale: int
    key_cols: tuple[str, ...]
    row_count: int
    edge_count: int

    @property
    def estimated_bytes(self) -> int:
        return 48 * self.row_count + 40 * self.edge_count + 64 * len(self.key_cols) * self.row_count


_EDGE_ARRAY = "array<struct<x1:double,y1:double,x2:double,y2:double>>"


def build_cells(parts: DataFrame, key_cols: list[str], scale: int = DEFAULT_SCALE) -> DataFrame:
    """Cut polygon parts (``key_cols`` + ``rings``) into the cell table.

    Result: ``_cell`` (long) and ``cands``, a key-sorted array of
    ``struct<key_cols..., parts: array<struct<full, edges>>>``.

    Which cells an edge touches is found by exploding each edge over the cells of its
    box and testing them as plain rows; untouched cells of a part's box are then
    classified from the few crossings of their row's centre line, so no cell scans
    the edges of its whole row unless an edge touches it.
    """
    s = float(scale)
    eps = 1e-9
    keys = [F.col(k) for k in key_cols]
    with_edges = (parts.dropDuplicates([*key_cols, "rings"])
                  .withColumn("_edges", ring_edges(F.col("rings")))
                  .withColumn("_verts", F.flatten(F.col("rings")))
                  .withColumn("_xmin", F.array_min(F.transform("_verts", lambda v: v["x"])))
                  .withColumn("_xmax", F.array_max(F.transform("_verts", lambda v: v["x"])))
                  .withColumn("_pid", F.xxhash64(*keys, F.col("part_no"), F.col("rings")))
                  .filter(F.col("_xmin").isNotNull()))
    edges = with_edges.select(*keys, "_pid", "_xmin", "_xmax", F.explode("_edges").alias("e"))
    ex1, ey1, ex2, ey2 = (F.col("e.x1"), F.col("e.y1"), F.col("e.x2"), F.col("e.y2"))

    # cells each edge touches (box widened by eps, so the test can only over-report)
    touched = (edges
               .withColumn("cx", F.explode(F.sequence(F.floor((F.least(ex1, ex2) - eps) * s),
                                                      F.floor((F.greatest(ex1, ex2) + eps) * s))))
               .withColumn("cy", F.explode(F.sequence(F.floor((F.least(ey1, ey2) - eps) * s),
                                                      F.floor((F.greatest(ey1, ey2) + eps) * s)))))
    bx0, bx1 = F.col("cx") / s - eps, (F.col("cx") + 1) / s + eps
    by0, by1 = F.col("cy") / s - eps, (F.col("cy") + 1) / s + eps

    def orient(px: Column, py: Column) -> Column:
        return (ex2 - ex1) * (py - ey1) - (ey2 - ey1) * (px - ex1)

    corners = [orient(px, py) for px in (bx0, bx1) for py in (by0, by1)]
    all_pos = corners[0] > 0
    all_neg = corners[0] < 0
    for c in corners[1:]:
        all_pos = all_pos & (c > 0)
        all_neg = all_neg & (c < 0)
    touched = (touched.filter(~all_pos & ~all_neg)
               .groupBy("_pid", "cy").agg(F.collect_set("cx").alias("touched_cx")))

    # each edge in every row band it meets, with its crossing of the band's centre line
    yc = (F.col("cy") + 0.5) / s
    bands = edges.withColumn("cy", F.explode(F.sequence(
        F.floor(F.least(ey1, ey2) * s), F.floor(F.greatest(ey1, ey2) * s))))
    crosses = ((ey1 <= yc) & (yc < ey2)) | ((ey2 <= yc) & (yc < ey1))
    bands = bands.withColumn("_xc", F.when(crosses, ex1 + (yc - ey1) * (ex2 - ex1) / (ey2 - ey1)))
    band_rows = bands.groupBy(*key_cols, "_pid", "cy").agg(
        F.first("_xmin").alias("_xmin"), F.first("_xmax").alias("_xmax"),
        F.collect_list("e").alias("band_edges"), F.collect_list("_xc").alias("crossings"))
    band_rows = band_rows.join(touched, on=["_pid", "cy"], how="left")

    cells = band_rows.withColumn("cx", F.explode(F.sequence(F.floor(F.col("_xmin") * s),
                                                            F.floor(F.col("_xmax") * s))))
    is_touched = F.coalesce(F.array_contains(F.col("touched_cx"), F.col("cx")), F.lit(False))
    centre_x = (F.col("cx") + 0.5) / s
    inside = (F.size(F.filter("crossings", lambda v: v > centre_x)) % 2) == 1
    x0 = F.col("cx") / s
    cells = (cells.withColumn("_touched", is_touched)
             .withColumn("_full", ~F.col("_touched") & inside)
             .filter(F.col("_touched") | F.col("_full"))
             .withColumn("_cell", ((F.col("cx") + _OFFSET) * F.lit(1 << 32) + (F.col("cy") + _OFFSET)).cast("long"))
             .withColumn("_part", F.struct(
                 F.col("_full").alias("full"),
                 F.when(F.col("_full"), F.array().cast(_EDGE_ARRAY))
                 .otherwise(F.filter("band_edges", lambda e: F.greatest(e["x1"], e["x2"]) >= x0))
                 .alias("edges"))))
    per_key = cells.groupBy("_cell", *key_cols).agg(F.collect_list("_part").alias("parts"))
    return per_key.groupBy("_cell").agg(
        F.array_sort(F.collect_list(F.struct(*keys, F.col("parts")))).alias("cands"))


def index_polygons(parts: DataFrame, key_cols: list[str], scale: int = DEFAULT_SCALE,
                   stage_path: str | None = None) -> CellIndex:
    """Build the cell table and measure its size.

    With ``stage_path`` the parts and then the cells are written there as Parquet and
    read back, so the parse runs once and the join reads a short lineage.
    """
    spark = parts.sparkSession
    if stage_path:
        parts.select(*key_cols, "part_no", "rings").write.mode("overwrite").parquet(f"{stage_path}/parts")
        parts = spark.read.parquet(f"{stage_path}/parts")
    cells = build_cells(parts, key_cols, scale)
    if stage_path:
        cells.write.mode("overwrite").parquet(f"{stage_path}/cells")
        cells = spark.read.parquet(f"{stage_path}/cells")
    return measure_index(cells, key_cols, scale)


def measure_index(cells: DataFrame, key_cols: list[str], scale: int) -> CellIndex:
    """Wrap a cell table with its row and edge counts (one small aggregation)."""
    stats = cells.agg(
        F.count(F.lit(1)).alias("rows"),
        F.sum(F.aggregate("cands", F.lit(0).cast("long"), lambda acc, c: acc + F.aggregate(
            c["parts"], F.lit(0).cast("long"), lambda a2, p: a2 + F.size(p["edges"])))).alias("edges"),
    ).first()
    return CellIndex(cells, scale, tuple(key_cols), int(stats["rows"] or 0), int(stats["edges"] or 0))


def _hits(x: str, y: str) -> Column:
    return F.expr(f"filter(cands, c -> exists(c.parts, p -> {part_contains_sql('p', x, y)}))")


def tag_points(points: DataFrame, index: CellIndex, x: str = "x", y: str = "y", how: str = "inner",
               strategy: str = "auto", match: str = "all") -> DataFrame:
    """Join points with the polygons of ``index`` that contain them.

    ``how`` is ``inner`` (unmatched points dropped) or ``left`` (kept with NULL keys).
    ``match`` is ``all`` (one row per containing polygon), ``first`` (only the
    polygon with the smallest key) or ``array`` (one row per point with ``hits``, the
    key-sorted array of containing polygons' keys). ``strategy``: ``broadcast`` sends the cell table
    to every task, ``shuffle`` hash-partitions both sides on the cell, and ``auto``
    broadcasts only when the measured cell table is under the broadcast limit.
    """
    pts = points.withColumn("_cell", cell_key(F.col(x), F.col(y), index.scale))
    if how == "inner":
        pts = pts.filter(F.col(x).isNotNull() & F.col(y).isNotNull())
    cells = index.cells
    use_broadcast = strategy == "broadcast" or (
        strategy == "auto" and index.estimated_bytes <= BROADCAST_LIMIT_BYTES)
    if use_broadcast:
        cells = F.broadcast(cells)
    elif strategy == "shuffle":
        cells = cells.hint("shuffle_hash")
    joined = pts.join(cells, on="_cell", how="left" if how == "left" else "inner")
    joined = joined.withColumn("_hits", _hits(f"`{x}`", f"`{y}`")).drop("cands", "_cell")
    key_fields = [F.col("_hit")[k].alias(k) for k in index.key_cols]
    if match == "array":
        keys_only = F.transform("_hits", lambda c: F.struct(*[c[k].alias(k) for k in index.key_cols]))
        out = joined.withColumn("hits", F.coalesce(keys_only, F.array()))
        return out.drop("_hits")
    if match == "first":
        out = joined.withColumn("_hit", F.try_element_at(F.col("_hits"), F.lit(1)))
        if how == "inner":
            out = out.filter(F.col("_hit").isNotNull())
    elif how == "left":
        out = joined.select("*", F.explode_outer("_hits").alias("_hit"))
    else:
        out = joined.select("*", F.explode("_hits").alias("_hit"))
    return out.select(*[c for c in joined.columns if c != "_hits"], *key_fields)


def busy_cells(points: DataFrame, scale: int, max_rows: int, x: str = "x", y: str = "y") -> DataFrame:
    """Cells with more than ``max_rows`` points: grid cells (level 0) and their quarters, over ``SPLIT_LEVELS`` levels.

    Each level has fewer than points / ``max_rows`` such cells. ``_cell`` is the grid cell that holds the ``area``.
    """
    levels = [cell_key(F.col(x), F.col(y), scale << k).alias(f"_k{k}") for k in range(SPLIT_LEVELS)]
    finest = points.select(*levels).groupBy(*[f"_k{k}" for k in range(SPLIT_LEVELS)]).count()
    areas = F.explode(F.array(*[_area(k, F.col(f"_k{k}")) for k in range(SPLIT_LEVELS)]))
    return finest.select(F.col("_k0").alias("_cell"), areas.alias("area"), "count").groupBy("_cell", "area").agg(
        F.sum("count").alias("point_count")).filter(F.col("point_count") > max_rows)


def _area(level: Column | int, cell: Column) -> Column:
    return F.struct((F.lit(level) if isinstance(level, int) else level).alias("level"), cell.alias("cell"))


def _quarters(area: Column) -> Column:
    """The four areas of the next level: a cell's numbers double, and each may rise by one."""
    first = area["cell"] - F.lit((_OFFSET << 32) + _OFFSET) + area["cell"]
    return F.array(*[_area(area["level"] + 1, first + F.lit((i << 32) + j)) for i in (0, 1) for j in (0, 1)])


def _edges_of_area(cands: Column, area: Column, scale: int) -> Column:
    """Candidates with only the edges that a point of the area can lie on or a rightward ray from it can cross."""
    size = F.lit(1.0 / scale) / F.pow(F.lit(2.0), area["level"])
    x0 = (F.shiftright(area["cell"], 32) - _OFFSET) * size
    y0 = (area["cell"].bitwiseAND(F.lit((1 << 32) - 1)) - _OFFSET) * size

    def reached(e: Column) -> Column:
        return ((F.greatest(e["x1"], e["x2"]) >= x0) & (F.greatest(e["y1"], e["y2"]) >= y0)
                & (F.least(e["y1"], e["y2"]) <= y0 + size))

    return F.transform(cands, lambda c: c.withField("parts", F.transform(
        c["parts"], lambda part: part.withField("edges", F.filter(part["edges"], reached)))))


def shared_layout(points: DataFrame, index: CellIndex, partitions: int, x: str = "x",
                  y: str = "y") -> tuple[DataFrame, DataFrame]:
    """Points and cell table, each hash-partitioned by ``_area``: cells of differing sizes, smaller where points are dense.

    A cell is quartered while it holds over a quarter of a partition's even share of the points, so a busy city spreads
    over many partitions. At most ``4 * partitions`` cells a level are that busy, which bounds the table sent to every task.
    """
    pts = points.filter(F.col(x).isNotNull() & F.col(y).isNotNull())
    max_rows = max(1, pts.count() // (4 * partitions))
    work_dir(points.sparkSession)
    busy = busy_cells(pts, index.scale, max_rows, x, y).checkpoint(eager=True)

    by_cell = busy.groupBy("_cell").agg(F.collect_list("area").alias("_busy"))
    keys = [cell_key(F.col(x), F.col(y), index.scale << k) for k in range(SPLIT_LEVELS + 1)]
    level = F.lit(0)
    for k in range(SPLIT_LEVELS):  # the busy cells around a point lie inside each other, so their number is its level
        level = level + F.coalesce(F.array_contains("_busy", _area(k, keys[k])), F.lit(False)).cast("int")
    pts = (pts.withColumn("_cell", keys[0]).join(F.broadcast(by_cell), "_cell", "left").withColumn("_level", level)
           .withColumn("_area", _area(F.col("_level"), F.element_at(F.array(*keys), F.col("_level") + 1)))
           .drop("_cell", "_busy", "_level"))

    quarters = busy.select("_cell", F.explode(_quarters(F.col("area"))).alias("area")).join(
        busy.select("area"), "area", "left_anti")
    by_cell = quarters.groupBy("_cell").agg(F.collect_list("area").alias("_areas"))
    whole = F.array(_area(0, F.col("_cell")))
    cells = index.cells.join(F.broadcast(by_cell), "_cell", "left").select(
        "cands", F.explode(F.coalesce("_areas", whole)).alias("_area"))
    cells = cells.withColumn("cands", F.when(F.col("_area.level") == 0, F.col("cands")).otherwise(
        _edges_of_area(F.col("cands"), F.col("_area"), index.scale)))
    return pts.repartition(partitions, "_area"), cells.repartition(partitions, "_area")


def tag_points_copartitioned(points: DataFrame, index: CellIndex, partitions: int | None = None, x: str = "x",
                             y: str = "y") -> DataFrame:
    """Inner tagging with both sides in one ``shared_layout``, so each spatial partition is joined once, locally.

    There are as many partitions as the session's shuffle partitions by default.
    """
    partitions = partitions or int(points.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    pts, cells = shared_layout(points, index, partitions, x, y)
    joined = pts.join(cells.hint("shuffle_hash"), on="_area", how="inner")
    joined = joined.withColumn("_hits", _hits(f"`{x}`", f"`{y}`")).drop("cands", "_area")
    out = joined.select("*", F.explode("_hits").alias("_hit"))
    return out.select(*[c for c in joined.columns if c != "_hits"],
                      *[F.col("_hit")[k].alias(k) for k in index.key_cols])
