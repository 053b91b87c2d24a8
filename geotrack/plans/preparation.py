"""Geometry preparation jobs over the boundary, address and feature tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from geotrack.functions.keys import geohash, xz2, z2
from geotrack.functions.measures import parts_area, polygon_area, projected_length, signed_area
from geotrack.functions.projection import project
from geotrack.functions.wkt import (parse_wkt, part_count, point_ewkt, ring_count, srid_prefix, strip_srid,
                                    to_wkt, vertex_count)
from geotrack.operators import geometry_ops, layout
from geotrack.operators.spatial_join import DEFAULT_SCALE, index_polygons, measure_index, tag_points
from geotrack.operators.subdivide import subdivide
from geotrack.plans import tagging as tagging_sql
from geotrack.plans.common import address_points_xy, parsed_boundaries, spread, stored_once
from geotrack.session import new_output_path
from geotrack.sources.geoparquet import read_geoparquet, write_geoparquet
from geotrack.sources.tables import read_table

BOUNDARY_COLUMNS = ["bdy_id", "bdy_type", "bdy_name", "state", "srid", "wkt_geom"]
# query box for the GeoParquet read: longitude and latitude ranges, borders included
GEOPARQUET_QUERY_BOX = (151.0, -34.0, 151.3, -33.7)


def _boundaries(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "boundaries")


def _readable(g: Column) -> Column:
    return g["kind"].isNotNull() & (F.size(g["parts"]) > 0)


def polygon_geom(parts: Column, kind: str = "POLYGON") -> Column:
    """A geometry struct from a parts array (box left out)."""
    return F.struct(F.lit(kind).alias("kind"), F.lit(4326).alias("srid"), parts.alias("parts"),
                    F.lit(None).cast("string").alias("error"))


def ingest_boundary_wkt(spark: SparkSession, data_dir: str) -> DataFrame:
    """Kind, SRID, part/ring/vertex counts and box of each boundary text, or its error."""
    parsed = parsed_boundaries(_boundaries(spark, data_dir))
    g = F.col("geom")
    ok = g["error"].isNull()
    return parsed.select(
        "bdy_id", "bdy_type", g["kind"].alias("kind"), g["srid"].alias("srid"),
        F.when(ok, part_count(g)).alias("part_count"), F.when(ok, ring_count(g)).alias("ring_count"),
        F.when(ok, vertex_count(g)).alias("vertex_count"),
        g["xmin"].alias("xmin"), g["ymin"].alias("ymin"), g["xmax"].alias("xmax"), g["ymax"].alias("ymax"),
        g["error"].alias("error"))


def export_wkt(spark: SparkSession, data_dir: str) -> DataFrame:
    """Canonical WKT and EWKT (SRID 4326) of every readable, non-empty boundary."""
    parsed = parsed_boundaries(_boundaries(spark, data_dir))
    wkt = to_wkt(F.col("geom"))
    return parsed.select("bdy_id", "bdy_type", F.when(_readable(F.col("geom")), wkt).alias("wkt")) \
        .filter(F.col("wkt").isNotNull()) \
        .withColumn("ewkt", F.concat(F.lit("SRID=4326;"), F.col("wkt")))


def make_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Point geometry of each address (SRID 4326) with coordinates and EWKT."""
    pts = read_table(spark, data_dir, "address_points")
    both = F.col("longitude").isNotNull() & F.col("latitude").isNotNull()
    return pts.select("gid", F.lit(4326).alias("srid"), F.when(both, F.col("longitude")).alias("x"),
                      F.when(both, F.col("latitude")).alias("y"),
                      point_ewkt(F.col("longitude"), F.col("latitude")).alias("ewkt"))


def reproject_addresses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Address points in metres on the Australian Albers grid (EPSG:3577)."""
    pts = read_table(spark, data_dir, "address_points")
    x_m, y_m = project(F.col("longitude"), F.col("latitude"), 3577)
    both = F.col("longitude").isNotNull() & F.col("latitude").isNotNull()
    return pts.select("gid", F.when(both, x_m).alias("x_m"), F.when(both, y_m).alias("y_m"))


def dump_parts(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per polygon part of each boundary row, with counts and the part's box."""
    parsed = parsed_boundaries(_boundaries(spark, data_dir))
    polys = parsed.withColumn("geom", F.when(F.col("geom.kind").isin("POLYGON", "MULTIPOLYGON"), F.col("geom")))
    return geometry_ops.dump_parts(polys.select("bdy_id", "bdy_type", "bdy_name", "state", "geom")).select(
        "bdy_id", "bdy_type", "bdy_name", "state", "part_no", "ring_count", "vertex_count",
        "xmin", "ymin", "xmax", "ymax")


def _row_key() -> Column:
    return F.xxhash64(*[F.col(c) for c in BOUNDARY_COLUMNS])


def repair_polygons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repaired boundary polygons with counts, area, a self-crossing flag and canonical WKT."""
    parsed = parsed_boundaries(_boundaries(spark, data_dir)).withColumn("_key", _row_key())
    readable = parsed.filter(F.col("geom.kind").isin("POLYGON", "MULTIPOLYGON") & (F.size("geom.parts") > 0))
    repaired = geometry_ops.with_repaired(readable.select("_key", "bdy_id", "bdy_type", "geom"))
    path = new_output_path(spark, "repair_polygons")
    repaired.write.mode("overwrite").parquet(path)
    staged = spark.read.parquet(path)
    crossing = geometry_ops.self_crossing_keys(staged, "_key", "repaired.parts").withColumn("_x", F.lit(True))
    r = F.col("repaired")
    out = staged.join(crossing, on="_key", how="left")
    return out.select(
        "bdy_id", "bdy_type", part_count(r).alias("part_count"), ring_count(r).alias("ring_count"),
        vertex_count(r).alias("vertex_count"), parts_area(r["parts"]).alias("area"),
        F.coalesce(F.col("_x"), F.lit(False)).alias("self_crossing"), to_wkt(r).alias("wkt"))


def _oriented(rings: Column) -> Column:
    def orient(r: Column, i: Column) -> Column:
        a = signed_area(r)
        wrong = F.when(i == 0, a < 0).otherwise(a > 0)
        return F.when(wrong, F.reverse(r)).otherwise(r)
    return F.transform(rings, orient)


def cut_parts(parts: DataFrame, max_vertices: int, rings_col: str = "rings") -> DataFrame:
    """Cut parts over ``max_vertices`` into pieces; parts within the limit pass unchanged.

    Only over-limit parts go through the Python cutter, oriented first.
    """
    total = F.size(F.flatten(F.col(rings_col)))
    small = parts.filter(total <= max_vertices).withColumn("piece_no", F.lit(1)) \
        .withColumnRenamed(rings_col, "piece")
    large = parts.filter(total > max_vertices).withColumn(rings_col, _oriented(F.col(rings_col)))
    return small.unionByName(subdivide(large, max_vertices, rings_col, "piece"))


def _part_rows(spark: SparkSession, data_dir: str, layer: str | None = None) -> DataFrame:
    b = _boundaries(spark, data_dir)
    if layer:
        b = b.filter(F.col("bdy_type") == layer)
    parsed = parsed_boundaries(b)
    polys = F.when(F.col("geom.kind").isin("POLYGON", "MULTIPOLYGON"), F.col("geom.parts"))
    return parsed.select("bdy_id", "bdy_type", "bdy_name", "state", F.explode(polys).alias("rings"))


def _piece_columns(piece: Column) -> list[Column]:
    geom = polygon_geom(F.array(piece))
    return [F.size(F.flatten(piece)).cast("int").alias("vertex_count"),
            polygon_area(piece).alias("area"), to_wkt(geom).alias("wkt")]


def subdivide_boundaries(spark: SparkSession, data_dir: str, max_vertices: int = 100) -> DataFrame:
    """Boundary parts cut into pieces of at most ``max_vertices`` vertices (closing counted)."""
    parts = spread(_part_rows(spark, data_dir).select("bdy_id", "bdy_type", "rings"))
    pieces = cut_parts(parts, max_vertices)
    return pieces.select("bdy_id", "bdy_type", *_piece_columns(F.col("piece")))


def layer_extent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row count and vertex box of each boundary layer."""
    parsed = parsed_boundaries(_boundaries(spark, data_dir))
    return parsed.groupBy("bdy_type").agg(
        F.count(F.lit(1)).alias("row_count"), F.min("geom.xmin").alias("xmin"), F.min("geom.ymin").alias("ymin"),
        F.max("geom.xmax").alias("xmax"), F.max("geom.ymax").alias("ymax"))


def geohash_keys(spark: SparkSession, data_dir: str, precision: int = 5) -> DataFrame:
    """Geohash of each readable boundary row's box centre, for spatial sorting."""
    parsed = parsed_boundaries(_boundaries(spark, data_dir))
    g = F.col("geom")
    cx, cy = (g["xmin"] + g["xmax"]) / 2, (g["ymin"] + g["ymax"]) / 2
    return parsed.filter(g["xmin"].isNotNull()).select("bdy_id", "bdy_type", geohash(cx, cy, precision).alias("geohash"))


def xz2_keys(spark: SparkSession, data_dir: str, resolution: int = 18) -> DataFrame:
    """XZ-order key of each readable boundary row's extent, for repartitioning."""
    parsed = parsed_boundaries(_boundaries(spark, data_dir))
    g = F.col("geom")
    return parsed.filter(g["xmin"].isNotNull()).select(
        "bdy_id", "bdy_type", xz2(g["xmin"], g["ymin"], g["xmax"], g["ymax"], resolution).alias("xz2"))


def z2_keys(spark: SparkSession, data_dir: str, bits: int = 18) -> DataFrame:
    """Z-order key of each address point (NULL coordinates give NULL)."""
    pts = read_table(spark, data_dir, "address_points")
    return pts.select("gid", z2(F.col("longitude"), F.col("latitude"), bits).alias("z2"))


def balanced_cells(spark: SparkSession, data_dir: str, max_rows: int = 5000) -> DataFrame:
    """Z-order cells holding at most ``max_rows`` address points each."""
    pts = address_points_xy(read_table(spark, data_dir, "address_points"), "gid")
    return layout.balanced_cells(pts, max_rows=max_rows)


def label_boundaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Short sortable label: last character of the id, ' - ', the layer."""
    b = _boundaries(spark, data_dir).select("bdy_id", "bdy_type").distinct()
    return b.withColumn("label", F.concat(F.substring("bdy_id", -1, 1), F.lit(" - "), F.col("bdy_type")))


def sort_boundaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """All boundary rows in (layer, id, text) order, text NULLs last."""
    return layout.sort_rows(_boundaries(spark, data_dir),
                            [F.col("bdy_type").asc(), F.col("bdy_id").asc(), F.col("wkt_geom").asc_nulls_last()])


def add_surrogate_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Boundary rows numbered 1..n in a stated total order."""
    order = [F.col(c).asc_nulls_last() for c in ("bdy_type", "bdy_id", "wkt_geom", "bdy_name", "state", "srid")]
    keyed = layout.add_surrogate_key(_boundaries(spark, data_dir), order)
    return keyed.select("gid", "bdy_id", "bdy_type", "bdy_name", "state", "srid", "wkt_geom")


def boundary_centroids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Area-weighted centroid per boundary id, written sorted by geohash (precision 5)."""
    rows = _boundaries(spark, data_dir).dropDuplicates()
    parsed = parsed_boundaries(rows)
    names = rows.groupBy("bdy_type", "bdy_id").agg(F.min("bdy_name").alias("bdy_name"),
                                                   F.min("state").alias("state"))
    polys = parsed.filter(F.col("geom.kind").isin("POLYGON", "MULTIPOLYGON") & (F.size("geom.parts") > 0))
    sums = polys.withColumn("_s", geometry_ops.centroid_sums(F.col("geom.parts"))).groupBy("bdy_type", "bdy_id").agg(
        F.sum("_s.w").alias("w"), F.sum("_s.sx").alias("sx"), F.sum("_s.sy").alias("sy"))
    cents = sums.join(names, on=["bdy_type", "bdy_id"], how="left").select(
        "bdy_type", "bdy_id", "bdy_name", "state", F.try_divide("sx", "w").alias("x"),
        F.try_divide("sy", "w").alias("y"))
    keyed = cents.withColumn("geohash", geohash(F.col("x"), F.col("y"), 5))
    ordered = keyed.repartitionByRange("geohash", "bdy_type", "bdy_id").sortWithinPartitions(
        "geohash", "bdy_type", "bdy_id")
    path = new_output_path(spark, "boundary_centroids")
    ordered.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path).select("bdy_type", "bdy_id", "bdy_name", "state", "x", "y")


def prepared_pieces(spark: SparkSession, data_dir: str, max_vertices: int = 512,
                    layer: str | None = None) -> DataFrame:
    """Repaired boundary parts cut to at most ``max_vertices`` vertices, with attributes."""
    b = _boundaries(spark, data_dir)
    if layer:
        b = b.filter(F.col("bdy_type") == layer)
    parsed = parsed_boundaries(b)
    readable = parsed.filter(F.col("geom.kind").isin("POLYGON", "MULTIPOLYGON") & (F.size("geom.parts") > 0))
    repaired = readable.withColumn("_parts", geometry_ops.repair_parts(F.col("geom.parts")))
    parts = repaired.select("bdy_id", "bdy_type", "bdy_name", "state", F.explode("_parts").alias("rings"))
    path = new_output_path(spark, "prepared-parts")
    parts.write.mode("overwrite").parquet(path)
    return cut_parts(spread(spark.read.parquet(path)), max_vertices)


def prepare_boundary_layer(spark: SparkSession, data_dir: str, max_vertices: int = 512) -> DataFrame:
    """Repaired, split and subdivided boundary pieces written as GeoParquet in geohash order.

    The sort is by the geohash of each piece's box centre and is applied after the
    final shuffle (range partitioning), so every file holds one ordered range.
    """
    pieces = prepared_pieces(spark, data_dir, max_vertices)
    verts = F.flatten(F.col("piece"))
    xs, ys = F.transform(verts, lambda v: v["x"]), F.transform(verts, lambda v: v["y"])
    geom = F.struct(F.lit("POLYGON").alias("kind"), F.lit(4326).alias("srid"), F.array(F.col("piece")).alias("parts"),
                    F.lit(None).cast("string").alias("error"), F.array_min(xs).alias("xmin"),
                    F.array_min(ys).alias("ymin"), F.array_max(xs).alias("xmax"), F.array_max(ys).alias("ymax"))
    with_geom = pieces.withColumn("geom", geom).select("bdy_id", "bdy_type", "bdy_name", "state", "geom",
                                                       *_piece_columns(F.col("piece")))
    keyed = with_geom.withColumn("geohash", geohash((F.col("geom.xmin") + F.col("geom.xmax")) / 2,
                                                    (F.col("geom.ymin") + F.col("geom.ymax")) / 2, 5))
    # range partitioning reads its input twice, so the cut pieces are stored first
    cut = new_output_path(spark, "prepared-pieces")
    keyed.write.parquet(cut)
    ordered = spark.read.parquet(cut).repartitionByRange("geohash", "bdy_type", "bdy_id").sortWithinPartitions(
        "geohash", "bdy_type", "bdy_id", "wkt")
    path = new_output_path(spark, "prepare_boundary_layer")
    write_geoparquet(ordered, path, geom_col="geom")
    return spark.read.parquet(path).select("bdy_id", "bdy_type", "bdy_name", "state", "vertex_count", "area", "wkt")


def read_geoparquet_bbox(spark: SparkSession, data_dir: str, bbox=GEOPARQUET_QUERY_BOX) -> DataFrame:
    """Boundaries staged as GeoParquet, read back keeping rows whose box meets ``bbox``."""
    parsed = parsed_boundaries(_boundaries(spark, data_dir))
    readable = parsed.filter(F.col("geom.kind").isin("POLYGON", "MULTIPOLYGON") & (F.size("geom.parts") > 0))
    path = new_output_path(spark, "boundaries-geoparquet")
    kinds = ["Polygon", "MultiPolygon"]
    write_geoparquet(readable.select("bdy_id", "bdy_type", "bdy_name", "state", "geom"), path, "geom",
                     geometry_types=kinds)
    df, _ = read_geoparquet(spark, path, bbox)
    return df.select("bdy_id", "bdy_type", "bdy_name", "state", to_wkt(F.col("geom")).alias("wkt"))


def subdivided_index(spark: SparkSession, data_dir: str, layer: str, limits: list[int]):
    """One index over the layer's pieces for every vertex limit, keyed by (limit, bdy_id).

    Pieces and index are staged once per boundary table and parameter set.
    """
    b = _boundaries(spark, data_dir)

    def build(base: str) -> None:
        parsed = parsed_boundaries(b.filter(F.col("bdy_type") == layer))
        polys = F.when(F.col("geom.kind").isin("POLYGON", "MULTIPOLYGON"), F.col("geom.parts"))
        parsed.select("bdy_id", F.explode(polys).alias("rings")).write.mode("overwrite").parquet(f"{base}/parts")
        staged = spread(spark.read.parquet(f"{base}/parts"))
        pieces = None
        for limit in limits:
            cut = cut_parts(staged, limit).withColumn("vertex_limit", F.lit(limit))
            pieces = cut if pieces is None else pieces.unionByName(cut)
        pieces.write.mode("overwrite").parquet(f"{base}/pieces")
        as_parts = spark.read.parquet(f"{base}/pieces").select(
            "vertex_limit", "bdy_id", F.col("piece").alias("rings"), F.col("piece_no").alias("part_no"))
        index_polygons(as_parts, ["vertex_limit", "bdy_id"], stage_path=f"{base}/index")

    base = stored_once(spark, b, f"subdivided-{layer}", build, ",".join(map(str, limits)))
    pieces = spark.read.parquet(f"{base}/pieces")
    index = measure_index(spark.read.parquet(f"{base}/index/cells"), ["vertex_limit", "bdy_id"], DEFAULT_SCALE)
    return pieces, index


def tag_points_subdivided(spark: SparkSession, data_dir: str, layer: str = "electorate",
                          max_vertices: int = 25) -> DataFrame:
    """Address points tagged against the layer cut to ``max_vertices``; one row per (gid, bdy_id)."""
    _, index = subdivided_index(spark, data_dir, layer, [max_vertices])
    pts = address_points_xy(read_table(spark, data_dir, "address_points"), "gid")
    return tag_points(pts, index).select("gid", "bdy_id")


def subdivision_profile(spark: SparkSession, data_dir: str, layer: str = "electorate",
                        limits: tuple[int, ...] = (25, 50, 100, 200, 400)) -> DataFrame:
    """Pieces and tagged (point, boundary) pairs for each vertex limit, in one join."""
    pieces, index = subdivided_index(spark, data_dir, layer, list(limits))
    pts = address_points_xy(read_table(spark, data_dir, "address_points"), "gid")
    pairs = tag_points(pts, index).groupBy("vertex_limit").agg(F.count(F.lit(1)).alias("pair_count"))
    counts = pieces.groupBy("vertex_limit").agg(F.count(F.lit(1)).alias("piece_count"))
    return counts.join(pairs, on="vertex_limit", how="left").select(
        F.col("vertex_limit").cast("int"), "piece_count", F.coalesce("pair_count", F.lit(0)).alias("pair_count"))


# ---- feature table checks and conversions -------------------------------------------------

# declared geometry kind of each feature category
DECLARED_KINDS = {
    "bus_stop": "POINT", "charger": "POINT", "road": "LINESTRING", "rail": "MULTILINESTRING",
    "depot": "POLYGON", "park": "POLYGON", "campus": "MULTIPOLYGON", "bollards": "MULTIPOINT",
}


def normalise_ewkt_column(text: Column, srid: int = 4326) -> Column:
    """Keep text starting with ``SRID=`` (any case, leading spaces); prefix the rest."""
    has = F.upper(F.ltrim(text)).startswith("SRID=")
    return F.when(text.isNull(), None).when(has, text).otherwise(F.concat(F.lit(f"SRID={srid};"), text))


def normalise_ewkt(spark: SparkSession, data_dir: str, srid: int = 4326) -> DataFrame:
    """Every feature's geometry text with an SRID prefix, decided row by row."""
    f = read_table(spark, data_dir, "map_features")
    return f.select("feature_id", "geom_text", normalise_ewkt_column(F.col("geom_text"), srid).alias("ewkt"))


def check_geometry_type(spark: SparkSession, data_dir: str, srid: int = 4326) -> DataFrame:
    """Per category: rows, NULL text, wrong kind, wrong SRID and malformed text."""
    f = read_table(spark, data_dir, "map_features")
    text = F.col("geom_text")
    declared = F.create_map(*[x for k, v in DECLARED_KINDS.items() for x in (F.lit(k), F.lit(v))])
    kind = F.regexp_extract(F.upper(strip_srid(text)), r"^\s*([A-Z]+)", 1)
    row_srid = F.coalesce(srid_prefix(text), F.lit(srid))
    opens = F.length(text) - F.length(F.regexp_replace(text, r"\(", ""))
    closes = F.length(text) - F.length(F.regexp_replace(text, r"\)", ""))
    tail_ok = F.rtrim(text).endswith(")") | F.upper(F.rtrim(text)).endswith("EMPTY")
    malformed = (opens != closes) | ~tail_ok
    checked = f.withColumn("declared_kind", declared[F.col("category")])
    present = text.isNotNull()
    return checked.groupBy("category", "declared_kind").agg(
        F.count(F.lit(1)).alias("row_count"), F.count_if(text.isNull()).alias("null_count"),
        F.count_if(present & (kind != F.col("declared_kind"))).alias("kind_mismatch_count"),
        F.count_if(present & (row_srid != srid)).alias("srid_mismatch_count"),
        F.count_if(present & malformed).alias("malformed_count"))


def check_primary_key(spark: SparkSession, data_dir: str, key: str = "feature_id") -> DataFrame:
    """Key values stored more than once, and NULL keys; empty when the key is valid."""
    f = read_table(spark, data_dir, "map_features")
    counts = f.groupBy(key).agg(F.count(F.lit(1)).alias("row_count"))
    return counts.filter(F.col(key).isNull() | (F.col("row_count") > 1))


def _features_parsed(spark: SparkSession, data_dir: str) -> DataFrame:
    f = read_table(spark, data_dir, "map_features")
    return parse_wkt(f, "geom_text", "geom")


def line_lengths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Length in metres (EPSG:3577) of each readable, non-empty linear feature."""
    parsed = _features_parsed(spark, data_dir)
    g = F.col("geom")
    lines = parsed.filter(g["kind"].isin("LINESTRING", "MULTILINESTRING") & (F.size(g["parts"]) > 0))
    length = F.aggregate(F.transform(g["parts"], lambda p: projected_length(p[0])), F.lit(0.0), lambda a, b: a + b)
    return lines.select("feature_id", g["kind"].alias("kind"), length.alias("length_m"))


def union_point_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Address points and point features as one layer, duplicates kept."""
    addr = read_table(spark, data_dir, "address_points").filter(
        F.col("longitude").isNotNull() & F.col("latitude").isNotNull()).select(
        F.lit("address").alias("source"), F.col("address_pid").alias("point_id"),
        F.col("longitude").alias("x"), F.col("latitude").alias("y"))
    parsed = _features_parsed(spark, data_dir)
    g = F.col("geom")
    feats = parsed.filter((g["kind"] == "POINT") & (F.size(g["parts"]) > 0)).select(
        F.lit("feature").alias("source"), F.col("feature_id").cast("string").alias("point_id"),
        g["parts"][0][0][0]["x"].alias("x"), g["parts"][0][0][0]["y"].alias("y"))
    return addr.unionByName(feats)


# ---- oracle SQL for DuckDB ---------------------------------------------------------------------

LABEL_BOUNDARIES_SQL = """
SELECT DISTINCT bdy_id, bdy_type, right(bdy_id, 1) || ' - ' || bdy_type AS label FROM boundaries
"""

SORT_BOUNDARIES_SQL = """
SELECT bdy_id, bdy_type, bdy_name, state, srid, wkt_geom FROM boundaries
ORDER BY bdy_type, bdy_id, wkt_geom NULLS LAST
"""

ADD_SURROGATE_KEY_SQL = """
SELECT row_number() OVER (ORDER BY bdy_type NULLS LAST, bdy_id NULLS LAST, wkt_geom NULLS LAST,
                                   bdy_name NULLS LAST, state NULLS LAST, srid NULLS LAST) AS gid,
       bdy_id, bdy_type, bdy_name, state, srid, wkt_geom
FROM boundaries
"""

CHECK_PRIMARY_KEY_SQL = """
SELECT feature_id, count(*) AS row_count FROM map_features
GROUP BY feature_id HAVING count(*) > 1 OR feature_id IS NULL
"""

NORMALISE_EWKT_SQL = """
SELECT feature_id, geom_text,
       CASE WHEN geom_text IS NULL THEN NULL
            WHEN starts_with(upper(ltrim(geom_text)), 'SRID=') THEN geom_text
            ELSE 'SRID=4326;' || geom_text END AS ewkt
FROM map_features
"""

MAKE_POINTS_SQL = """
SELECT gid, 4326 AS srid,
       CASE WHEN longitude IS NOT NULL AND latitude IS NOT NULL THEN longitude END AS x,
       CASE WHEN longitude IS NOT NULL AND latitude IS NOT NULL THEN latitude END AS y,
       'SRID=4326;POINT (' || CAST(longitude AS VARCHAR) || ' ' || CAST(latitude AS VARCHAR) || ')' AS ewkt
FROM address_points
"""

Z2_KEYS_SQL = """
WITH q AS (
  SELECT gid, longitude, latitude,
         CAST(least(greatest(floor((longitude + 180) / 360 * 262144), 0), 262143) AS BIGINT) AS xi,
         CAST(least(greatest(floor((latitude + 90) / 180 * 262144), 0), 262143) AS BIGINT) AS yi
  FROM address_points
)
SELECT gid,
       CASE WHEN longitude IS NOT NULL AND latitude IS NOT NULL THEN
         CAST(list_sum([(((xi >> k) & 1) << (2 * k)) | (((yi >> k) & 1) << (2 * k + 1)) FOR k IN range(18)]) AS BIGINT)
       END AS z2
FROM q
"""

SAMPLE_EVERY_NTH_SQL = """
SELECT gid, address_pid, longitude, latitude FROM (
  SELECT gid, address_pid, longitude, latitude, row_number() OVER (ORDER BY gid) AS rn FROM address_points)
WHERE rn % 4 = 0
"""

LONGITUDE_BUCKETS_SQL = """
WITH ranked AS (
  SELECT gid, CAST(trunc(percent_rank() OVER (ORDER BY longitude) * 100) AS INTEGER) AS bucket
  FROM address_points WHERE longitude IS NOT NULL
)
SELECT a.gid, a.longitude, r.bucket FROM address_points a LEFT JOIN ranked r ON r.gid = a.gid
"""

LAYER_EXTENT_SQL = f"""
WITH {tagging_sql.BOUNDARY_EDGES_SQL},
boxes_by_layer AS (SELECT bdy_type, min(x) AS xmin, min(y) AS ymin, max(x) AS xmax, max(y) AS ymax FROM xy GROUP BY 1),
counts AS (SELECT bdy_type, count(*) AS row_count FROM boundaries GROUP BY 1)
SELECT c.bdy_type, c.row_count, b.xmin, b.ymin, b.xmax, b.ymax
FROM counts c LEFT JOIN boxes_by_layer b ON b.bdy_type = c.bdy_type
"""
