"""Layers as delivered, in several coordinate systems: brought to EPSG:4326 and exported as WKB."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geotrack.functions.unproject import KNOWN_SRIDS, to_degrees
from geotrack.functions.wkb import encode_wkb
from geotrack.functions.wkt import POLYGONAL, parse_wkt, to_wkt, vertex_count
from geotrack.operators.geometry_ops import repair_parts
from geotrack.operators.subdivide import subdivide
from geotrack.session import new_output_path
from geotrack.sources.tables import read_table

MAX_VERTICES = 512


def shapes_in_degrees(shapes: DataFrame) -> DataFrame:
    """Add ``geom`` in EPSG:4326 and ``error`` to rows of ``geom_text`` and ``srid``.

    ``error`` is ``missing``, ``unreadable`` (malformed, 3-D or measured text, which is never cut down to two
    dimensions), ``unknown srid`` or null; with an error, ``geom`` has no kind, parts or box.
    """
    read = parse_wkt(shapes, "geom_text", "_read")
    known = F.coalesce(F.col("srid").isin(*KNOWN_SRIDS), F.lit(False))
    read = read.withColumn("error", F.coalesce(F.col("_read.error"), F.when(~known, "unknown srid")))
    moved = F.transform(F.col("_read.parts"), lambda part: F.transform(part, lambda ring: F.transform(
        ring, lambda v: to_degrees(v, F.col("srid")))))
    good = F.col("error").isNull()
    read = read.withColumn("_parts", F.when(good, moved)).withColumn("_vertices", F.flatten(F.flatten("_parts")))
    xs, ys = F.col("_vertices.x"), F.col("_vertices.y")
    geom = F.struct(F.when(good, F.col("_read.kind")).alias("kind"), F.lit(4326).alias("srid"), F.col("_parts").alias("parts"),
                    F.col("error"), F.array_min(xs).alias("xmin"), F.array_min(ys).alias("ymin"),
                    F.array_max(xs).alias("xmax"), F.array_max(ys).alias("ymax"))
    return read.withColumn("geom", geom).drop("_read", "_parts", "_vertices")


def project_source_shapes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every delivered shape in longitude and latitude, or the reason why it cannot be read."""
    shapes = shapes_in_degrees(read_table(spark, data_dir, "source_shapes"))
    return shapes.select("shape_id", "layer", "srid", "geom.kind",
                         F.when(F.col("error").isNull(), vertex_count(F.col("geom"))).alias("vertex_count"),
                         "geom.xmin", "geom.ymin", "geom.xmax", "geom.ymax", to_wkt(F.col("geom")).alias("wkt"), "error")


def export_pieces(shapes: DataFrame, max_vertices: int = MAX_VERTICES) -> DataFrame:
    """``layer``, ``shape_id``, ``label`` and ``piece`` (a geometry of one part) of readable shapes.

    Polygons are repaired, and polygons and lines above ``max_vertices`` vertices are cut into pieces that together
    cover the original; pieces of a line share their end vertices.
    """
    keys = ["layer", "shape_id", "label"]
    parts = F.when(F.col("geom.kind").isin(POLYGONAL), repair_parts(F.col("geom.parts"))).otherwise(F.col("geom.parts"))
    rows = shapes.select(*keys, F.regexp_replace("geom.kind", "^MULTI", "").alias("kind"), F.explode(parts).alias("rings"))
    polygons = subdivide(rows.filter("kind = 'POLYGON'"), max_vertices, "rings", "piece").select(*keys, "kind", "piece")
    line, step = F.col("rings")[0], max_vertices - 1
    starts = F.sequence(F.lit(1), F.greatest(F.size(line) - 1, F.lit(1)), F.lit(step))
    cut = F.transform(starts, lambda start: F.array(F.slice(line, start, max_vertices)))
    others = rows.filter("kind <> 'POLYGON'").select(*keys, "kind", F.explode(cut).alias("piece"))
    return polygons.unionByName(others).select(*keys, F.struct("kind", F.array("piece").alias("parts")).alias("piece"))


def export_source_layers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write every delivered layer as WKB pieces in EPSG:4326 and report what was exported or skipped.

    ``pieces`` has one folder per layer, none for a layer without a usable row; ``rejected`` lists the other rows with
    their reason (``empty`` for shapes without a vertex).
    """
    path = new_output_path(spark, "source-layers")
    shapes = shapes_in_degrees(read_table(spark, data_dir, "source_shapes"))
    shapes.withColumn("error", F.coalesce("error", F.when(F.col("geom.xmin").isNull(), "empty"))).write.parquet(f"{path}/shapes")
    shapes = spark.read.parquet(f"{path}/shapes")
    good = F.col("error").isNull()
    encode_wkb(export_pieces(shapes.filter(good)), "piece", "geom_wkb").drop("piece").write.partitionBy("layer").parquet(
        f"{path}/pieces")
    shapes.filter(~good).select("layer", "shape_id", "label", "srid", "geom_text", "error").write.parquet(f"{path}/rejected")
    found = lambda column: F.sort_array(F.collect_set(F.when(good, F.col(column))))
    return shapes.groupBy("layer").agg(
        F.count("*").alias("row_count"), F.count_if(good).alias("exported_count"), found("geom.kind").alias("kinds"),
        found("srid").alias("srids"), *[F.min(F.when(good, F.col(f"geom.{c}"))).alias(c) for c in ("xmin", "ymin")],
        *[F.max(F.when(good, F.col(f"geom.{c}"))).alias(c) for c in ("xmax", "ymax")],
        F.when(F.max(good), "exported").otherwise("skipped").alias("status"))
