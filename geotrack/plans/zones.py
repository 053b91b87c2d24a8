"""Time-zone layer jobs: decode WKB, prepare pieces for export, and index for tagging."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geotrack.functions.wkb import decode_wkb, encode_wkb
from geotrack.functions.wkt import part_count, ring_count, vertex_count
from geotrack.operators.geometry_ops import repair_parts
from geotrack.operators.spatial_join import CellIndex, polygon_parts
from geotrack.operators.subdivide import subdivide
from geotrack.plans.common import spread, stored_index
from geotrack.session import new_output_path
from geotrack.sources.tables import read_table

log = logging.getLogger(__name__)


def decoded_zones(zones: DataFrame) -> DataFrame:
    return decode_wkb(spread(zones, 8), "geom_wkb", "geom", order_col="byte_order")


def decode_time_zone_wkb(spark: SparkSession, data_dir: str) -> DataFrame:
    """Structure, box and byte order of each time-zone WKB value."""
    d = decoded_zones(read_table(spark, data_dir, "time_zones"))
    g = F.col("geom")
    ok = g["error"].isNull()
    return d.select("gid", "tzid", "byte_order", g["kind"].alias("kind"),
                    F.when(ok, part_count(g)).alias("part_count"), F.when(ok, ring_count(g)).alias("ring_count"),
                    F.when(ok, vertex_count(g)).alias("vertex_count"),
                    g["xmin"].alias("xmin"), g["ymin"].alias("ymin"), g["xmax"].alias("xmax"),
                    g["ymax"].alias("ymax"), g["error"].alias("error"))


def time_zone_index(spark: SparkSession, zones: DataFrame) -> CellIndex:
    """Zones as a cell index keyed by (gid, tzid): candidates sort by gid first."""
    return stored_index(spark, zones, "time-zones", ["gid", "tzid"],
                        lambda: polygon_parts(decoded_zones(zones).select("gid", "tzid", "geom")))


def export_time_zones(spark: SparkSession, data_dir: str, max_vertices: int = 512) -> DataFrame:
    """Zone polygons as repaired pieces of at most ``max_vertices`` vertices, in WKB.

    The schema and geometry kind are inspected first and an empty table is skipped;
    the pieces are written as Parquet and returned from the written copy.
    """
    zones = read_table(spark, data_dir, "time_zones")
    found = decoded_zones(zones).groupBy("geom.kind", "geom.srid").count().collect()
    log.info("time zones: columns %s; geometry %s", zones.columns, [tuple(r) for r in found])
    if not found:
        log.warning("time zones: skipped, the table is empty")
        return spark.createDataFrame([], "gid bigint, tzid string, vertex_count int, geom_wkb binary")
    d = decoded_zones(zones).filter(F.col("geom.kind").isin("POLYGON", "MULTIPOLYGON"))
    repaired = d.withColumn("_parts", repair_parts(F.col("geom.parts")))
    parts = repaired.select("gid", "tzid", F.explode("_parts").alias("rings"))
    pieces = subdivide(parts, max_vertices, "rings", "piece")
    geom = F.struct(F.lit("POLYGON").alias("kind"), F.lit(4326).alias("srid"),
                    F.array(F.col("piece")).alias("parts"), F.lit(None).cast("string").alias("error"))
    out = encode_wkb(pieces.withColumn("g", geom), "g", "geom_wkb").select(
        "gid", "tzid", F.size(F.flatten(F.col("piece"))).cast("int").alias("vertex_count"), "geom_wkb")
    path = new_output_path(spark, "export_time_zones")
    out.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)
