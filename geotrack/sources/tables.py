"""Explicit schemas of the input tables and their Parquet readers.

Reading with a declared schema keeps types stable (a postcode stays a string with its
leading zero) and lets Catalyst prune columns and push filters into the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from geotrack.session import table_path

PINGS = T.StructType([
    T.StructField("vehicle_id", T.StringType()),
    T.StructField("src", T.StringType()),
    T.StructField("time_utc", T.TimestampType()),
    T.StructField("unix_time", T.LongType()),
    T.StructField("longitude", T.DoubleType()),
    T.StructField("latitude", T.DoubleType()),
    T.StructField("speed", T.DoubleType()),
    T.StructField("bearing", T.DoubleType()),
])

PING_LINES = T.StructType([
    T.StructField("file_name", T.StringType()),
    T.StructField("line_no", T.LongType()),
    T.StructField("line", T.StringType()),
])

ADDRESS_POINTS = T.StructType([
    T.StructField("gid", T.LongType()),
    T.StructField("address_pid", T.StringType()),
    T.StructField("address_type", T.StringType()),
    T.StructField("primary_pid", T.StringType()),
    T.StructField("locality_pid", T.StringType()),
    T.StructField("locality_name", T.StringType()),
    T.StructField("postcode", T.StringType()),
    T.StructField("state", T.StringType()),
    T.StructField("longitude", T.DoubleType()),
    T.StructField("latitude", T.DoubleType()),
])

BOUNDARIES = T.StructType([
    T.StructField("bdy_id", T.StringType()),
    T.StructField("bdy_type", T.StringType()),
    T.StructField("bdy_name", T.StringType()),
    T.StructField("state", T.StringType()),
    T.StructField("srid", T.IntegerType()),
    T.StructField("wkt_geom", T.StringType()),
])

TIME_ZONES = T.StructType([
    T.StructField("gid", T.LongType()),
    T.StructField("tzid", T.StringType()),
    T.StructField("geom_wkb", T.BinaryType()),
])

MAP_FEATURES = T.StructType([
    T.StructField("feature_id", T.LongType()),
    T.StructField("category", T.StringType()),
    T.StructField("name", T.StringType()),
    T.StructField("tags", T.ArrayType(T.StringType())),
    T.StructField("props", T.StructType([
        T.StructField("levels", T.IntegerType()),
        T.StructField("height_m", T.DoubleType()),
        T.StructField("source", T.StringType()),
        T.StructField("verified", T.BooleanType()),
    ])),
    T.StructField("geom_text", T.StringType()),
    T.StructField("updated_utc", T.TimestampType()),
])

SOURCE_SHAPES = T.StructType([
    T.StructField("shape_id", T.LongType()),
    T.StructField("label", T.StringType()),
    T.StructField("layer", T.StringType()),
    T.StructField("srid", T.IntegerType()),
    T.StructField("geom_text", T.StringType()),
])

SCHEMAS = {
    "pings": PINGS,
    "ping_lines": PING_LINES,
    "address_points": ADDRESS_POINTS,
    "boundaries": BOUNDARIES,
    "time_zones": TIME_ZONES,
    "map_features": MAP_FEATURES,
    "source_shapes": SOURCE_SHAPES,
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one of the known tables with its declared schema.

    All times in these tables are UTC and the jobs' dates (UTC dates, feed time
    parsing, local wall-clock conversions) are defined against UTC, so reading a
    table pins the session time zone to UTC.
    """
    if spark.conf.get("spark.sql.session.timeZone", "UTC") != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))
