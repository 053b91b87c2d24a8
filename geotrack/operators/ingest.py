"""Typing of the raw headerless ping feed, with a quarantine for bad lines."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from geotrack.functions.csvline import integer, optional_decimal, split_fields, strip_cr, utc_time

PING_HEADER = "vehicle_id,longitude,latitude,speed,bearing,time_utc,unix_time"
TYPED_COLUMNS = ["vehicle_id", "longitude", "latitude", "speed", "bearing", "time_utc", "unix_time",
                 "file_name", "line_no"]


def classify_ping_lines(lines: DataFrame) -> DataFrame:
    """Type every feed line; ``reason`` is NULL for a good line and says why otherwise.

    Blank lines and repeated header lines are dropped before typing.
    """
    text = strip_cr(F.col("line"))
    return type_ping_lines(lines.filter((F.trim(text) != "") & (text != PING_HEADER)))


def type_ping_lines(lines: DataFrame) -> DataFrame:
    """As :func:`classify_ping_lines`, but blank and header lines stay, as bad ones."""
    kept = lines.withColumn("_text", strip_cr(F.col("line")))
    kept = kept.withColumn("_f", split_fields(F.col("_text")))
    f = F.col("_f")
    vid = F.trim(f[0])
    lon, lon_ok = optional_decimal(f[1])
    lat, lat_ok = optional_decimal(f[2])
    speed, speed_ok = optional_decimal(f[3])
    bearing, bearing_ok = optional_decimal(f[4])
    ts, ts_ok = utc_time(f[5])
    unix, unix_ok = integer(f[6])
    seven = F.size(f) == 7
    reason = (F.when(~seven, F.concat(F.lit("expected 7 fields, got "), F.size(f).cast("string")))
              .when(vid == "", F.lit("empty vehicle_id"))
              .when(~(lon_ok & lat_ok), F.lit("bad coordinate"))
              .when(~speed_ok, F.lit("bad speed"))
              .when(~bearing_ok, F.lit("bad bearing"))
              .when(~ts_ok, F.lit("bad time_utc"))
              .when(~unix_ok, F.lit("bad unix_time")))
    typed = kept.withColumn("reason", reason)
    ok = F.col("reason").isNull()
    return typed.select(
        F.when(ok, vid).alias("vehicle_id"), F.when(ok, lon).alias("longitude"), F.when(ok, lat).alias("latitude"),
        F.when(ok, speed).alias("speed"), F.when(ok, bearing).alias("bearing"), F.when(ok, ts).alias("time_utc"),
        F.when(ok, unix).alias("unix_time"), "file_name", "line_no", "line", "reason")


def good_lines(classified: DataFrame) -> DataFrame:
    return classified.filter(F.col("reason").isNull()).select(*TYPED_COLUMNS)


def quarantined(classified: DataFrame) -> DataFrame:
    return classified.filter(F.col("reason").isNotNull()).select("file_name", "line_no", "line", "reason")
