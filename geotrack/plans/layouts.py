"""Layout and sampling jobs over the address points."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geotrack.operators import layout
from geotrack.sources.tables import read_table

SAMPLE_COLUMNS = ["gid", "address_pid", "longitude", "latitude"]


def _points(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "address_points")


def longitude_buckets(spark: SparkSession, data_dir: str, n: int = 100) -> DataFrame:
    """Bucket 0..n of each address by its percent rank of longitude (NULL stays NULL)."""
    pts = _points(spark, data_dir).select("gid", "longitude")
    return layout.percent_rank_buckets(pts, "longitude", n).select("gid", "longitude", "bucket")


def sample_every_nth(spark: SparkSession, data_dir: str, n: int = 4) -> DataFrame:
    """Every ``n``-th address point in gid order."""
    pts = _points(spark, data_dir).select(*SAMPLE_COLUMNS)
    return layout.sample_every_nth(pts, [F.col("gid").asc()], n)


def sample_rows(spark: SparkSession, data_dir: str, k: int = 100, seed: int = 42) -> DataFrame:
    """A repeatable random sample of ``k`` address points."""
    return layout.sample_rows(_points(spark, data_dir).select(*SAMPLE_COLUMNS), "gid", k, seed)


def partition_by_longitude_range(spark: SparkSession, data_dir: str, n: int = 16) -> DataFrame:
    """Address points in ``n`` partitions of ordered longitude ranges."""
    pts = _points(spark, data_dir).select(*SAMPLE_COLUMNS)
    return layout.partition_by_range(pts, F.col("longitude").asc_nulls_first(), n)


def partition_sizes(spark: SparkSession, data_dir: str, n: int = 16) -> DataFrame:
    """Rows per partition when address points are hash-laid out by state (shows skew)."""
    pts = layout.partition_by_key(_points(spark, data_dir), [F.col("state")], n)
    return layout.partition_sizes(pts)
