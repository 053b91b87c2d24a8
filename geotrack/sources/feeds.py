"""Date-named feed files and point CSV text."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from geotrack.functions.csvline import is_finite_decimal, split_fields, strip_cr


def file_date(file_name: Column) -> Column:
    """The eight digits after ``feed/`` in a feed file name, as a date."""
    digits = F.regexp_extract(file_name, r"feed/([0-9]{8})", 1)
    return F.when(digits != "", F.try_to_timestamp(digits, F.lit("yyyyMMdd")).cast("date"))


def select_period(lines: DataFrame, period: str) -> DataFrame:
    """Feed lines whose file date starts with ``period`` (``YYYY``, ``YYYYMM`` or ``YYYYMMDD``).

    The period is matched on the file name itself, so with folder-per-day storage the
    same test prunes whole folders before any file is opened.
    """
    if not period.isdigit() or len(period) not in (4, 6, 8):
        raise ValueError("period must be YYYY, YYYYMM or YYYYMMDD")
    digits = F.regexp_extract(F.col("file_name"), r"feed/([0-9]{8})", 1)
    return lines.filter(digits.startswith(period)).withColumn("file_date", file_date(F.col("file_name")))


def points_from_lines(lines: DataFrame, offset: int = 1) -> DataFrame:
    """Points from CSV text: longitude at field ``offset``, latitude after it, the rest carried.

    Lines with too few fields or non-numeric coordinates give no row. ``carry`` holds
    the other fields in order, joined by a tab, quotes removed.
    """
    fields = split_fields(strip_cr(F.col("line")))
    staged = lines.withColumn("_f", fields)
    f = F.col("_f")
    xs, ys = F.get(f, F.lit(offset)), F.get(f, F.lit(offset + 1))
    ok = (F.size(f) >= offset + 2) & is_finite_decimal(xs) & is_finite_decimal(ys)
    carry = F.array_join(F.filter(f, lambda v, i: (i != offset) & (i != offset + 1)), "\t")
    return staged.filter(ok).select("file_name", "line_no", xs.try_cast("double").alias("x"),
                                    ys.try_cast("double").alias("y"), carry.alias("carry"))


def write_feed_files(lines: DataFrame, path: str) -> None:
    """The feed's lines as text, in a folder of its own for each ``file_name``."""
    lines.select("line", "file_name").hint("rebalance", "file_name").write.partitionBy("file_name").option(
        "lineSep", "\n").text(path)


def read_feed_files(spark: SparkSession, path: str, periods: list[str]) -> DataFrame:
    """``file_name``, ``line`` and ``period`` of the files whose date starts with a period (``2024``, ``20240311``).

    A line comes once for each of its periods. Files are chosen by their name; others are not opened.
    """
    digits = F.regexp_extract("file_name", r"feed/([0-9]{8})", 1)
    files = spark.read.option("lineSep", "\n").text(path).withColumnRenamed("value", "line")
    chosen = files.filter(digits.rlike(f"^({'|'.join(periods)})"))
    return chosen.withColumn("period", F.explode(F.filter(F.array(*map(F.lit, periods)), lambda p: F.startswith(digits, p))))
