"""Splitting and typing of raw CSV text lines as Spark expressions.

Fields are split on commas outside double quotes; a quoted field loses its quotes
and a doubled quote inside it becomes one quote.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

DECIMAL = r"^[-+]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][-+]?[0-9]+)?$"
INTEGER = r"^[-+]?[0-9]+$"
UTC_TIME = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$"


def strip_cr(line: Column) -> Column:
    return F.regexp_replace(line, "\r$", "")


def split_fields(line: Column) -> Column:
    """Fields of a line, splitting on commas outside double quotes, quotes removed."""
    raw = F.split(line, r',(?=(?:[^"]*"[^"]*")*[^"]*$)', -1)
    return F.transform(raw, lambda f: F.when(
        f.rlike(r'^".*"$'), F.regexp_replace(f.substr(F.lit(2), F.length(f) - 2), '""', '"')).otherwise(f))


def is_finite_decimal(field: Column) -> Column:
    """A decimal number that a double can hold; ``1e999`` is none."""
    return field.rlike(DECIMAL) & (F.abs(field.try_cast("double")) < float("inf"))


def optional_decimal(field: Column) -> tuple[Column, Column]:
    """(value, ok): empty is NULL and fine; otherwise a finite decimal number."""
    return F.when(field != "", field.try_cast("double")), (field == "") | is_finite_decimal(field)


def utc_time(field: Column) -> tuple[Column, Column]:
    """(timestamp, ok) for a valid UTC ``YYYY-MM-DD HH:MM:SS``."""
    ts = F.try_to_timestamp(field, F.lit("yyyy-MM-dd HH:mm:ss"))
    return ts, field.rlike(UTC_TIME) & ts.isNotNull()


def integer(field: Column) -> tuple[Column, Column]:
    value = field.try_cast("long")
    return value, field.rlike(INTEGER) & value.isNotNull()
