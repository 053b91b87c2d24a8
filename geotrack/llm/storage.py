"""Intermediate tables in the shared work folder."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame

from geotrack.session import new_output_path


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as Parquet under the shared work folder and read it back.

    Later steps then start from files that every executor can reach, so a lost executor repeats only
    its own tasks, and what two steps share is computed once.
    """
    path = new_output_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def spread(df: DataFrame, *columns: Column | str) -> DataFrame:
    """Deal few small rows that stand for much work to all shuffle partitions; Spark would otherwise join them up."""
    return df.repartition(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), *columns)
