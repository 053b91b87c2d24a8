"""JDBC reads and loads: query results, key-range parallel reads, and parallel writes.

No database runs alongside these tests; the functions only pass Spark's own JDBC
options through, and the loading jobs call them when given a connection URL.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_jdbc_query(spark: SparkSession, url: str, sql: str, options: dict[str, str] | None = None,
                    fetch_size: int = 10000) -> DataFrame:
    """Rows of ``sql`` run inside the database (one partition)."""
    return (spark.read.format("jdbc").option("url", url).option("query", sql)
            .option("fetchsize", fetch_size).options(**(options or {})).load())


def range_plan(lower: int, upper: int, rows_per_partition: int) -> int:
    """Partition count for a key range: ceil((max - min) / size), at least one."""
    return max(1, math.ceil((upper - lower) / rows_per_partition))


def read_jdbc_parallel(spark: SparkSession, url: str, sql: str, key: str, rows_per_partition: int = 500_000,
                       options: dict[str, str] | None = None) -> DataFrame:
    """Read ``sql`` in key ranges: probe min/max of ``key``, then one task per range."""
    bounds = read_jdbc_query(spark, url, f"SELECT MIN({key}) AS lo, MAX({key}) AS hi FROM ({sql}) AS q",
                             options).first()
    lo, hi = bounds["lo"], bounds["hi"]
    if lo is None:
        return read_jdbc_query(spark, url, sql, options)
    return (spark.read.format("jdbc").option("url", url).option("dbtable", f"({sql}) AS q")
            .option("partitionColumn", key).option("lowerBound", int(lo)).option("upperBound", int(hi) + 1)
            .option("numPartitions", range_plan(int(lo), int(hi) + 1, rows_per_partition))
            .options(**(options or {})).load())


def write_jdbc(df: DataFrame, url: str, table: str, mode: str = "overwrite", truncate: bool = False,
               column_types: str | None = None, batch_size: int = 10000, partitions: int | None = None,
               options: dict[str, str] | None = None, post_sql: list[str] | None = None) -> int:
    """Load ``df`` into ``table`` in parallel and return the loaded row count.

    ``truncate`` keeps the table and its DDL; ``column_types`` recreates it with
    those column types; otherwise it is created from the DataFrame's schema.
    ``post_sql`` (indexes, ANALYZE) runs afterwards over one JDBC connection.
    """
    out = df if partitions is None else df.repartition(partitions)
    writer = (out.write.format("jdbc").mode(mode).option("url", url).option("dbtable", table)
              .option("batchsize", batch_size).options(**(options or {})))
    if truncate:
        writer = writer.option("truncate", "true")
    if column_types:
        writer = writer.option("createTableColumnTypes", column_types)
    writer.save()
    spark = df.sparkSession
    for statement in post_sql or []:
        _execute(spark, url, statement, options or {})
    loaded = read_jdbc_query(spark, url, f"SELECT COUNT(*) AS n FROM {table}", options).first()
    return int(loaded["n"])


def _execute(spark: SparkSession, url: str, statement: str, options: dict[str, str]) -> None:
    jvm = spark.sparkContext._jvm
    props = jvm.java.util.Properties()
    for k, v in options.items():
        props.setProperty(k, v)
    conn = jvm.java.sql.DriverManager.getConnection(url, props)
    try:
        conn.createStatement().execute(statement)
    finally:
        conn.close()
