"""Streaming jobs run to completion over what has arrived."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geotrack.session import new_output_path
from geotrack.sources.tables import read_table
from geotrack.streaming.ping_ingest import read_ingested, start_ingest


def land_feed_files(spark: SparkSession, data_dir: str, landing: str, files: int = 8) -> None:
    """Lay the feed lines out as separate Parquet files, as they would arrive."""
    lines = read_table(spark, data_dir, "ping_lines")
    lines.repartition(files, F.col("file_name")).write.mode("overwrite").parquet(landing)


def stream_ping_csv_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed pings from the feed read as a stream (checkpointed, exactly-once batches)."""
    base = new_output_path(spark, "stream_ping_csv_ingest")
    land_feed_files(spark, data_dir, f"{base}/landing")
    query = start_ingest(spark, f"{base}/landing", f"{base}/out", f"{base}/checkpoint", files_per_batch=2)
    query.awaitTermination()
    pings, _ = read_ingested(spark, f"{base}/out")
    return pings
