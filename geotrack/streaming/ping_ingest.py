"""Continuous ingest of the raw ping feed with Structured Streaming.

Feed files are read as a file stream; each micro-batch is typed with the same rules
as the batch ingest and written with ``foreachBatch`` into a folder named by the
batch id, replacing that folder if the batch is replayed. Together with the stream
checkpoint this gives exactly-once output: a job stopped at any point and restarted
from its checkpoint re-runs only the unfinished batch and overwrites its partial
output, so every line lands once in either the typed table or the quarantine.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geotrack.operators.ingest import TYPED_COLUMNS, classify_ping_lines, good_lines, quarantined
from geotrack.sources.tables import PING_LINES


def write_batch(out_dir: str):
    """The ``foreachBatch`` function: type one batch and replace its output folders."""
    def run(batch: DataFrame, batch_id: int) -> None:
        classified = classify_ping_lines(batch).persist()
        try:
            good_lines(classified).withColumn("date_utc", F.to_date("time_utc")).write.mode("overwrite") \
                .option("compression", "gzip").parquet(f"{out_dir}/pings/batch={batch_id}")
            quarantined(classified).write.mode("overwrite").parquet(f"{out_dir}/quarantine/batch={batch_id}")
        finally:
            classified.unpersist()
    return run


def start_ingest(spark: SparkSession, landing: str, out_dir: str, checkpoint: str,
                 files_per_batch: int = 1, glob: str | None = None, available_now: bool = True):
    """Start the stream from ``landing`` (Parquet files of feed lines) into ``out_dir``."""
    reader = spark.readStream.schema(PING_LINES).option("maxFilesPerTrigger", files_per_batch)
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    lines = reader.parquet(landing)
    writer = lines.writeStream.foreachBatch(write_batch(out_dir)).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def read_ingested(spark: SparkSession, out_dir: str) -> tuple[DataFrame, DataFrame]:
    """The typed pings and the quarantine written so far."""
    pings = spark.read.parquet(f"{out_dir}/pings").select(*TYPED_COLUMNS)
    bad = spark.read.parquet(f"{out_dir}/quarantine").select("file_name", "line_no", "line", "reason")
    return pings, bad
