"""Session settings and the shared work folder."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

SESSION_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app_name: str = "geotrack",
                  extra: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with UTC time, AQE and Arrow enabled."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**SESSION_DEFAULTS, **(extra or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def work_dir(spark: SparkSession) -> str:
    """The shared folder for staged tables, checkpoints and written outputs.

    It is the cluster's ``spark.checkpoint.dir`` (or the checkpoint folder already set
    on the context). Only a local-mode session with neither gets a fresh folder of its
    own, which then also becomes the context's checkpoint folder.
    """
    sc = spark.sparkContext
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if not configured:
        current = sc._jsc.sc().getCheckpointDir()
        if current.isDefined():
            configured = current.get()
    if not configured:
        if not (sc.master or "").startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
        configured = tempfile.mkdtemp(prefix="geotrack-")
    if sc._jsc.sc().getCheckpointDir().isEmpty():
        sc.setCheckpointDir(configured)
    return configured.rstrip("/")


def new_output_path(spark: SparkSession, name: str) -> str:
    """A fresh folder under the work folder for one run of a named job."""
    return f"{work_dir(spark)}/{name}/{uuid.uuid4().hex}"


def table_path(data_dir: str, table: str) -> str:
    """Path of a one-file Parquet table inside a data folder."""
    return os.path.join(data_dir, f"{table}.parquet")
