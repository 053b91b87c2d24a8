"""GeoParquet: WKB geometry plus the ``geo`` footer, written by task-side Arrow writers.

Spark's Parquet writer cannot add custom footer keys, so each task writes its own
partition with pyarrow into a staging folder and reports the finished file; the
driver then moves only reported files into place, so files of failed or repeated
task attempts are never published. Every file also carries plain ``xmin``,
``ymin``, ``xmax``, ``ymax`` columns (the GeoParquet bounding-box covering), which
lets a reader push a box filter into the Parquet scan.
"""

from __future__ import annotations

import json
import uuid

import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow import fs as pafs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from geotrack.functions.wkb import decode_wkb, encode_wkb

EPSG_4326_PROJJSON = {"id": {"authority": "EPSG", "code": 4326}, "name": "WGS 84", "type": "GeographicCRS"}


def _qualified(spark: SparkSession, path: str) -> str:
    """The path with its file system: without a scheme, that of the cluster's default one, as Spark resolves it."""
    hadoop = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    full = hadoop.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).makeQualified(hadoop).toString()
    return f"file://{full[5:]}" if full.startswith("file:/") and not full.startswith("file://") else full


def _fs(uri: str):
    return pafs.FileSystem.from_uri(uri)


def write_geoparquet(df: DataFrame, path: str, geom_col: str = "geom", wkb_col: str = "geometry",
                     geometry_types: list[str] | None = None, crs: dict | None = None) -> list[str]:
    """Write ``df`` (with a geometry struct column) as GeoParquet under a new folder ``path``.

    The DataFrame's partitioning and row order are kept: file names follow the partitions'
    order. Returns the published file paths.
    """
    path = _qualified(df.sparkSession, path)
    with_box = (df.withColumn("xmin", F.col(f"{geom_col}.xmin")).withColumn("ymin", F.col(f"{geom_col}.ymin"))
                .withColumn("xmax", F.col(f"{geom_col}.xmax")).withColumn("ymax", F.col(f"{geom_col}.ymax")))
    encoded = encode_wkb(with_box, geom_col, wkb_col).drop(geom_col)
    types = geometry_types or ["Polygon"]
    crs_json = crs or EPSG_4326_PROJJSON
    staging = f"{path.rstrip('/')}/_staging-{uuid.uuid4().hex}"
    report_schema = T.StructType([T.StructField("file", T.StringType()), T.StructField("rows", T.LongType())])

    def write_partition(batches):
        filesystem, root = _fs(staging)
        filesystem.create_dir(root, recursive=True)
        name = f"{root}/part-{TaskContext.get().partitionId():08d}-{uuid.uuid4().hex}.parquet"
        writer = sink = None
        rows = 0
        box = [float("inf"), float("inf"), float("-inf"), float("-inf")]
        for batch in batches:
            if batch.num_rows == 0:
                continue
            if writer is None:
                sink = filesystem.open_output_stream(name)
                writer = pq.ParquetWriter(sink, batch.schema)
            writer.write_batch(batch)
            rows += batch.num_rows
            for i, col in enumerate(("xmin", "ymin", "xmax", "ymax")):
                values = [v for v in batch.column(col).to_pylist() if v is not None]
                if values:
                    box[i] = min(box[i], min(values)) if i < 2 else max(box[i], max(values))
        if writer is None:
            return
        geo = {"version": "1.1.0", "primary_column": wkb_col,
               "columns": {wkb_col: {"encoding": "WKB", "geometry_types": types, "crs": crs_json,
                                     "bbox": box,
                                     "covering": {"bbox": {k: [k] for k in ("xmin", "ymin", "xmax", "ymax")}}}}}
        writer.add_key_value_metadata({"geo": json.dumps(geo)})
        writer.close()
        sink.close()
        yield pa.RecordBatch.from_arrays([pa.array([name]), pa.array([rows], type=pa.int64())],
                                         schema=pa.schema([("file", pa.string()), ("rows", pa.int64())]))

    reports = encoded.mapInArrow(write_partition, report_schema).collect()
    filesystem, root = _fs(path)
    filesystem.create_dir(root, recursive=True)
    published = []
    for k, r in enumerate(sorted(reports, key=lambda r: r["file"])):
        target = f"{root}/part-{k:05d}.parquet"
        filesystem.move(r["file"], target)
        published.append(target)
    staging_fs, staging_root = _fs(staging)
    staging_fs.delete_dir(staging_root)
    return published


def geo_metadata(spark: SparkSession, path: str) -> dict:
    """The ``geo`` footer of one file of the dataset."""
    path = _qualified(spark, path)
    filesystem, root = _fs(path)
    info = filesystem.get_file_info(root)
    if info.type == pafs.FileType.Directory:
        files = sorted(f.path for f in filesystem.get_file_info(pafs.FileSelector(root))
                       if f.path.endswith(".parquet"))
        root = files[0]
    with filesystem.open_input_file(root) as fh:
        meta = pq.read_metadata(fh).metadata or {}
    return json.loads(meta[b"geo"])


def read_geoparquet(spark: SparkSession, path: str, bbox: tuple[float, float, float, float] | None = None,
                    geom_col: str = "geom") -> tuple[DataFrame, dict]:
    """Load a GeoParquet dataset with its geometry decoded into ``geom_col``.

    The geometry column and CRS come from the ``geo`` footer. With ``bbox``
    (xmin, ymin, xmax, ymax, borders included) only rows whose box meets it are
    kept; the filter is on the covering columns, so it reaches the Parquet scan.
    """
    meta = geo_metadata(spark, path)
    column = meta["primary_column"]
    info = meta["columns"][column]
    df = spark.read.parquet(path)
    if bbox is not None:
        xmin, ymin, xmax, ymax = bbox
        cover = info.get("covering", {}).get("bbox", {})
        cx0, cy0 = cover.get("xmin", ["xmin"])[0], cover.get("ymin", ["ymin"])[0]
        cx1, cy1 = cover.get("xmax", ["xmax"])[0], cover.get("ymax", ["ymax"])[0]
        df = df.filter((F.col(cx1) >= xmin) & (F.col(cx0) <= xmax) & (F.col(cy1) >= ymin) & (F.col(cy0) <= ymax))
    return decode_wkb(df, column, geom_col), info
