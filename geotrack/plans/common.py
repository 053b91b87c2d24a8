"""Helpers shared by the jobs: boundary indexes, staging and written results."""

from __future__ import annotations

import functools
import hashlib
from collections.abc import Callable
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geotrack.functions.wkt import parse_wkt
from geotrack.operators.spatial_join import DEFAULT_SCALE, CellIndex, index_polygons, measure_index, polygon_parts
from geotrack.session import new_output_path, work_dir

BOUNDARY_PARALLELISM = 16
LAYERS = ("locality", "postcode", "council", "district", "electorate")


def spread(df: DataFrame, n: int = BOUNDARY_PARALLELISM) -> DataFrame:
    """Round-robin a small, CPU-heavy table over ``n`` tasks."""
    return df.repartition(n)


def parsed_boundaries(boundaries: DataFrame) -> DataFrame:
    """Boundaries with the ``geom`` struct parsed from ``wkt_geom`` (srid column as default)."""
    return parse_wkt(spread(boundaries), "wkt_geom", "geom", F.col("srid"))


def _source_identity(spark: SparkSession, df: DataFrame) -> str | None:
    """Paths, sizes and modification times of the files behind a scan, or None."""
    files = df.inputFiles()
    if not files:
        return None
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    parts = []
    for f in sorted(files):
        path = jvm.org.apache.hadoop.fs.Path(f)
        status = path.getFileSystem(conf).getFileStatus(path)
        parts.append(f"{f}|{status.getLen()}|{status.getModificationTime()}")
    return "\n".join(parts)


@functools.cache
def _code_version() -> str:
    """Digest of the library's source files."""
    digest = hashlib.sha1()
    for path in sorted(Path(__file__).parents[1].rglob("*.py")):
        digest.update(path.read_bytes())
    return digest.hexdigest()


def stored_once(spark: SparkSession, source: DataFrame, name: str, build: Callable[[str], object], params: str = "") -> str:
    """Folder of a result that ``build(folder)`` writes, made once for each state of ``source``, ``params`` and this code.

    Every build writes to a fresh folder. A small text file, put in place by one rename when the build is complete, names
    the folder to read: two jobs that build at once never mix their files, and a build cut short is never read.
    """
    identity = _source_identity(spark, source)
    folder = new_output_path(spark, name)
    if identity is None:
        build(folder)
        return folder
    key = hashlib.sha1(f"{identity}|{name}|{params}|{_code_version()}".encode()).hexdigest()[:20]
    hadoop = spark.sparkContext._jvm.org.apache.hadoop.fs
    pointer = hadoop.Path(f"{work_dir(spark)}/derived/{name}-{key}")
    fs = pointer.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(pointer):
        build(folder)
        written = hadoop.Path(f"{folder}.folder")
        out = fs.create(written)
        out.write(bytearray(folder.encode()))
        out.close()
        fs.mkdirs(pointer.getParent())
        fs.rename(written, pointer)
    return spark.read.text(pointer.toString()).first()["value"]


def stored_index(spark: SparkSession, source: DataFrame, name: str, keys: list[str], parts: Callable[[], DataFrame],
                 scale: int = DEFAULT_SCALE) -> CellIndex:
    """Cell index over the polygon ``parts`` taken from ``source``, stored once."""
    folder = stored_once(spark, source, f"index-{name}", lambda path: index_polygons(parts(), keys, scale, path),
                         f"{keys}|{scale}")
    return measure_index(spark.read.parquet(f"{folder}/cells"), keys, scale)


def boundary_index(spark: SparkSession, boundaries: DataFrame, name: str,
                   attrs: tuple[str, ...] = (), layer: str | None = None,
                   scale: int = DEFAULT_SCALE) -> CellIndex:
    """Index boundaries for tagging, keyed by ``(bdy_type, bdy_id)`` plus ``attrs``.

    ``attrs`` are per-id attributes (the smallest ``bdy_name``/``state`` of the id),
    so they never split one id into several candidates. Boundary layers change
    rarely, so a later job on the same files reads the stored index instead of parsing
    the polygons again.
    """
    keys = ["bdy_type", "bdy_id"]

    def parts() -> DataFrame:
        rows = boundaries if layer is None else boundaries.filter(F.col("bdy_type") == layer)
        found = polygon_parts(parsed_boundaries(rows.select(*keys, "srid", "wkt_geom")).select(*keys, "geom"))
        if not attrs:
            return found
        return found.join(rows.groupBy(*keys).agg(*[F.min(a).alias(a) for a in attrs]), on=keys, how="left")

    return stored_index(spark, boundaries, name, [*keys, *attrs], parts, scale)


def address_points_xy(points: DataFrame, *cols: str) -> DataFrame:
    """Address points with ``x``/``y`` taken from longitude/latitude."""
    return points.select(*cols, F.col("longitude").alias("x"), F.col("latitude").alias("y"))


def write_and_read(df: DataFrame, spark: SparkSession, name: str, fmt: str = "parquet",
                   partition_by: list[str] | None = None, **options: str) -> DataFrame:
    """Write a job's result under the work folder and return it read back."""
    path = new_output_path(spark, name)
    writer = df.write.mode("overwrite").format(fmt).options(**options)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(path)
    reader = spark.read.format(fmt).options(**options)
    if fmt != "parquet":
        reader = reader.schema(df.schema)
    return reader.load(path)
