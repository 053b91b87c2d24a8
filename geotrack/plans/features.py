"""SQL over map features with geometry read from text, intersections with boundaries, and geometry written as text."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geotrack.functions.wkt import parse_wkt, to_wkt
from geotrack.operators.intersect import intersecting_pairs
from geotrack.plans.common import boundary_index, parsed_boundaries, write_and_read
from geotrack.plans.sql import register_geometry_functions
from geotrack.sources.tables import read_table

FEATURES_BY_ELECTORATE = """
SELECT DISTINCT f.feature_id, f.category, i.bdy_id, st_astext(f.geom) AS wkt
FROM feature_shapes f
JOIN shape_intersections i ON i.shape_id = f.shape_id
"""


def sql_features_by_electorate(spark: SparkSession, data_dir: str, sql: str = FEATURES_BY_ELECTORATE,
                               layer: str = "electorate") -> DataFrame:
    """Run a SQL statement over map features of any kind and the boundaries of ``layer`` that they intersect.

    The statement sees ``feature_shapes`` (the columns of ``map_features``, ``shape_id`` and ``geom``, read from the text),
    ``shape_intersections`` (``shape_id``, ``bdy_id``: pairs that share a position) and the geometry functions, among them
    ``st_astext``. Intersections are worked out by joins on grid cells before the statement runs, so no statement compares
    every feature with every boundary.
    """
    features = parse_wkt(read_table(spark, data_dir, "map_features"), "geom_text", "geom")
    features = features.withColumn("shape_id", F.monotonically_increasing_id())
    features = write_and_read(features.withColumn("wkt", to_wkt(F.col("geom"))), spark, "feature-shapes")
    boundaries = read_table(spark, data_dir, "boundaries")
    index = boundary_index(spark, boundaries, f"layer-{layer}", layer=layer)
    polygons = parsed_boundaries(boundaries.filter(F.col("bdy_type") == layer).select("bdy_id", "srid", "wkt_geom"))
    polygons = write_and_read(polygons.select("bdy_id", "geom"), spark, "boundary-shapes")
    register_geometry_functions(spark)
    geom = F.col("geom").withField("wkt", F.col("wkt"))
    shapes = features.withColumn("geom", geom).drop("wkt")
    kind = shapes.schema["geom"].dataType.simpleString()
    spark.sql(f"CREATE OR REPLACE TEMPORARY FUNCTION st_astext(g {kind}) RETURNS STRING RETURN g.wkt")
    shapes.createOrReplaceTempView("feature_shapes")
    intersecting_pairs(features, polygons, index, "shape_id", "bdy_id").createOrReplaceTempView("shape_intersections")
    return spark.sql(sql)
