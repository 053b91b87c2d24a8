"""SQL over registered views with geometry functions available as SQL functions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from geotrack.functions.projection import AUSTRALIAN_ALBERS
from geotrack.sources.tables import read_table

# point-in-box and projection helpers that fit in one SQL expression
_N, _C, _RHO0 = AUSTRALIAN_ALBERS.constants
_E2 = AUSTRALIAN_ALBERS.e2
_E = _E2 ** 0.5
_Q = (f"((1 - {_E2}) * (sin(radians(lat)) / (1 - {_E2} * sin(radians(lat)) * sin(radians(lat))) "
      f"- (1 / (2 * {_E})) * ln((1 - {_E} * sin(radians(lat))) / (1 + {_E} * sin(radians(lat))))))")
_RHO = f"({AUSTRALIAN_ALBERS.a} * sqrt({_C} - {_N} * {_Q}) / {_N})"
_THETA = f"({_N} * radians(lon - {AUSTRALIAN_ALBERS.lon0}))"

GEOMETRY_FUNCTIONS = {
    "st_point": "(x DOUBLE, y DOUBLE) RETURNS STRUCT<x: DOUBLE, y: DOUBLE> RETURN named_struct('x', x, 'y', y)",
    "st_x": "(p STRUCT<x: DOUBLE, y: DOUBLE>) RETURNS DOUBLE RETURN p.x",
    "st_y": "(p STRUCT<x: DOUBLE, y: DOUBLE>) RETURNS DOUBLE RETURN p.y",
    "st_in_box": ("(x DOUBLE, y DOUBLE, x0 DOUBLE, y0 DOUBLE, x1 DOUBLE, y1 DOUBLE) RETURNS BOOLEAN "
                  "RETURN x > x0 AND x < x1 AND y > y0 AND y < y1"),
    "st_albers_x": f"(lon DOUBLE, lat DOUBLE) RETURNS DOUBLE RETURN {_RHO} * sin({_THETA})",
    "st_albers_y": f"(lon DOUBLE, lat DOUBLE) RETURNS DOUBLE RETURN {_RHO0} - {_RHO} * cos({_THETA})",
    "st_distance_m": ("(lon1 DOUBLE, lat1 DOUBLE, lon2 DOUBLE, lat2 DOUBLE) RETURNS DOUBLE RETURN "
                      "hypot(st_albers_x(lon2, lat2) - st_albers_x(lon1, lat1), "
                      "st_albers_y(lon2, lat2) - st_albers_y(lon1, lat1))"),
}

# a sample query: per state, addresses and mean Albers position inside the study area
DEFAULT_SQL = """
WITH located AS (
  SELECT upper(trim(state)) AS state, st_albers_x(longitude, latitude) AS x_m,
         st_albers_y(longitude, latitude) AS y_m
  FROM address_points
  WHERE st_in_box(longitude, latitude, 141.0, -38.0, 154.0, -28.0)
)
SELECT state, count(*) AS address_count, avg(x_m) AS mean_x_m, avg(y_m) AS mean_y_m
FROM located
GROUP BY state
"""


def register_geometry_functions(spark: SparkSession) -> None:
    """Create the session's temporary SQL geometry functions."""
    for name, body in GEOMETRY_FUNCTIONS.items():
        spark.sql(f"CREATE OR REPLACE TEMPORARY FUNCTION {name}{body}")


def spatial_sql(spark: SparkSession, data_dir: str, sql: str = DEFAULT_SQL, **views: DataFrame) -> DataFrame:
    """Run ``sql`` over temp views of the input tables (and any extra ``views``)."""
    register_geometry_functions(spark)
    for name in ("address_points", "pings", "boundaries", "map_features"):
        read_table(spark, data_dir, name).createOrReplaceTempView(name)
    for name, df in views.items():
        df.createOrReplaceTempView(name)
    return spark.sql(sql)
