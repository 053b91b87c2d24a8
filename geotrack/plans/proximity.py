"""Jobs that relate address points to the map features near them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geotrack.functions.projection import AUSTRALIAN_ALBERS, project
from geotrack.functions.wkt import parse_wkt
from geotrack.operators.nearest import cell_tree, nearest_targets
from geotrack.plans.common import write_and_read
from geotrack.sources.tables import read_table


def bus_stops(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readable bus stops: ``id`` and the projected position in metres; one stored at several positions is a stop at each."""
    stops = parse_wkt(read_table(spark, data_dir, "map_features").filter("category = 'bus_stop'"), "geom_text", "geom")
    # exploding the one vertex drops all other rows; a filter would be pushed below the parse and repeat it
    vertex = F.explode(F.when(F.col("geom.kind") == "POINT", F.flatten(F.flatten("geom.parts"))))
    stops = stops.select(F.col("feature_id").alias("id"), vertex.alias("at"))
    x, y = project(F.col("at.x"), F.col("at.y"))
    return stops.select("id", x.alias("x"), y.alias("y"))


def nearest_bus_stop(spark: SparkSession, data_dir: str) -> DataFrame:
    """The nearest bus stop of every address point, at any distance, and how many metres away it is."""
    x, y = project(F.col("longitude"), F.col("latitude"))
    addresses = read_table(spark, data_dir, "address_points").select("gid", x.alias("x"), y.alias("y"))
    tree = write_and_read(cell_tree(bus_stops(spark, data_dir)), spark, "bus-stop-cells", partition_by=["level"])
    spots = addresses.filter("x IS NOT NULL AND y IS NOT NULL").select("x", "y").distinct()
    return addresses.join(nearest_targets(spots, tree), ["x", "y"], "left").select(
        "gid", F.col("nearest.id").alias("feature_id"), F.col("nearest.distance").alias("distance_m"))


_N, _C, _RHO0 = AUSTRALIAN_ALBERS.constants
_E2 = AUSTRALIAN_ALBERS.e2
NEAREST_BUS_STOP_SQL = rf"""
WITH places AS (
  SELECT 'point' AS kind, gid AS id, longitude AS lon, latitude AS lat FROM address_points
  UNION ALL
  SELECT 'stop', feature_id, CAST(numbers[1] AS DOUBLE), CAST(numbers[2] AS DOUBLE) FROM (
    SELECT feature_id, regexp_extract_all(regexp_replace(geom_text, '^\s*SRID\s*=\s*[0-9]+\s*;', '', 'i'),
                                          '[-+]?[0-9.]+([eE][-+]?[0-9]+)?') AS numbers
    FROM map_features WHERE category = 'bus_stop' AND regexp_full_match(geom_text,
      '\s*(SRID\s*=\s*[0-9]+\s*;)?\s*POINT\s*\(\s*[-+]?[0-9.]+([eE][-+]?[0-9]+)?\s+[-+]?[0-9.]+([eE][-+]?[0-9]+)?\s*\)\s*', 'i'))
), authalic AS (
  SELECT *, sin(radians(lat)) AS s, {_E2 ** 0.5} AS e FROM places
), polar AS (
  SELECT kind, id, {_N} * radians(lon - {AUSTRALIAN_ALBERS.lon0}) AS theta, {AUSTRALIAN_ALBERS.a} * sqrt({_C} - {_N} * ((1 - {_E2})
         * (s / (1 - {_E2} * s * s) - (1 / (2 * e)) * ln((1 - e * s) / (1 + e * s))))) / {_N} AS rho
  FROM authalic
), metres AS (SELECT kind, id, rho * sin(theta) AS x, {_RHO0} - rho * cos(theta) AS y FROM polar)
SELECT p.id AS gid, arg_min(s.id, {{'d': sqrt((p.x - s.x) ** 2 + (p.y - s.y) ** 2), 'id': s.id}}) FILTER (p.x IS NOT NULL) AS feature_id,
       min(sqrt((p.x - s.x) ** 2 + (p.y - s.y) ** 2)) AS distance_m
FROM metres p LEFT JOIN metres s ON s.kind = 'stop' WHERE p.kind = 'point' GROUP BY p.id
"""
