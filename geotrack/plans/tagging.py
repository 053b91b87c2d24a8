"""Boundary tagging jobs: which boundary polygons each address point falls in."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from geotrack.operators.spatial_join import polygon_parts, tag_points, tag_points_copartitioned
from geotrack.plans.common import (LAYERS, address_points_xy, boundary_index, parsed_boundaries, stored_index,
                                   write_and_read)
from geotrack.session import new_output_path
from geotrack.sources.jdbc import write_jdbc
from geotrack.sources.tables import read_table


def _of_layer(layer: str):
    return lambda h: h["bdy_type"] == layer


def _tagged(spark: SparkSession, data_dir: str, strategy: str = "auto") -> DataFrame:
    points = address_points_xy(read_table(spark, data_dir, "address_points"), "gid", "address_pid", "state")
    index = boundary_index(spark, read_table(spark, data_dir, "boundaries"), "all-layers",
                           attrs=("bdy_name",))
    return tag_points(points, index, strategy=strategy)


def tag_address_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every (address point, boundary) pair over all five layers; unmatched points dropped.

    Written as Parquet and returned from the written copy.
    """
    out = _tagged(spark, data_dir).select("gid", "address_pid", "state", "bdy_type", "bdy_id")
    return write_and_read(out, spark, "tag_address_points")


def tag_points_broadcast(spark: SparkSession, data_dir: str) -> DataFrame:
    """The same pairs with the cell table broadcast to every task (no shuffle of points)."""
    return _tagged(spark, data_dir, strategy="broadcast").select(
        "gid", "address_pid", "state", "bdy_type", "bdy_id")


def tag_points_partitioned(spark: SparkSession, data_dir: str, partitions: int | None = None) -> DataFrame:
    """The same pairs with both sides laid out on shared cells, smaller where addresses are dense."""
    points = address_points_xy(read_table(spark, data_dir, "address_points"), "gid")
    index = boundary_index(spark, read_table(spark, data_dir, "boundaries"), "all-layers",
                           attrs=("bdy_name",))
    return tag_points_copartitioned(points, index, partitions).select("gid", "bdy_type", "bdy_id")


def points_per_boundary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Address points and alias addresses per boundary of each layer (the headline count)."""
    points = address_points_xy(read_table(spark, data_dir, "address_points"), "gid", "address_type")
    index = boundary_index(spark, read_table(spark, data_dir, "boundaries"), "all-layers",
                           attrs=("bdy_name",))
    tagged = tag_points(points, index)
    return tagged.groupBy("bdy_type", "bdy_id").agg(
        F.count(F.lit(1)).alias("point_count"),
        F.count_if(F.col("address_type") == "alias").alias("alias_count"))


def points_by_boundary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each boundary with the sorted list of address point ids inside it."""
    points = address_points_xy(read_table(spark, data_dir, "address_points"), "gid")
    index = boundary_index(spark, read_table(spark, data_dir, "boundaries"), "all-layers",
                           attrs=("bdy_name",))
    tagged = tag_points(points, index)
    return tagged.groupBy("bdy_type", "bdy_id").agg(
        F.count(F.lit(1)).alias("point_count"), F.sort_array(F.collect_list("gid")).alias("gids"))


def boundary_concordance(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the addresses of each boundary split over the boundaries of every other layer.

    Points are first counted by the whole set of boundaries that hold them; only these few sets are paired up.
    """
    points = address_points_xy(read_table(spark, data_dir, "address_points"), "gid")
    index = boundary_index(spark, read_table(spark, data_dir, "boundaries"), "all-layers", attrs=("bdy_name",))
    sets = tag_points(points, index, match="array").groupBy(
        F.transform("hits", lambda h: F.struct(h["bdy_type"].alias("type"), h["bdy_id"].alias("id"))).alias("held")).count()
    # one more partner, null, stands for all points of the boundary
    partners = F.explode(F.concat(F.filter("held", lambda h: h["type"] != F.col("here.type")), F.array(F.lit(None))))
    pairs = sets.select("held", "count", F.explode("held").alias("here")).select("here", "count", partners.alias("there"))
    pairs = pairs.groupBy("here", "there").agg(F.sum("count").alias("shared_count"))
    totals = pairs.filter("there IS NULL").select("here", F.col("shared_count").alias("from_count"))
    return pairs.filter("there IS NOT NULL").join(totals, "here").select(
        F.col("here.type").alias("from_type"), F.col("here.id").alias("from_id"), F.col("there.type").alias("to_type"),
        F.col("there.id").alias("to_id"), "shared_count", "from_count",
        (F.col("shared_count") / F.col("from_count")).alias("share"))


def pairs_from_lists(lists: DataFrame) -> DataFrame:
    """Flatten ``points_by_boundary`` back to (gid, bdy_type, bdy_id) pairs."""
    return lists.select(F.explode("gids").alias("gid"), "bdy_type", "bdy_id")


def tag_points_left(spark: SparkSession, data_dir: str, layer: str = "locality") -> DataFrame:
    """Address points tagged with one layer; points in no boundary keep NULL tags."""
    points = address_points_xy(read_table(spark, data_dir, "address_points"), "gid", "longitude", "latitude")
    index = boundary_index(spark, read_table(spark, data_dir, "boundaries"), f"layer-{layer}",
                           attrs=("bdy_name",), layer=layer)
    return tag_points(points, index, how="left").select("gid", "longitude", "latitude", "bdy_id", "bdy_name")


def tag_points_matching_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs whose point and boundary also carry the same state code (trimmed, any case)."""
    boundaries = read_table(spark, data_dir, "boundaries").withColumn(
        "state_code", F.upper(F.trim(F.col("state"))))
    points = address_points_xy(read_table(spark, data_dir, "address_points"), "gid", "state") \
        .withColumn("point_state", F.upper(F.trim(F.col("state"))))
    keys = ["bdy_type", "bdy_id", "state_code"]
    index = stored_index(spark, boundaries, "by-state", keys, lambda: polygon_parts(
        parsed_boundaries(boundaries.filter(F.col("state_code").isNotNull())).select(*keys, "geom")))
    tagged = tag_points(points.filter(F.col("point_state").isNotNull()), index)
    return (tagged.filter(F.col("state_code") == F.col("point_state"))
            .select("gid", "bdy_type", "bdy_id", F.col("state_code").alias("state")))


def audit_address_attributes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Addresses whose own locality, postcode or state is missing or not that of the boundaries around them.

    One row per wrong attribute, with the smallest value that the boundaries offer. Every boundary row that contains the
    address may offer one, so an address on a shared edge may carry either neighbour's value.
    """
    boundaries = read_table(spark, data_dir, "boundaries")
    keys = ["bdy_type", "bdy_id", "bdy_name", "state"]
    index = stored_index(spark, boundaries, "address-attributes", keys, lambda: polygon_parts(parsed_boundaries(
        boundaries.filter(F.col("bdy_type").isin("locality", "postcode"))).select(*keys, "geom")))
    points = address_points_xy(read_table(spark, data_dir, "address_points"), "gid", "locality_pid", "postcode",
                               F.col("state").alias("own_state"))
    held = tag_points(points, index, match="array")

    def check(attribute: str, own: str, layer: str, value, same_case=lambda text: text) -> Column:
        offered = F.array_compact(F.transform(F.filter("hits", _of_layer(layer)), lambda h: same_case(h[value])))
        return F.struct(F.lit(attribute).alias("attribute"), F.col(own).alias("own_value"), F.array_min(offered).alias("map_value"),
                        F.coalesce(F.array_contains(offered, same_case(F.col(own))), F.lit(False)).alias("right"))

    checks = F.array(check("locality_pid", "locality_pid", "locality", "bdy_id"),
                     check("postcode", "postcode", "postcode", "bdy_name"),
                     check("state", "own_state", "locality", "state", F.upper))
    return held.select("gid", F.inline(checks)).filter(F.col("map_value").isNotNull() & ~F.col("right")).drop("right")


def tag_points_all_layers(spark: SparkSession, data_dir: str, jdbc_url: str | None = None,
                          table: str = "address_boundary_tags",
                          jdbc_options: dict[str, str] | None = None) -> DataFrame:
    """One row per address point with the smallest containing id and its name per layer.

    The result is staged as Parquet; with ``jdbc_url`` it is then loaded into a
    database table (replacing it) and ``gid`` is indexed.
    """
    addresses = read_table(spark, data_dir, "address_points")
    carried = ["gid", "address_pid", "locality_pid", "locality_name", "postcode", "state"]
    index = boundary_index(spark, read_table(spark, data_dir, "boundaries"), "all-layers",
                           attrs=("bdy_name",))
    tagged = tag_points(address_points_xy(addresses, *carried), index, how="left", match="array")
    cols = []
    for layer in LAYERS:
        first = F.array_min(F.filter("hits", _of_layer(layer)))
        name_col = "locality_bdy_name" if layer == "locality" else f"{layer}_name"
        cols += [first["bdy_id"].alias(f"{layer}_id"), first["bdy_name"].alias(name_col)]
    out = tagged.select(*carried, *cols)
    staged = write_and_read(out, spark, "tag_points_all_layers")
    if jdbc_url:
        write_jdbc(staged, jdbc_url, table, mode="overwrite", options=jdbc_options,
                   post_sql=[f"CREATE INDEX {table}_gid_idx ON {table} (gid)"])
    return staged


def write_pairs_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Point-to-locality pairs written as ``gid<TAB>bdy_id`` text lines."""
    points = address_points_xy(read_table(spark, data_dir, "address_points"), "gid")
    index = boundary_index(spark, read_table(spark, data_dir, "boundaries"), "layer-locality",
                           layer="locality")
    lines = tag_points(points, index).select(
        F.concat_ws("\t", F.col("gid").cast("string"), F.col("bdy_id")).alias("line"))
    path = new_output_path(spark, "write_pairs_text")
    lines.write.mode("overwrite").text(path)
    return spark.read.text(path).withColumnRenamed("value", "line")


# Brute-force point-in-polygon pairs for DuckDB: every polygon part's edges, no grid.
# A point matches a part when it lies on an edge or a rightward ray crosses an odd
# number of edges; the closing edge of each ring is added explicitly.
_NUM = r"[-+]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][-+]?[0-9]+)?"
_P = f"{_NUM} {_NUM}"
_RING = rf"\({_P}(,{_P})*\)"
_POLY = rf"\({_RING}(,{_RING})*\)"
BOUNDARY_EDGES_SQL = rf"""
normed AS (
  SELECT bdy_type, bdy_id, bdy_name, state,
         trim(regexp_replace(regexp_replace(upper(regexp_replace(wkt_geom, '^\s*SRID\s*=\s*[0-9]+\s*;', '', 'i')),
              '\s+', ' ', 'g'), ' ?([(),]) ?', '\1', 'g')) AS n
  FROM boundaries WHERE wkt_geom IS NOT NULL
),
valid AS (
  SELECT *, row_number() OVER () AS rid,
         CASE WHEN starts_with(n, 'MULTI') THEN string_split(substr(n, 16, length(n) - 18), ')),((')
              ELSE [substr(n, 10, length(n) - 11)] END AS plist
  FROM normed
  WHERE regexp_full_match(n, 'POLYGON{_POLY}') OR regexp_full_match(n, 'MULTIPOLYGON\({_POLY}(,{_POLY})*\)')
),
parts AS (
  SELECT bdy_type, bdy_id, bdy_name, state, rid, unnest(plist) AS ptxt, generate_subscripts(plist, 1) AS pi
  FROM valid
),
rings AS (
  SELECT bdy_type, bdy_id, bdy_name, state, rid, pi, unnest(string_split(ptxt, '),(')) AS rtxt,
         generate_subscripts(string_split(ptxt, '),('), 1) AS ri
  FROM parts
),
verts AS (
  SELECT bdy_type, bdy_id, bdy_name, state, rid, pi, ri, unnest(string_split(rtxt, ',')) AS vtxt,
         generate_subscripts(string_split(rtxt, ','), 1) AS vi
  FROM rings
),
xy AS (
  SELECT bdy_type, bdy_id, bdy_name, state, rid, pi, ri, vi,
         CAST(split_part(vtxt, ' ', 1) AS DOUBLE) AS x, CAST(split_part(vtxt, ' ', 2) AS DOUBLE) AS y
  FROM verts
),
edges AS (
  SELECT bdy_type, bdy_id, bdy_name, state, rid, pi, x AS x1, y AS y1,
         coalesce(lead(x) OVER w, first_value(x) OVER w) AS x2,
         coalesce(lead(y) OVER w, first_value(y) OVER w) AS y2
  FROM xy WINDOW w AS (PARTITION BY rid, pi, ri ORDER BY vi ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)
),
boxes AS (
  SELECT rid, pi, min(least(x1, x2)) AS bx0, max(greatest(x1, x2)) AS bx1,
         min(least(y1, y2)) AS by0, max(greatest(y1, y2)) AS by1
  FROM edges GROUP BY rid, pi
),
pts AS (
  SELECT gid, address_pid, address_type, state AS point_state, longitude AS px, latitude AS py
  FROM address_points WHERE longitude IS NOT NULL AND latitude IS NOT NULL
),
tests AS (
  SELECT p.gid, e.rid, e.pi,
         bool_or((x2 - x1) * (py - y1) - (y2 - y1) * (px - x1) = 0
                 AND px BETWEEN least(x1, x2) AND greatest(x1, x2)
                 AND py BETWEEN least(y1, y2) AND greatest(y1, y2)) AS on_edge,
         sum(CASE WHEN (y1 <= py AND py < y2 AND (x2 - x1) * (py - y1) - (y2 - y1) * (px - x1) > 0)
                    OR (y2 <= py AND py < y1 AND (x2 - x1) * (py - y1) - (y2 - y1) * (px - x1) < 0)
                  THEN 1 ELSE 0 END) AS crossings
  FROM pts p
  JOIN boxes b ON p.px BETWEEN b.bx0 AND b.bx1 AND p.py BETWEEN b.by0 AND b.by1
  JOIN edges e ON e.rid = b.rid AND e.pi = b.pi
  GROUP BY p.gid, e.rid, e.pi
),
pairs AS (
  SELECT DISTINCT t.gid, e.bdy_type, e.bdy_id
  FROM tests t JOIN (SELECT DISTINCT rid, bdy_type, bdy_id FROM edges) e ON e.rid = t.rid
  WHERE t.on_edge OR t.crossings % 2 = 1
)
"""

TAG_ADDRESS_POINTS_SQL = f"""
WITH {BOUNDARY_EDGES_SQL}
SELECT p.gid, a.address_pid, a.state, p.bdy_type, p.bdy_id
FROM pairs p JOIN address_points a ON a.gid = p.gid
"""

TAG_POINTS_PARTITIONED_SQL = f"""
WITH {BOUNDARY_EDGES_SQL}
SELECT gid, bdy_type, bdy_id FROM pairs
"""

POINTS_PER_BOUNDARY_SQL = f"""
WITH {BOUNDARY_EDGES_SQL}
SELECT p.bdy_type, p.bdy_id, count(*) AS point_count,
       CAST(sum(CASE WHEN a.address_type = 'alias' THEN 1 ELSE 0 END) AS BIGINT) AS alias_count
FROM pairs p JOIN address_points a ON a.gid = p.gid
GROUP BY p.bdy_type, p.bdy_id
"""

POINTS_BY_BOUNDARY_SQL = f"""
WITH {BOUNDARY_EDGES_SQL}
SELECT bdy_type, bdy_id, count(*) AS point_count, list_sort(list(gid)) AS gids
FROM pairs GROUP BY bdy_type, bdy_id
"""

WRITE_PAIRS_TEXT_SQL = f"""
WITH {BOUNDARY_EDGES_SQL}
SELECT CAST(gid AS VARCHAR) || chr(9) || bdy_id AS line FROM pairs WHERE bdy_type = 'locality'
"""

TAG_POINTS_LEFT_SQL = f"""
WITH {BOUNDARY_EDGES_SQL},
names AS (SELECT bdy_id, min(bdy_name) AS bdy_name FROM boundaries WHERE bdy_type = 'locality' GROUP BY bdy_id)
SELECT a.gid, a.longitude, a.latitude, p.bdy_id, n.bdy_name
FROM address_points a
LEFT JOIN (SELECT gid, bdy_id FROM pairs WHERE bdy_type = 'locality') p ON p.gid = a.gid
LEFT JOIN names n ON n.bdy_id = p.bdy_id
"""

TAG_POINTS_SUBDIVIDED_SQL = f"""
WITH {BOUNDARY_EDGES_SQL}
SELECT gid, bdy_id FROM pairs WHERE bdy_type = 'electorate'
"""

BOUNDARY_CONCORDANCE_SQL = f"""
WITH {BOUNDARY_EDGES_SQL},
totals AS (SELECT bdy_type, bdy_id, count(*) AS n FROM pairs GROUP BY ALL)
SELECT a.bdy_type AS from_type, a.bdy_id AS from_id, b.bdy_type AS to_type, b.bdy_id AS to_id, count(*) AS shared_count,
       any_value(t.n) AS from_count, count(*) / any_value(t.n) AS share
FROM pairs a JOIN pairs b ON a.gid = b.gid AND a.bdy_type <> b.bdy_type
JOIN totals t ON t.bdy_type = a.bdy_type AND t.bdy_id = a.bdy_id
GROUP BY ALL
"""

AUDIT_ADDRESS_ATTRIBUTES_SQL = f"""
WITH {BOUNDARY_EDGES_SQL},
held AS (
  SELECT DISTINCT t.gid, e.bdy_type, e.bdy_id, e.bdy_name, upper(e.state) AS state
  FROM tests t JOIN (SELECT DISTINCT rid, bdy_type, bdy_id, bdy_name, state FROM edges) e ON e.rid = t.rid
  WHERE t.on_edge OR t.crossings % 2 = 1
),
offers AS (
  SELECT gid, 'locality_pid' AS attribute, bdy_id AS value FROM held WHERE bdy_type = 'locality'
  UNION ALL SELECT gid, 'postcode', bdy_name FROM held WHERE bdy_type = 'postcode'
  UNION ALL SELECT gid, 'state', state FROM held WHERE bdy_type = 'locality'
),
own AS (
  SELECT gid, 'locality_pid' AS attribute, locality_pid AS own_value, locality_pid AS compared FROM address_points
  UNION ALL SELECT gid, 'postcode', postcode, postcode FROM address_points
  UNION ALL SELECT gid, 'state', state, upper(state) FROM address_points
)
SELECT gid, attribute, own_value, min(value) AS map_value
FROM own JOIN offers USING (gid, attribute) WHERE value IS NOT NULL
GROUP BY gid, attribute, own_value HAVING NOT coalesce(bool_or(value = compared), false)
"""
