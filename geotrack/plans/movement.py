"""Vehicle movement jobs over the ping table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from geotrack.operators import reports, tracks
from geotrack.operators.ingest import classify_ping_lines, good_lines, quarantined
from geotrack.operators.spatial_join import tag_points
from geotrack.operators.tracks import PING_COLUMNS, VEHICLE
from geotrack.plans.common import boundary_index, stored_once, write_and_read
from geotrack.plans.tagging import BOUNDARY_EDGES_SQL
from geotrack.plans.zones import time_zone_index
from geotrack.functions.projection import AUSTRALIAN_ALBERS
from geotrack.session import new_output_path
from geotrack.sources.files import read_bulk_csv, write_bulk_csv, write_csv_report
from geotrack.sources.jdbc import write_jdbc
from geotrack.sources.tables import read_table

# the box crossed by several trackers: longitude and latitude ranges, borders excluded
AREA_BOX = (151.128870, -33.893983, 151.163727, -33.875505)
REPORT_ZONE = "Australia/Sydney"


def _pings(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "pings")


def strictly_inside(box: tuple[float, float, float, float]):
    xmin, ymin, xmax, ymax = box
    return ((F.col("longitude") > xmin) & (F.col("longitude") < xmax)
            & (F.col("latitude") > ymin) & (F.col("latitude") < ymax))


def count_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored ping rows and exact distinct vehicle ids."""
    return _pings(spark, data_dir).agg(F.count(F.lit(1)).alias("row_count"),
                                       F.count_distinct(VEHICLE).alias("vehicle_count"))


def distinct_pings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ping table without exact repeated rows (NULL equal to NULL)."""
    return _pings(spark, data_dir).dropDuplicates()


def first_pings(spark: SparkSession, data_dir: str, n: int = 1000) -> DataFrame:
    """The earliest ``n`` rows in a fixed total order (a top-k, not a full sort)."""
    order = ["time_utc", "vehicle_id", "longitude", "latitude", "speed", "bearing"]
    return _pings(spark, data_dir).orderBy(*[F.col(c).asc_nulls_first() for c in order]).limit(n)


def partition_pings_by_date(spark: SparkSession, data_dir: str, partitions: int = 16) -> DataFrame:
    """All stored pings hash-laid out by UTC date, so each date sits in one partition."""
    return _pings(spark, data_dir).repartition(partitions, F.to_date(F.col("time_utc")))


def _of_vehicles(spark: SparkSession, pings: DataFrame, chosen: DataFrame) -> DataFrame:
    """All pings of the vehicles in ``chosen``.

    The list of vehicles is written first, so that Spark knows its size: a short one goes to every task and only pings of
    these vehicles are ever shuffled; a long one is joined by a shuffle.
    """
    return pings.join(write_and_read(chosen.select(VEHICLE).distinct(), spark, "chosen-vehicles"), VEHICLE, "left_semi")


def tracks_through_area(spark: SparkSession, data_dir: str, box=AREA_BOX) -> DataFrame:
    """Every stored ping of any vehicle with a ping strictly inside the box."""
    pings = _pings(spark, data_dir)
    return _of_vehicles(spark, pings, pings.filter(strictly_inside(box)))


def area_track_points(spark: SparkSession, data_dir: str, box=AREA_BOX) -> DataFrame:
    """Full sequenced tracks of the vehicles that pass strictly through the box."""
    return tracks.track_points(tracks.prepared_pings(tracks_through_area(spark, data_dir, box)))


def busiest_vehicle(pings: DataFrame) -> DataFrame:
    """The vehicle with the most stored pings (smallest id on a tie), as a one-row frame."""
    return (pings.groupBy(VEHICLE).count()
            .orderBy(F.col("count").desc(), F.col(VEHICLE).asc()).limit(1).select(VEHICLE))


def single_track_points(spark: SparkSession, data_dir: str, vehicle_id: str | None = None) -> DataFrame:
    """The sequenced track of one vehicle (by default the busiest one)."""
    pings = _pings(spark, data_dir)
    if vehicle_id is not None:
        chosen = pings.filter(F.col(VEHICLE) == vehicle_id)
    else:
        chosen = _of_vehicles(spark, pings, busiest_vehicle(pings))
    return tracks.track_points(tracks.prepared_pings(chosen))


def stop_move_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pings labelled stopped or moving with their run number, staged as Parquet."""
    runs = tracks.stop_move_runs(tracks.prepared_pings(_pings(spark, data_dir)))
    out = runs.select(VEHICLE, "point_id", "time_utc", "unix_time", "longitude", "latitude", "speed",
                      "is_stopped", "segment_id")
    return write_and_read(out, spark, "stop_move_runs")


def _run_pieces(spark: SparkSession, pings: DataFrame) -> DataFrame:
    """Hourly pieces of stop and move runs, stored once per ping table: the only pass over the pings."""
    return spark.read.parquet(stored_once(
        spark, pings, "run-pieces", tracks.run_pieces(tracks.prepared_pings(pings)).write.parquet))


def short_stops(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stopped runs after a vehicle's first run that last under 600 seconds."""
    pieces = _run_pieces(spark, _pings(spark, data_dir))
    return tracks.short_stops(tracks.run_summaries(tracks.numbered_pieces(pieces))).select(
        VEHICLE, "segment_id", "point_count", "min_point_id", "max_point_id",
        "min_unix_time", "max_unix_time", "duration_s")


TRIP_COLUMNS = ["vehicle_id", "segment_id", "is_stopped", "point_count", "min_point_id", "max_point_id",
                "min_time_utc", "max_time_utc", "duration_s", "distance_km", "avg_seconds_per_point",
                "avg_speed_kmh", "ewkt_geom"]


def trips_and_stops_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips and stops with feed and end positions, staged once per ping table.

    Reports over trips read this staged table; it is rebuilt only when the ping
    files change.
    """
    pings = _pings(spark, data_dir)
    return spark.read.parquet(stored_once(
        spark, pings, "trips-and-stops", lambda path: tracks.trips_and_stops(_run_pieces(spark, pings)).write.parquet(path)))


def trips_and_stops(spark: SparkSession, data_dir: str, jdbc_url: str | None = None,
                    jdbc_options: dict[str, str] | None = None) -> DataFrame:
    """Alternating trips and stops per vehicle, written as two tables (and loaded with JDBC)."""
    runs = trips_and_stops_table(spark, data_dir).select(*TRIP_COLUMNS)
    base = new_output_path(spark, "trips_and_stops")
    runs.filter(~F.col("is_stopped")).write.mode("overwrite").parquet(f"{base}/trips")
    runs.filter(F.col("is_stopped")).write.mode("overwrite").parquet(f"{base}/stops")
    trips = spark.read.parquet(f"{base}/trips")
    stops = spark.read.parquet(f"{base}/stops")
    if jdbc_url:
        write_jdbc(trips, jdbc_url, "trips", mode="overwrite", options=jdbc_options)
        write_jdbc(stops, jdbc_url, "stops", mode="overwrite", options=jdbc_options)
    return trips.unionByName(stops)


def export_moving_segments(spark: SparkSession, data_dir: str, jdbc_url: str | None = None,
                           jdbc_options: dict[str, str] | None = None) -> DataFrame:
    """Two-point moving segments, written as headerless quoted CSV shards by UTC date."""
    segs = tracks.moving_segments(tracks.prepared_pings(_pings(spark, data_dir)))
    path = new_output_path(spark, "export_moving_segments")
    dated = segs.withColumn("date_utc", F.to_date("time_utc"))
    write_bulk_csv(dated, path, partition_by=["date_utc"])
    loaded = read_bulk_csv(spark, path, dated.schema, partition_by=["date_utc"]).drop("date_utc")
    if jdbc_url:
        write_jdbc(loaded, jdbc_url, "moving_segments", mode="overwrite", options=jdbc_options)
    return loaded


def gap_stats_by_speed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of pings with small time gaps per 10 km/h speed band."""
    gaps = tracks.time_gaps(tracks.prepared_pings(_pings(spark, data_dir), drop_null_positions=False))
    return reports.gap_stats_by_speed(gaps)


def refresh_rate_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per feed, cumulative counts of pings by seconds to the vehicle's next ping."""
    gaps = tracks.time_gaps(tracks.prepared_pings(_pings(spark, data_dir), drop_null_positions=False))
    return reports.refresh_rate_histogram(gaps)


def fleet_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per vehicle and feed: span, active days, trip and stop totals, as one gzip CSV."""
    pings = _pings(spark, data_dir).dropDuplicates()
    runs = trips_and_stops_table(spark, data_dir)
    report = reports.fleet_report(pings, runs.filter(~F.col("is_stopped")), runs.filter(F.col("is_stopped")))
    return write_csv_report(report.orderBy(VEHICLE, "src"), new_output_path(spark, "fleet_report"))


def daily_trip_stop_report(spark: SparkSession, data_dir: str, zone: str = REPORT_ZONE) -> DataFrame:
    """Per feed and local start date, trip and stop totals side by side, as one gzip CSV."""
    runs = trips_and_stops_table(spark, data_dir)
    report = reports.daily_trip_stop_report(runs.filter(~F.col("is_stopped")), runs.filter(F.col("is_stopped")),
                                            zone)
    return write_csv_report(report.orderBy("src", "date_local"), new_output_path(spark, "daily_trip_stop_report"))


def stops_by_locality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stops and stopped hours per locality, each stop placed at its first ping."""
    runs = trips_and_stops_table(spark, data_dir).filter(F.col("is_stopped"))
    index = boundary_index(spark, read_table(spark, data_dir, "boundaries"), "layer-locality", layer="locality")
    placed = tag_points(runs, index, x="start_x", y="start_y", how="left")
    return placed.groupBy("bdy_id").agg(
        F.count(F.lit(1)).alias("stop_count"), F.count_distinct(VEHICLE).alias("vehicle_count"),
        F.round(F.sum("duration_s") / 3600.0, 1).alias("stop_hours"))


def trip_od_by_locality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips counted by origin and destination locality (smaller id on a shared edge)."""
    trips = trips_and_stops_table(spark, data_dir).filter(~F.col("is_stopped"))
    index = boundary_index(spark, read_table(spark, data_dir, "boundaries"), "layer-locality", layer="locality")
    origin = tag_points(trips, index, x="start_x", y="start_y", how="left", match="first") \
        .withColumnRenamed("bdy_id", "origin_bdy_id").drop("bdy_type")
    both = tag_points(origin, index, x="end_x", y="end_y", how="left", match="first") \
        .withColumnRenamed("bdy_id", "destination_bdy_id").drop("bdy_type")
    return both.groupBy("origin_bdy_id", "destination_bdy_id").agg(
        F.count(F.lit(1)).alias("trip_count"), F.count_distinct(VEHICLE).alias("vehicle_count"),
        F.sum("distance_km").alias("distance_km"))


def council_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each vehicle's visits to council areas, numbered in time order.

    A visit is a longest stretch of pings in the same council (the smallest id where areas touch); pings at (0, 0)
    are left out, pings in no council end a visit.
    """
    pings = tracks.prepared_pings(_pings(spark, data_dir)).filter((F.col("longitude") != 0) | (F.col("latitude") != 0))
    index = boundary_index(spark, read_table(spark, data_dir, "boundaries"), "layer-council", layer="council")
    return tracks.area_visits(tag_points(pings, index, x="longitude", y="latitude", how="left", match="first"), "bdy_id")


def vehicle_logbook(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every trip of every vehicle in the raw feed, with local times and localities of both ends.

    Bad feed lines are written aside with their reason. A trip's end in no time zone or locality has NULL there. Trips
    and stops alternate, so a trip's number follows from its place among both.
    """
    lines = read_table(spark, data_dir, "ping_lines")

    def build(folder: str) -> None:
        classify_ping_lines(lines).write.parquet(f"{folder}/lines")
        classified = spark.read.parquet(f"{folder}/lines")
        quarantined(classified).write.parquet(f"{folder}/quarantine")
        pings = good_lines(classified).withColumn("unix_time", F.unix_seconds("time_utc")).withColumn(
            "src", F.lit(None).cast("string"))
        tracks.run_pieces(tracks.prepared_pings(pings)).write.parquet(f"{folder}/pieces")

    pieces = spark.read.parquet(f"{stored_once(spark, lines, 'logbook', build)}/pieces")
    trips = tracks.trips_and_stops(pieces).filter(~F.col("is_stopped")).drop("ewkt_geom")
    zones = time_zone_index(spark, read_table(spark, data_dir, "time_zones"))
    localities = boundary_index(spark, read_table(spark, data_dir, "boundaries"), "layer-locality", layer="locality")
    for end, time in (("start", "min_time_utc"), ("end", "max_time_utc")):
        place = {"x": f"{end}_x", "y": f"{end}_y", "how": "left", "match": "first"}
        trips = tag_points(trips, zones, **place).withColumn(f"{end}_local", _local_time(time)).drop("gid", "tzid")
        trips = tag_points(trips, localities, **place).withColumnRenamed("bdy_id", f"{end}_locality").drop("bdy_type")
    return trips.select(VEHICLE, F.floor((F.col("segment_id") + 1) / 2).cast("long").alias("trip_no"), "start_local",
                        "end_local", "start_locality", "end_locality", "distance_km", "duration_s")


def _local_time(time: str) -> Column:
    """Wall-clock time in the zone ``tzid``, NULL without a zone."""
    local = F.convert_timezone(F.lit("UTC"), F.col("tzid"), F.col(time).cast("timestamp_ntz"))
    return F.when(F.col("tzid").isNotNull(), local)


def localise_ping_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct pings tagged with their time zone and local wall-clock time and date."""
    pings = _pings(spark, data_dir).dropDuplicates()
    index = time_zone_index(spark, read_table(spark, data_dir, "time_zones"))
    tagged = tag_points(pings, index, x="longitude", y="latitude", how="left", match="first")
    return tagged.select(*PING_COLUMNS, "tzid", _local_time("time_utc").alias("time_local")) \
        .withColumn("date_local", F.to_date("time_local"))


# ---- reference SQL for DuckDB, written with plain per-vehicle windows ---------------------------

def _albers_sql(lon: str, lat: str) -> tuple[str, str]:
    """EPSG:3577 x and y of a lon/lat pair as SQL text (same closed form as the projection)."""
    a_ = AUSTRALIAN_ALBERS
    n, c, rho0 = a_.constants
    e2 = a_.e2
    e = e2 ** 0.5
    s = f"sin(radians({lat}))"
    q = f"((1 - {e2}) * ({s} / (1 - {e2} * {s} * {s}) - (1 / (2 * {e})) * ln((1 - {e} * {s}) / (1 + {e} * {s}))))"
    rho = f"({a_.a} * sqrt({c} - {n} * {q}) / {n})"
    theta = f"({n} * radians({lon} - {a_.lon0}))"
    return f"({rho} * sin({theta}))", f"({rho0} - {rho} * cos({theta}))"


_XM, _YM = _albers_sql("longitude", "latitude")
_ORDER = "time_utc, longitude NULLS FIRST, latitude NULLS FIRST, speed NULLS FIRST, bearing NULLS FIRST"

COUNT_POINTS_SQL = "SELECT count(*) AS row_count, count(DISTINCT vehicle_id) AS vehicle_count FROM pings"

DISTINCT_PINGS_SQL = "SELECT DISTINCT * FROM pings"

FIRST_PINGS_SQL = """
SELECT * FROM pings
ORDER BY time_utc NULLS FIRST, vehicle_id NULLS FIRST, longitude NULLS FIRST, latitude NULLS FIRST,
         speed NULLS FIRST, bearing NULLS FIRST
LIMIT 1000
"""

TRACKS_THROUGH_AREA_SQL = """
SELECT * FROM pings WHERE vehicle_id IN (
  SELECT vehicle_id FROM pings
  WHERE longitude > 151.128870 AND longitude < 151.163727 AND latitude > -33.893983 AND latitude < -33.875505)
"""

LABELLED_PINGS_SQL = f"""
kept AS (SELECT DISTINCT * FROM pings WHERE longitude IS NOT NULL AND latitude IS NOT NULL),
seq AS (
  SELECT *, row_number() OVER (PARTITION BY vehicle_id ORDER BY {_ORDER}) AS point_id,
         NOT coalesce(speed > 10, false) AS is_stopped, {_XM} AS x_m, {_YM} AS y_m
  FROM kept
),
chg AS (
  SELECT *, CASE WHEN lag(is_stopped) OVER w IS NOT NULL AND lag(is_stopped) OVER w <> is_stopped
                 THEN 1 ELSE 0 END AS change,
         sqrt(power(x_m - lag(x_m) OVER w, 2) + power(y_m - lag(y_m) OVER w, 2)) AS step_m
  FROM seq WINDOW w AS (PARTITION BY vehicle_id ORDER BY point_id)
),
labelled AS (
  SELECT *, 1 + sum(change) OVER (PARTITION BY vehicle_id ORDER BY point_id
                                  ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS segment_id
  FROM chg
)
"""

STOP_MOVE_RUNS_SQL = f"""
WITH {LABELLED_PINGS_SQL}
SELECT vehicle_id, CAST(point_id AS INTEGER) AS point_id, time_utc, unix_time, longitude, latitude, speed,
       is_stopped, CAST(segment_id AS BIGINT) AS segment_id
FROM labelled
"""

RUNS_SQL = f"""
{LABELLED_PINGS_SQL},
runs AS (
  SELECT vehicle_id, segment_id, bool_and(is_stopped) AS is_stopped, count(*) AS point_count,
         min(point_id) AS min_point_id, max(point_id) AS max_point_id,
         min(unix_time) AS min_unix_time, max(unix_time) AS max_unix_time,
         max(unix_time) - min(unix_time) AS duration_s
  FROM labelled GROUP BY vehicle_id, segment_id
)
"""

SHORT_STOPS_SQL = f"""
WITH {RUNS_SQL}
SELECT vehicle_id, CAST(segment_id AS BIGINT) AS segment_id, point_count, CAST(min_point_id AS INTEGER) AS min_point_id,
       CAST(max_point_id AS INTEGER) AS max_point_id, min_unix_time, max_unix_time, duration_s
FROM runs WHERE is_stopped AND segment_id > 1 AND duration_s < 600
"""

TRIPS_AND_STOPS_SQL = f"""
WITH {RUNS_SQL},
fixed AS (
  SELECT *, is_stopped AND NOT (segment_id > 1 AND duration_s < 600) AS fixed_stopped FROM runs
),
flips AS (
  SELECT *, CASE WHEN lag(fixed_stopped) OVER w IS NOT NULL AND lag(fixed_stopped) OVER w <> fixed_stopped
                 THEN 1 ELSE 0 END AS flip
  FROM fixed WINDOW w AS (PARTITION BY vehicle_id ORDER BY segment_id)
),
renum AS (
  SELECT *, 1 + sum(flip) OVER (PARTITION BY vehicle_id ORDER BY segment_id
                                ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS final_segment
  FROM flips
),
points AS (
  SELECT l.*, r.final_segment, r.fixed_stopped,
         lag(r.final_segment) OVER (PARTITION BY l.vehicle_id ORDER BY l.point_id) AS prev_final
  FROM labelled l JOIN renum r ON r.vehicle_id = l.vehicle_id AND r.segment_id = l.segment_id
)
SELECT vehicle_id, CAST(final_segment AS BIGINT) AS segment_id, bool_and(fixed_stopped) AS is_stopped,
       count(*) AS point_count, CAST(min(point_id) AS INTEGER) AS min_point_id,
       CAST(max(point_id) AS INTEGER) AS max_point_id, min(time_utc) AS min_time_utc, max(time_utc) AS max_time_utc,
       max(unix_time) - min(unix_time) AS duration_s,
       coalesce(sum(CASE WHEN prev_final = final_segment THEN step_m END), 0) / 1000.0 AS distance_km,
       CASE WHEN max(unix_time) > min(unix_time) THEN (max(unix_time) - min(unix_time)) / count(*) END
         AS avg_seconds_per_point,
       CASE WHEN max(unix_time) > min(unix_time)
            THEN coalesce(sum(CASE WHEN prev_final = final_segment THEN step_m END), 0) / 1000.0 * 3600.0
                 / (max(unix_time) - min(unix_time)) END AS avg_speed_kmh,
       CASE WHEN count(*) > 1
            THEN 'SRID=4326;LINESTRING (' || string_agg(CAST(longitude AS VARCHAR) || ' ' || CAST(latitude AS VARCHAR), ', '
                                                          ORDER BY point_id) || ')'
            ELSE 'SRID=4326;POINT (' || string_agg(CAST(longitude AS VARCHAR) || ' ' || CAST(latitude AS VARCHAR), ', ')
                 || ')' END AS ewkt_geom
FROM points GROUP BY vehicle_id, final_segment
"""

GAPS_SQL = f"""
d AS (SELECT DISTINCT * FROM pings),
g AS (
  SELECT *, unix_time - lag(unix_time) OVER w AS prev_gap, lead(unix_time) OVER w - unix_time AS next_gap
  FROM d WINDOW w AS (PARTITION BY vehicle_id ORDER BY {_ORDER})
)
"""

REFRESH_RATE_HISTOGRAM_SQL = f"""
WITH {GAPS_SQL}
SELECT src, count(*) AS point_count,
       count(*) FILTER (WHERE next_gap <= 5) AS _05_seconds, count(*) FILTER (WHERE next_gap <= 10) AS _10_seconds,
       count(*) FILTER (WHERE next_gap <= 15) AS _15_seconds, count(*) FILTER (WHERE next_gap <= 20) AS _20_seconds,
       count(*) FILTER (WHERE next_gap <= 30) AS _30_seconds, count(*) FILTER (WHERE next_gap <= 45) AS _45_seconds,
       count(*) FILTER (WHERE next_gap <= 60) AS _60_seconds, count(*) FILTER (WHERE next_gap <= 120) AS _120_seconds,
       count(*) FILTER (WHERE next_gap > 120) AS _over_120_seconds
FROM g GROUP BY src
"""

GAP_STATS_BY_SPEED_SQL = f"""
WITH {GAPS_SQL},
b AS (SELECT *, CAST(round(CAST(speed AS DECIMAL(18, 6)), -1) AS DOUBLE) AS band FROM g)
SELECT band AS speed, count(*) AS point_count,
       CAST(trunc(count(*) FILTER (WHERE prev_gap <= 5 AND next_gap <= 5) / count(*) * 100.0) AS INTEGER)
         AS sec_5_both_ways,
       CAST(trunc(count(*) FILTER (WHERE prev_gap = 0) / count(*) * 100.0) AS INTEGER) AS sec_0,
       CAST(trunc(count(*) FILTER (WHERE prev_gap <= 5) / count(*) * 100.0) AS INTEGER) AS sec_5,
       CAST(trunc(count(*) FILTER (WHERE prev_gap <= 10) / count(*) * 100.0) AS INTEGER) AS sec_10,
       CAST(trunc(count(*) FILTER (WHERE prev_gap <= 15) / count(*) * 100.0) AS INTEGER) AS sec_15,
       CAST(trunc(count(*) FILTER (WHERE prev_gap <= 30) / count(*) * 100.0) AS INTEGER) AS sec_30,
       CAST(trunc(count(*) FILTER (WHERE prev_gap <= 60) / count(*) * 100.0) AS INTEGER) AS sec_60,
       CAST(trunc(count(*) FILTER (WHERE prev_gap <= 120) / count(*) * 100.0) AS INTEGER) AS sec_120
FROM b GROUP BY band
"""

TRACK_POINTS_SQL = f"""
kept AS (SELECT DISTINCT * FROM pings WHERE longitude IS NOT NULL AND latitude IS NOT NULL),
proj AS (SELECT *, {_XM} AS x_m, {_YM} AS y_m FROM kept),
seq AS (
  SELECT *, row_number() OVER w AS point_id,
         unix_time - lag(unix_time) OVER w AS prev_time_gap_s, lead(unix_time) OVER w - unix_time AS next_time_gap_s,
         sqrt(power(x_m - lag(x_m) OVER w, 2) + power(y_m - lag(y_m) OVER w, 2)) AS prev_distance_m,
         sqrt(power(lead(x_m) OVER w - x_m, 2) + power(lead(y_m) OVER w - y_m, 2)) AS next_distance_m
  FROM proj WINDOW w AS (PARTITION BY vehicle_id ORDER BY {_ORDER})
)
SELECT vehicle_id, CAST(point_id AS INTEGER) AS point_id, time_utc, unix_time, longitude, latitude, speed, bearing,
       prev_time_gap_s, next_time_gap_s, prev_distance_m, next_distance_m,
       'SRID=4326;POINT (' || CAST(longitude AS VARCHAR) || ' ' || CAST(latitude AS VARCHAR) || ')' AS geom
FROM seq
"""

AREA_TRACK_POINTS_SQL = f"""
WITH {TRACK_POINTS_SQL.replace("FROM pings WHERE", "FROM pings WHERE vehicle_id IN (SELECT vehicle_id FROM pings "
                                   "WHERE longitude > 151.128870 AND longitude < 151.163727 AND latitude > -33.893983 "
                                   "AND latitude < -33.875505) AND", 1)}
"""

SINGLE_TRACK_POINTS_SQL = f"""
WITH {TRACK_POINTS_SQL.replace("FROM pings WHERE", "FROM pings WHERE vehicle_id = (SELECT vehicle_id FROM pings "
                                   "GROUP BY vehicle_id ORDER BY count(*) DESC, vehicle_id LIMIT 1) AND", 1)}
"""

COUNCIL_VISITS_SQL = f"""
WITH seq AS (
  SELECT *, row_number() OVER (ORDER BY vehicle_id, {_ORDER}) AS gid
  FROM (SELECT DISTINCT * EXCLUDE (src) FROM pings WHERE longitude <> 0 OR latitude <> 0)
  WHERE longitude IS NOT NULL AND latitude IS NOT NULL
),
{BOUNDARY_EDGES_SQL.replace("FROM boundaries WHERE", "FROM boundaries WHERE bdy_type = 'council' AND").replace(
    "SELECT gid, address_pid, address_type, state AS point_state, longitude AS px, latitude AS py",
    "SELECT gid, longitude AS px, latitude AS py").replace("FROM address_points", "FROM seq")},
placed AS (
  SELECT s.*, c.bdy_id FROM seq s LEFT JOIN (SELECT gid, min(bdy_id) AS bdy_id FROM pairs GROUP BY gid) c ON c.gid = s.gid
),
stretches AS (
  SELECT *, row_number() OVER (PARTITION BY vehicle_id ORDER BY gid)
            - row_number() OVER (PARTITION BY vehicle_id, bdy_id ORDER BY gid) AS stretch
  FROM placed
),
visits AS (
  SELECT vehicle_id, bdy_id, min(gid) AS first_gid, count(*) AS point_count, min(time_utc) AS entry_time_utc,
         max(time_utc) AS exit_time_utc, max(unix_time) - min(unix_time) AS duration_s
  FROM stretches WHERE bdy_id IS NOT NULL GROUP BY vehicle_id, bdy_id, stretch
)
SELECT vehicle_id, row_number() OVER (PARTITION BY vehicle_id ORDER BY first_gid) AS visit_no, bdy_id, point_count,
       entry_time_utc, exit_time_utc, duration_s
FROM visits
"""
