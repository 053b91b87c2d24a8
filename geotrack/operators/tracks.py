"""Vehicle movement: sequenced tracks, stop/move runs, short stops, trips and stops.

Every step keys on the vehicle and a time chunk (see ``sequences``). Trips and stops shuffle the
pings once; later steps work on pieces of runs, which are far fewer.
Distances are planar metres in EPSG:3577, not great-circle metres.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from geotrack.functions.numbers import plain_double, trunc_int
from geotrack.functions.projection import project
from geotrack.functions.wkt import point_ewkt
from geotrack.operators.sequences import CHUNK_SECONDS, chunked, dealt, hour_chunk, sequence

VEHICLE = "vehicle_id"
PING_ORDER = ["time_utc", "longitude", "latitude", "speed", "bearing"]
PING_COLUMNS = ["vehicle_id", "src", "time_utc", "unix_time", "longitude", "latitude", "speed", "bearing"]
STOP_SPEED = 10.0
SHORT_STOP_S = 600


def prepared_pings(pings: DataFrame, drop_null_positions: bool = True) -> DataFrame:
    """Distinct pings, partitioned by vehicle and hour, with projected metres.

    The repartition comes first so the de-duplication reuses it (one shuffle). Its tasks are sized by a count of the pings.
    """
    df = chunked(pings.select(*PING_COLUMNS), VEHICLE, hour_chunk(F.col("time_utc")), pings.count()).dropDuplicates()
    if drop_null_positions:
        df = df.filter(F.col("longitude").isNotNull() & F.col("latitude").isNotNull())
    x_m, y_m = project(F.col("longitude"), F.col("latitude"))
    return df.withColumn("x_m", x_m).withColumn("y_m", y_m)


def _step(prefix: str) -> Column:
    return F.hypot(F.col("x_m") - F.col(f"{prefix}_x_m"), F.col("y_m") - F.col(f"{prefix}_y_m"))


def track_points(pings: DataFrame) -> DataFrame:
    """Sequenced pings with time gaps and distances to both neighbours and point text.

    ``pings`` must come from ``prepared_pings``.
    """
    seq = sequence(pings, VEHICLE, PING_ORDER, ["unix_time", "x_m", "y_m"])
    return seq.select(
        VEHICLE, "point_id", "time_utc", "unix_time", "longitude", "latitude", "speed", "bearing",
        (F.col("unix_time") - F.col("prev_unix_time")).alias("prev_time_gap_s"),
        (F.col("next_unix_time") - F.col("unix_time")).alias("next_time_gap_s"),
        _step("prev").alias("prev_distance_m"),
        F.hypot(F.col("next_x_m") - F.col("x_m"), F.col("next_y_m") - F.col("y_m")).alias("next_distance_m"),
        point_ewkt(F.col("longitude"), F.col("latitude")).alias("geom"),
    )


def time_gaps(pings: DataFrame) -> DataFrame:
    """Each ping with ``prev_gap_s`` and ``next_gap_s`` in seconds (NULL at the ends)."""
    seq = sequence(pings, VEHICLE, PING_ORDER, ["unix_time"])
    return seq.withColumn("prev_gap_s", F.col("unix_time") - F.col("prev_unix_time")) \
        .withColumn("next_gap_s", F.col("next_unix_time") - F.col("unix_time"))


def stop_move_runs(pings: DataFrame, threshold: float = STOP_SPEED) -> DataFrame:
    """Label pings stopped unless ``speed > threshold`` and number the runs of that flag."""
    flagged = pings.withColumn("is_stopped", ~F.coalesce(F.col("speed") > threshold, F.lit(False)))
    return sequence(flagged, VEHICLE, PING_ORDER, ["x_m", "y_m", "longitude", "latitude"], flag="is_stopped")


def _coord_text() -> Column:
    return F.concat(plain_double(F.col("longitude")), F.lit(" "), plain_double(F.col("latitude")))


def _join_sorted(items: Column) -> Column:
    return F.array_join(F.transform(F.array_sort(items), lambda t: t["text"]), ", ")


def run_pieces(pings: DataFrame, threshold: float = STOP_SPEED) -> DataFrame:
    """Stretches of stopped or moving pings inside each vehicle's hour, with their track text.

    ``pings`` must come from ``prepared_pings``. An hour's pings are already together, so this adds no shuffle; a
    run that crosses hours is put together from its pieces. ``inner_m`` sums the steps inside the piece.
    """
    local = Window.partitionBy(VEHICLE, "_chunk").orderBy(*PING_ORDER)
    flagged = pings.withColumn("is_stopped", ~F.coalesce(F.col("speed") > threshold, F.lit(False)))
    for name in ("is_stopped", "x_m", "y_m"):
        flagged = flagged.withColumn(f"prev_{name}", F.lag(name).over(local))
    changed = F.coalesce(F.col("prev_is_stopped") != F.col("is_stopped"), F.lit(False))
    placed = (flagged.withColumn("_place", F.row_number().over(local)).withColumn("_changed", changed.cast("int"))
              .withColumn("piece", F.sum("_changed").over(local.rowsBetween(Window.unboundedPreceding, 0))))
    position = F.struct("longitude", "latitude", "x_m", "y_m")
    return placed.groupBy(VEHICLE, "_chunk", "piece").agg(
        F.min_by("src", "_place").alias("src"), F.first("is_stopped").alias("is_stopped"),
        F.count(F.lit(1)).alias("point_count"),
        F.min("time_utc").alias("min_time_utc"), F.max("time_utc").alias("max_time_utc"),
        F.min("unix_time").alias("min_unix_time"), F.max("unix_time").alias("max_unix_time"),
        F.coalesce(F.sum(F.when(F.col("_changed") == 0, _step("prev"))), F.lit(0.0)).alias("inner_m"),
        F.min_by(position, "_place").alias("first_pos"), F.max_by(position, "_place").alias("last_pos"),
        _join_sorted(F.collect_list(F.struct(F.col("_place").alias("k"), _coord_text().alias("text")))).alias("text"),
    ).withColumnRenamed("_chunk", "hour")


def numbered_pieces(pieces: DataFrame) -> DataFrame:
    """Pieces without their text, with the run each belongs to and the positions of its points in the vehicle's track.

    ``entry_m`` is the step from the vehicle's previous point to the piece's first.
    """
    by_day = chunked(pieces.drop("text"), VEHICLE, F.floor(F.col("hour") / 24).cast("long"))
    numbered = sequence(by_day, VEHICLE, ["hour", "piece"], ["last_pos"], flag="is_stopped", number_col="max_point_id",
                        weight="point_count")
    return numbered.withColumn("min_point_id", (F.col("max_point_id") - F.col("point_count") + 1).cast("int")).withColumn(
        "entry_m", F.hypot(F.col("first_pos.x_m") - F.col("prev_last_pos.x_m"),
                           F.col("first_pos.y_m") - F.col("prev_last_pos.y_m")))


def run_summaries(numbered: DataFrame) -> DataFrame:
    """One row per vehicle and run from ``numbered_pieces``."""
    return numbered.groupBy(VEHICLE, "segment_id").agg(
        F.first("is_stopped").alias("is_stopped"), F.sum("point_count").alias("point_count"),
        F.min("min_point_id").alias("min_point_id"), F.max("max_point_id").alias("max_point_id"),
        F.min("min_unix_time").alias("min_unix_time"), F.max("max_unix_time").alias("max_unix_time"),
    ).withColumn("duration_s", F.col("max_unix_time") - F.col("min_unix_time"))


def _is_short_stop(max_s: int) -> Column:
    return F.col("is_stopped") & (F.col("segment_id") > 1) & (F.col("duration_s") < max_s)


def short_stops(summaries: DataFrame, max_s: int = SHORT_STOP_S) -> DataFrame:
    """Stopped runs other than a vehicle's first that last under ``max_s`` seconds."""
    return summaries.filter(_is_short_stop(max_s))


def merge_short_stops(summaries: DataFrame, max_s: int = SHORT_STOP_S) -> DataFrame:
    """Relabel short stops as moving, once, and give each run its merged ``final_segment``."""
    fixed = summaries.withColumn("is_stopped_fixed", F.col("is_stopped") & ~_is_short_stop(max_s))
    fixed = chunked(fixed, VEHICLE, F.floor(F.col("min_unix_time") / (24 * CHUNK_SECONDS)).cast("long"))
    return sequence(fixed, VEHICLE, ["segment_id"], [], flag="is_stopped_fixed",
                    number_col="_run_no", segment_col="final_segment")


def trips_and_stops(pieces: DataFrame, max_s: int = SHORT_STOP_S) -> DataFrame:
    """Alternating trips and stops per vehicle, short stops merged into trips.

    ``pieces`` come from ``run_pieces``, best stored before: they are read several times, but runs are found and merged
    without the track texts, which join last. Distances sum the steps between consecutive points of a final run;
    speeds use km * 3600 / seconds. A run's feed is that of its first ping.
    """
    numbered = numbered_pieces(pieces)
    merged = merge_short_stops(run_summaries(numbered), max_s).select(
        VEHICLE, "segment_id", "final_segment", "is_stopped_fixed",
        (F.col("prev_is_stopped_fixed") == F.col("is_stopped_fixed")).alias("_joins_previous"))
    continues = (F.col("prev_is_stopped") == F.col("is_stopped")) | F.col("_joins_previous")
    points = pieces.agg(F.sum("point_count")).first()[0] or 0  # texts grow with the points
    placed = numbered.join(merged, [VEHICLE, "segment_id"]).join(
        dealt(pieces.select(VEHICLE, "hour", "piece", "text"), points, VEHICLE, "hour", "piece"), [VEHICLE, "hour", "piece"])
    final = dealt(placed, points, VEHICLE, "final_segment").groupBy(VEHICLE, "final_segment").agg(
        F.min_by("src", "min_point_id").alias("src"), F.first("is_stopped_fixed").alias("is_stopped"),
        F.sum("point_count").alias("point_count"),
        F.min("min_point_id").alias("min_point_id"), F.max("max_point_id").alias("max_point_id"),
        F.min("min_time_utc").alias("min_time_utc"), F.max("max_time_utc").alias("max_time_utc"),
        F.min("min_unix_time").alias("_t0"), F.max("max_unix_time").alias("_t1"),
        (F.sum("inner_m") + F.coalesce(F.sum(F.when(continues, F.col("entry_m"))), F.lit(0.0))).alias("_metres"),
        F.min_by("first_pos", "min_point_id").alias("first_pos"),
        F.max_by("last_pos", "max_point_id").alias("last_pos"),
        _join_sorted(F.collect_list(F.struct(F.col("min_point_id").alias("k"), F.col("text")))).alias("_text"),
    )
    duration = (F.col("_t1") - F.col("_t0")).cast("long")
    km = F.col("_metres") / 1000.0
    return final.select(
        VEHICLE, F.col("final_segment").alias("segment_id"), "src", "is_stopped", "point_count",
        "min_point_id", "max_point_id", "min_time_utc", "max_time_utc",
        duration.alias("duration_s"), km.alias("distance_km"),
        F.when(duration > 0, duration / F.col("point_count")).alias("avg_seconds_per_point"),
        F.when(duration > 0, km * 3600.0 / duration).alias("avg_speed_kmh"),
        F.when(F.col("point_count") > 1, F.concat(F.lit("SRID=4326;LINESTRING ("), F.col("_text"), F.lit(")")))
        .otherwise(F.concat(F.lit("SRID=4326;POINT ("), F.col("_text"), F.lit(")"))).alias("ewkt_geom"),
        F.col("first_pos.longitude").alias("start_x"), F.col("first_pos.latitude").alias("start_y"),
        F.col("last_pos.longitude").alias("end_x"), F.col("last_pos.latitude").alias("end_y"),
    )


def area_visits(pings: DataFrame, area: str) -> DataFrame:
    """One row per longest stretch of a vehicle's pings with the same non-null ``area``, numbered from 1.

    ``pings`` must come from ``prepared_pings``. Visits are numbered by their own start times, so a vehicle with
    many of them is not put in one task either.
    """
    placed = pings.withColumn("_area", F.coalesce(F.col(area), F.lit("")))
    runs = sequence(placed, VEHICLE, PING_ORDER, [], flag="_area").filter(F.col(area).isNotNull())
    visits = runs.groupBy(VEHICLE, "segment_id").agg(
        F.first(area).alias(area), F.count("*").alias("point_count"), F.min("time_utc").alias("entry_time_utc"),
        F.max("time_utc").alias("exit_time_utc"), (F.max("unix_time") - F.min("unix_time")).alias("duration_s"))
    visits = chunked(visits, VEHICLE, hour_chunk(F.col("entry_time_utc"), 24 * CHUNK_SECONDS))
    return sequence(visits, VEHICLE, ["segment_id"], [area], number_col="visit_no").select(
        VEHICLE, F.col("visit_no").cast("long").alias("visit_no"), area, "point_count", "entry_time_utc", "exit_time_utc",
        "duration_s")


def moving_segments(pings: DataFrame, min_speed: float = STOP_SPEED) -> DataFrame:
    """Two-point segments between consecutive kept pings with ``speed >= min_speed``.

    The speed filter runs before the ordering, so a segment may bridge a stop.
    ``pings`` must come from ``prepared_pings``.
    """
    kept = pings.filter(F.col("speed") >= min_speed)
    seq = sequence(kept, VEHICLE, PING_ORDER, ["unix_time", "x_m", "y_m", "longitude", "latitude"])
    seq = seq.filter(F.col("point_id") > 1)
    line = F.concat(F.lit("SRID=4326;LINESTRING ("), plain_double(F.col("prev_longitude")), F.lit(" "),
                    plain_double(F.col("prev_latitude")), F.lit(","), plain_double(F.col("longitude")),
                    F.lit(" "), plain_double(F.col("latitude")), F.lit(")"))
    return seq.select(
        VEHICLE, "point_id", "time_utc", trunc_int(F.col("speed")).alias("speed"),
        (F.col("unix_time") - F.col("prev_unix_time")).cast("int").alias("prev_time_gap_s"),
        trunc_int(_step("prev")).alias("prev_distance_m"),
        line.alias("wkt_geom"),
    )
