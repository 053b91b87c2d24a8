"""Movement: chunk-stitched sequencing against plain windows, and run edge cases."""

from __future__ import annotations

import datetime as dt

import pytest

from geotrack.operators import tracks

T0 = dt.datetime(2024, 3, 10, 23, 50, 0, tzinfo=dt.timezone.utc)


def pings_frame(spark, rows):
    """Made-up pings for tests. rows: (vehicle, seconds after T0, speed); positions step east."""
    data = []
    for k, (v, s, speed) in enumerate(rows):
        t = T0 + dt.timedelta(seconds=s)
        data.append((v, "feed_a", t, int(t.timestamp()), 151.0 + k * 1e-4, -33.9, speed, 90.0))
    return spark.createDataFrame(
        data, "vehicle_id string, src string, time_utc timestamp, unix_time long, longitude double, "
              "latitude double, speed double, bearing double")


def runs_of(spark, rows):
    pieces = tracks.run_pieces(tracks.prepared_pings(pings_frame(spark, rows)))
    return tracks.trips_and_stops(pieces).orderBy("segment_id").collect()


def test_single_ping_is_a_point(spark):
    out = runs_of(spark, [("v", 0, 50.0)])
    assert len(out) == 1 and out[0].ewkt_geom == "SRID=4326;POINT (151.0 -33.9)"
    assert out[0].duration_s == 0 and out[0].avg_speed_kmh is None and out[0].avg_seconds_per_point is None


def test_speed_ten_and_null_are_stopped(spark):
    out = runs_of(spark, [("v", 0, 20.0), ("v", 10, 10.0), ("v", 700, None), ("v", 1400, 20.0)])
    assert [r.is_stopped for r in out] == [False, True, False]


@pytest.mark.parametrize("length,merged", [(599, True), (600, False)])
def test_short_stop_boundary(spark, length, merged):
    rows = [("v", 0, 30.0), ("v", 60, 30.0), ("v", 120, 0.0), ("v", 120 + length, 0.0), ("v", 180 + length, 30.0)]
    out = runs_of(spark, rows)
    assert len(out) == (1 if merged else 3)
    assert sum(r.point_count for r in out) == 5


def test_leading_short_stop_is_kept_and_trailing_is_merged(spark):
    rows = [("v", 0, 0.0), ("v", 30, 0.0), ("v", 60, 40.0), ("v", 90, 40.0), ("v", 120, 0.0)]
    out = runs_of(spark, rows)
    assert [r.is_stopped for r in out] == [True, False]
    assert out[1].point_count == 3


def test_tied_times_are_ordered_by_position(spark):
    rows = [("v", 0, 30.0), ("v", 0, 30.0), ("v", 30, 30.0)]
    df = pings_frame(spark, rows)
    seq = tracks.track_points(tracks.prepared_pings(df)).orderBy("point_id").collect()
    assert [r.point_id for r in seq] == [1, 2, 3]
    assert seq[0].longitude < seq[1].longitude and seq[1].prev_time_gap_s == 0


def test_run_over_several_hours_is_one_trip(spark):
    out = runs_of(spark, [("v", s, 30.0) for s in range(0, 3 * 86400, 1800)])
    assert [(r.segment_id, r.point_count, r.min_point_id, r.max_point_id) for r in out] == [(1, 144, 1, 144)]
    step = runs_of(spark, [("v", 0, 30.0), ("v", 30, 30.0)])[0].distance_km
    assert out[0].distance_km == pytest.approx(143 * step, rel=1e-3)
    assert out[0].ewkt_geom.count(",") == 143


def test_pings_are_read_and_shuffled_once(spark, tmp_path):
    path = str(tmp_path / "pings")
    pings_frame(spark, [("v", s, 20.0) for s in range(0, 600, 30)]).write.parquet(path)
    pieces = tracks.run_pieces(tracks.prepared_pings(spark.read.parquet(path)))
    adaptive = spark.conf.get("spark.sql.adaptive.enabled")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        plan = pieces._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", adaptive)
    assert plan.count("Exchange ") == 1 and plan.count("FileScan") == 1
