"""Jobs over small hand-made tables, with answers worked out by hand."""

from __future__ import annotations

import datetime as dt

import pytest

from geotrack.plans import movement, preparation, tagging
from geotrack.sources.tables import SCHEMAS

NOON = dt.datetime(2024, 3, 10, 12, tzinfo=dt.timezone.utc)  # 23:00 in Sydney


def _ping(vehicle, feed, second, latitude, speed):
    time = NOON + dt.timedelta(seconds=second)
    return {"vehicle_id": vehicle, "src": feed, "time_utc": time, "unix_time": int(time.timestamp()), "longitude": 151.0,
            "latitude": latitude, "speed": speed, "bearing": 0.0}


# made-up pings: v drives half an hour, stands an hour and drives an hour in another feed; w only stands
PINGS = [_ping("v", "a", 0, -33.9, 40.0), _ping("v", "a", 0, -33.9, 40.0), _ping("v", "a", 1800, -33.8, 40.9),
         _ping("v", "a", 1860, -33.8, 0.0), _ping("v", "a", 5460, -33.8, None), _ping("v", "b", 5520, -33.8, 40.0),
         _ping("v", "b", 9120, -33.7, 40.0), _ping("w", "a", 0, -33.9, 0.0)]

ADDRESSES = [
    {"gid": 1, "address_pid": "P1", "address_type": "principal", "state": "NSW", "longitude": 0.5, "latitude": 0.5},
    {"gid": 2, "address_pid": "P2", "address_type": "alias", "state": "NSW", "longitude": 1.0, "latitude": 0.5},
    {"gid": 3, "address_pid": "P3", "address_type": "principal", "state": "VIC", "longitude": 5.0, "latitude": 5.0},
    {"gid": 4, "address_pid": "P4", "address_type": "principal", "state": "NSW", "longitude": None, "latitude": 0.5}]

# L2 and L1 share the edge x = 1; L1 has a second part with a hole
BOUNDARIES = [
    {"bdy_id": "L2", "bdy_type": "locality", "bdy_name": "West", "wkt_geom": "POLYGON ((0 0, 1 0, 1 1, 0 1, 0 0))"},
    {"bdy_id": "L1", "bdy_type": "locality", "bdy_name": "East", "wkt_geom":
     "srid=4326; multipolygon (((1 0, 2 0, 2 1, 1 1)), ((7 7, 9 7, 9 9, 7 9, 7 7), (8 8, 8.5 8, 8.5 8.5, 8 8)))"},
    {"bdy_id": "P", "bdy_type": "postcode", "bdy_name": "0800", "wkt_geom": "POLYGON ((0 0, 2 0, 2 1, 0 1, 0 0))"},
    {"bdy_id": "X", "bdy_type": "council", "bdy_name": "None", "wkt_geom": "POLYGON EMPTY"}]

FEATURES = [{"feature_id": k, "category": "any", "geom_text": text} for k, text in enumerate([
    "LineString (151 -33.9, 151 -33.8)", "SRID=4283;MULTILINESTRING ((151 -33.9, 151 -33.8), (151 -33.8, 151 -33.9))",
    "LINESTRING EMPTY", None, "point(3 4)", "POINT (3 4", "POINT EMPTY"])] + [
    {"feature_id": 4, "category": "any", "geom_text": "SRID=4326; POINT (3 4)"}]


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("tables"))
    for name, rows in {"pings": PINGS, "address_points": ADDRESSES, "boundaries": BOUNDARIES, "map_features": FEATURES}.items():
        schema = SCHEMAS[name]
        spark.createDataFrame([tuple(r.get(f.name) for f in schema) for r in rows], schema).coalesce(1).write.parquet(
            f"{folder}/{name}.parquet")
    return folder


def test_fleet_report(spark, tables):
    rows = {(r.vehicle_id, r.src): r for r in movement.fleet_report(spark, tables).collect()}
    assert {k: (r.point_count, r.total_hours, r.active_day_count) for k, r in rows.items()} == {
        ("v", "a"): (4, 1.5, 1), ("v", "b"): (2, 1.0, 1), ("w", "a"): (1, 0.0, 1)}
    for r in (rows["v", "a"], rows["v", "b"]):
        assert (r.trip_count, r.trip_point_count, r.trip_hours, r.trip_avg_seconds_per_point) == (2, 4, 1.5, 1350.0)
        assert r.trip_distance_km == pytest.approx(22.2, rel=0.02)
        assert r.trip_avg_speed == pytest.approx(r.trip_distance_km / 1.5, abs=0.051)
        assert (r.stop_count, r.stop_point_count, r.stop_hours, r.stop_distance_km, r.stop_avg_speed) == (1, 2, 1.0, 0.0, None)
    w = rows["w", "a"]
    assert (w.trip_count, w.trip_hours, w.stop_count, w.stop_hours, w.stop_avg_seconds_per_point) == (None, None, 1, 0.0, None)


def test_daily_report_uses_local_dates(spark, tables):
    rows = {(r.src, r.date_local): r for r in movement.daily_trip_stop_report(spark, tables).collect()}
    first, second = rows.pop(("a", dt.date(2024, 3, 10))), rows.pop(("b", dt.date(2024, 3, 11)))
    assert not rows
    assert (first.trip_count, first.trip_point_count, first.trip_hours, first.trip_avg_seconds_per_point) == (1, 2, 0.5, 900.0)
    assert (first.stop_count, first.stop_point_count, first.stop_hours, first.stop_avg_seconds_per_point) == (2, 3, 1.0, 1200.0)
    assert (second.trip_count, second.trip_hours, second.stop_count, second.stop_hours) == (1, 1.0, None, None)


def test_moving_segments_bridge_stops(spark, tables):
    rows = sorted(movement.export_moving_segments(spark, tables).collect(), key=lambda r: r.point_id)
    assert [(r.vehicle_id, r.point_id, r.speed, r.prev_time_gap_s) for r in rows] == [
        ("v", 2, 40, 1800), ("v", 3, 40, 3720), ("v", 4, 40, 3600)]
    assert rows[0].wkt_geom == "SRID=4326;LINESTRING (151.0 -33.9,151.0 -33.8)" and rows[1].prev_distance_m == 0


def test_chosen_vehicles_are_not_shuffled_for(spark, tables):
    box = (150.9, -33.75, 151.1, -33.65)
    through = movement.tracks_through_area(spark, tables, box)
    assert through.count() == 7 and {r.vehicle_id for r in through.collect()} == {"v"}
    plan = through._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan and "hashpartitioning" not in plan


def test_line_lengths(spark, tables):
    one, two = sorted(preparation.line_lengths(spark, tables).collect())
    assert (one.feature_id, one.kind, two.feature_id, two.kind) == (0, "LINESTRING", 1, "MULTILINESTRING")
    assert one.length_m == pytest.approx(11_100, rel=0.02) and two.length_m == pytest.approx(2 * one.length_m)


def test_union_keeps_repeated_points(spark, tables):
    assert sorted(map(tuple, preparation.union_point_sources(spark, tables).collect())) == [
        ("address", "P1", 0.5, 0.5), ("address", "P2", 1.0, 0.5), ("address", "P3", 5.0, 5.0),
        ("feature", "4", 3.0, 4.0), ("feature", "4", 3.0, 4.0)]


def test_parts_of_boundaries(spark, tables):
    rows = preparation.dump_parts(spark, tables).select("bdy_id", "part_no", "ring_count", "vertex_count", "xmin", "ymax").collect()
    assert sorted(map(tuple, rows)) == [
        ("L1", 1, 1, 5, 1.0, 1.0), ("L1", 2, 2, 9, 7.0, 9.0), ("L2", 1, 1, 5, 0.0, 1.0), ("P", 1, 1, 5, 0.0, 1.0)]


def test_one_row_per_address_with_all_layers(spark, tables):
    rows = tagging.tag_points_all_layers(spark, tables).select(
        "gid", "locality_id", "locality_bdy_name", "postcode_id", "postcode_name", "council_id").collect()
    assert sorted(map(tuple, rows)) == [
        (1, "L2", "West", "P", "0800", None), (2, "L1", "East", "P", "0800", None), (3, *[None] * 5), (4, *[None] * 5)]
