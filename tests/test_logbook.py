"""The logbook of trips, from raw feed lines to local times and localities."""

from __future__ import annotations

import datetime as dt
import os

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from geotrack.plans.movement import vehicle_logbook


def _line(vehicle: str, minute: int, lon: float, speed: float) -> str:
    return f"{vehicle},{lon},-33.87,{speed},90,2024-03-10 {minute // 60:02}:{minute % 60:02}:00,0"


# made-up feed lines: v drives east out of the square, stands for half an hour and drives on; V is another vehicle
GOOD = [_line("v", 0, 151.2, 40), _line("v", 5, 151.25, 40), _line("v", 10, 151.35, 0), _line("v", 40, 151.35, 0),
        _line("v", 41, 151.36, 50), _line("v", 130, 151.2, 50), _line("V", 3, 151.2, 0), _line("V", 20, 151.2, 0),
        _line("V", 21, 151.2, 30)]
BAD = ["v,151.2,-33.87", _line("", 1, 151.2, 40), "", "v,east,-33.87,40,90,2024-03-10 00:02:00,0"]


def _tables(folder, small_dir, lines):
    folder.mkdir()
    os.symlink(f"{small_dir}/time_zones.parquet", folder / "time_zones.parquet")
    layer = pq.read_table(f"{small_dir}/boundaries.parquet").schema
    square = {"bdy_id": "SQ", "bdy_type": "locality", "srid": 4326,
              "wkt_geom": "POLYGON ((151.1 -34, 151.3 -34, 151.3 -33.8, 151.1 -33.8, 151.1 -34))"}
    pq.write_table(pa.Table.from_pylist([{f.name: square.get(f.name) for f in layer}], layer), folder / "boundaries.parquet")
    feed = pq.read_table(f"{small_dir}/ping_lines.parquet")
    name = feed["file_name"][0].as_py()
    rows = [{"file_name": name, "line_no": k, "line": text} for k, text in enumerate(lines)]
    pq.write_table(pa.Table.from_pylist([{f.name: r.get(f.name) for f in feed.schema} for r in rows], feed.schema),
                   folder / "ping_lines.parquet")
    return str(folder)


def test_trips_with_local_ends(spark, small_dir, tmp_path):
    got = sorted(vehicle_logbook(spark, _tables(tmp_path / "a", small_dir, GOOD)).collect())
    assert [(r.vehicle_id, r.trip_no, r.start_locality, r.end_locality, r.duration_s) for r in got] == [
        ("V", 1, "SQ", "SQ", 0), ("v", 1, "SQ", "SQ", 300), ("v", 2, None, "SQ", 89 * 60)]
    assert got[1].start_local == dt.datetime(2024, 3, 10, 11, 0) and got[1].end_local == dt.datetime(2024, 3, 10, 11, 5)
    # a twentieth of a degree of longitude at this latitude
    assert got[1].distance_km == pytest.approx(4.63, abs=0.05)
    shuffled = _tables(tmp_path / "b", small_dir, BAD + GOOD[::-1] + GOOD[2:5])
    assert sorted(vehicle_logbook(spark, shuffled).collect()) == got
