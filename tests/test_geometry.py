"""WKT/WKB codecs, projection, measures and curve keys on hand-built inputs."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from geotrack.functions import keys, wkt
from geotrack.functions.numbers import plain_double
from geotrack.functions.projection import AUSTRALIAN_ALBERS, Albers, project


def parse_rows(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    return wkt.parse_wkt(df, "t", "g").select(
        "t", "g.kind", "g.error", wkt.part_count(F.col("g")).alias("pc"), wkt.ring_count(F.col("g")).alias("rc"),
        wkt.vertex_count(F.col("g")).alias("vc"), wkt.to_wkt(F.col("g")).alias("w"), "g.xmin", "g.ymax", "g.srid",
    ).collect()


def test_six_kinds_empty_and_spacing(spark):
    rows = {r.t: r for r in parse_rows(spark, [
        "POINT (1 2)", "linestring(1 2,3 4)", "  POLYGON (( 0 0 , 4 0 , 4 4 , 0 0 ))",
        "MULTIPOINT ((1 2), (3 4))", "MULTIPOINT (1 2, 3 4)", "MULTILINESTRING ((1 2, 3 4), (5 6, 7 8))",
        "SRID=4283;MULTIPOLYGON (((0 0, 1 0, 1 1, 0 0)), ((5 5, 6 5, 6 6, 5 5)))", "POLYGON EMPTY",
        "polygon ((1.5E1 2e0, 16 2, 16 3, 1.5E1 2e0))",
    ])}
    assert rows["POINT (1 2)"].w == "POINT (1.0 2.0)"
    assert rows["linestring(1 2,3 4)"].w == "LINESTRING (1.0 2.0, 3.0 4.0)"
    assert rows["MULTIPOINT (1 2, 3 4)"].w == "MULTIPOINT ((1.0 2.0), (3.0 4.0))"
    multi = rows["SRID=4283;MULTIPOLYGON (((0 0, 1 0, 1 1, 0 0)), ((5 5, 6 5, 6 6, 5 5)))"]
    assert (multi.kind, multi.srid, multi.pc, multi.rc, multi.vc) == ("MULTIPOLYGON", 4283, 2, 2, 8)
    empty = rows["POLYGON EMPTY"]
    assert (empty.kind, empty.pc, empty.vc, empty.xmin, empty.w) == ("POLYGON", 0, 0, None, "POLYGON EMPTY")
    assert rows["polygon ((1.5E1 2e0, 16 2, 16 3, 1.5E1 2e0))"].w == "POLYGON ((15.0 2.0, 16.0 2.0, 16.0 3.0, 15.0 2.0))"


def test_open_rings_are_closed_and_bad_text_is_reported(spark):
    rows = {r.t: r for r in parse_rows(spark, [
        "POLYGON ((0 0, 4 0, 4 4))", "POLYGON((141.0 -38.0, 141.5", "POLYGON ((0 0, 1 1 1, 2 0, 0 0))",
        "POINT (nan 1)", "CIRCLE (1 2)",
    ])}
    opened = rows["POLYGON ((0 0, 4 0, 4 4))"]
    assert opened.vc == 4 and opened.w == "POLYGON ((0.0 0.0, 4.0 0.0, 4.0 4.0, 0.0 0.0))"
    for bad in ("POLYGON((141.0 -38.0, 141.5", "POLYGON ((0 0, 1 1 1, 2 0, 0 0))", "POINT (nan 1)", "CIRCLE (1 2)"):
        assert rows[bad].error == "unreadable" and rows[bad].kind is None


def test_null_text_is_missing(spark):
    df = spark.createDataFrame([(None,)], "t string")
    row = wkt.parse_wkt(df, "t", "g").select("g.error", "g.kind").first()
    assert (row.error, row.kind) == ("missing", None)


def test_plain_double_never_uses_exponents(spark):
    vals = [0.0001, 1e-7, 123456789.0, 151.12887, -0.5, 2.0]
    df = spark.createDataFrame([(v,) for v in vals], "v double")
    out = [r.s for r in df.select(plain_double(F.col("v")).alias("s")).collect()]
    assert out == ["0.0001", "0.0000001", "123456789.0", "151.12887", "-0.5", "2.0"]
    assert [float(s) for s in out] == vals


def test_albers_check_values():
    assert AUSTRALIAN_ALBERS.forward_py(132, 0) == pytest.approx((0.0, 0.0), abs=1e-6)
    x, y = AUSTRALIAN_ALBERS.forward_py(151.15, -33.88)
    assert (x, y) == pytest.approx((1755399.60, -3829168.38), abs=0.01)
    # Snyder's worked example (Clarke 1866, parallels 29.5 and 45.5, origin 23 N 96 W)
    e2 = 0.00676866
    clarke = Albers(a=6378206.4, inv_f=1 / (1 - math.sqrt(1 - e2)), lat1=29.5, lat2=45.5, lat0=23.0, lon0=-96.0)
    assert clarke.forward_py(-75, 35) == pytest.approx((1885472.7, 1535925.0), abs=0.1)


def test_albers_expression_matches_python(spark):
    df = spark.createDataFrame([(151.15, -33.88), (141.0, -38.0)], "lon double, lat double")
    x, y = project(F.col("lon"), F.col("lat"))
    for row in df.select("lon", "lat", x.alias("x"), y.alias("y")).collect():
        assert (row.x, row.y) == pytest.approx(AUSTRALIAN_ALBERS.forward_py(row.lon, row.lat), abs=1e-6)


def test_geohash_and_z2(spark):
    df = spark.createDataFrame([(-5.6, 42.6), (151.2093, -33.8688)], "x double, y double")
    rows = df.select(keys.geohash(F.col("x"), F.col("y"), 5).alias("h"),
                     keys.z2(F.col("x"), F.col("y")).alias("z")).collect()
    assert rows[0].h == "ezs42"
    assert rows[1].h == "r3gx2"
    xi = math.floor((151.2093 + 180) / 360 * 2 ** 18)
    yi = math.floor((-33.8688 + 90) / 180 * 2 ** 18)
    expect = sum(((xi >> k) & 1) << (2 * k) | ((yi >> k) & 1) << (2 * k + 1) for k in range(18))
    assert rows[1].z == expect
