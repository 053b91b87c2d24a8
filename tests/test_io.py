"""File round trips: bulk CSV, report CSV, partitioned Parquet, GeoParquet and the stream."""

from __future__ import annotations

import os

from geotrack.functions.wkt import parse_wkt
from geotrack.sources.geoparquet import geo_metadata, read_geoparquet, write_geoparquet
from geotrack.streaming.ping_ingest import read_ingested, start_ingest


def test_geoparquet_footer_and_box_filter(spark, tmp_path):
    rows = [("a", "POLYGON ((0 0, 1 0, 1 1, 0 0))"), ("b", "POLYGON ((10 10, 11 10, 11 11, 10 10))")]
    df = parse_wkt(spark.createDataFrame(rows, "id string, wkt string"), "wkt", "geom").select("id", "geom")
    path = str(tmp_path / "gp")
    write_geoparquet(df, path, "geom")
    meta = geo_metadata(spark, path)
    assert meta["primary_column"] == "geometry" and meta["columns"]["geometry"]["encoding"] == "WKB"
    assert meta["columns"]["geometry"]["crs"]["id"]["code"] == 4326
    hit, _ = read_geoparquet(spark, path, (0.5, 0.5, 2.0, 2.0))
    assert [r.id for r in hit.collect()] == ["a"]
    plan = hit._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters" in plan and "xmax" in plan


def test_stream_restart_gives_each_line_once(spark, tmp_path):
    # made-up feed lines, one good and one bad per file
    landing = tmp_path / "landing"
    for k in range(3):
        rows = [(f"feed/2024031{k}/pings-000.csv", 1, f"abc{k},151.0,-33.9,5.0,90,2024-03-1{k} 00:00:0{k},171001000{k}"),
                (f"feed/2024031{k}/pings-000.csv", 2, "not,a,line")]
        spark.createDataFrame(rows, "file_name string, line_no long, line string").coalesce(1) \
            .write.mode("append").parquet(str(landing))
    out, ck = str(tmp_path / "out"), str(tmp_path / "ck")
    start_ingest(spark, str(landing), out, ck, files_per_batch=1).awaitTermination()
    start_ingest(spark, str(landing), out, ck, files_per_batch=1).awaitTermination()
    pings, bad = read_ingested(spark, out)
    assert pings.count() == 3 and bad.count() == 3
    assert sorted(r.vehicle_id for r in pings.collect()) == ["abc0", "abc1", "abc2"]
