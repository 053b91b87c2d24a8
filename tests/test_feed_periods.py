"""Comparing periods of the date-named feed files."""

from __future__ import annotations

import datetime
from geotrack.sources.feeds import read_feed_files, write_feed_files

# made up for the test
LINES = [
    ("feed/20240311/pings-001.csv", 1, "v1,151.0,-33.0,5,,2024-03-11 01:00:00,1710118800\r"),
    ("feed/20240311/pings-001.csv", 2, ""),
    ("feed/20240311/pings-001.csv", 3, "vehicle_id,longitude,latitude,speed,bearing,time_utc,unix_time"),
    ("feed/20240311/pings-002.csv", 1, '" v1 ",151.0,-33.0,5,,2024-03-11 02:00:00,1710122400'),
    ("feed/20240312/pings-001.csv", 1, "v2,NaN,-33.0,5,,2024-03-12 01:00:00,1710205200"),
    ("feed/20240312/pings-001.csv", 2, "V1,,,,,2024-03-12 01:00:00,1710205200"),
    ("feed/20230312/pings-001.csv", 1, "v9,,,,,2023-03-12 01:00:00,1678582800"),
]


def test_other_files_are_not_opened(spark, tmp_path):
    write_feed_files(spark.createDataFrame(LINES, "file_name string, line_no long, line string"), f"{tmp_path}/feed")
    found = read_feed_files(spark, f"{tmp_path}/feed", ["20240312"])
    assert {r.file_name for r in found.collect()} == {"feed/20240312/pings-001.csv"}
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [" in plan and "PartitionFilters: []" not in plan
