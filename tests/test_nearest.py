"""The nearest-neighbour join against a full comparison."""

from __future__ import annotations

import math
import random

from geotrack.operators.nearest import cell_tree, nearest_targets


def found(spark, targets: list[tuple], points: list[tuple]) -> dict:
    tree = cell_tree(spark.createDataFrame(targets, "id long, x double, y double")).cache()
    rows = nearest_targets(spark.createDataFrame(points, "x double, y double"), tree).collect()
    return {(r.x, r.y): (r.nearest.id, round(r.nearest.distance, 6)) for r in rows}


def test_equals_full_comparison(spark):
    draw = random.Random(5)
    crowd = [(i, draw.uniform(0, 90), draw.uniform(0, 90)) for i in range(200)]
    wide = [(i, draw.uniform(-2e6, 2e6), draw.uniform(-5e6, -1e6)) for i in range(200, 300)]
    targets = crowd + wide + [(400, 5000.0, 0.0), (399, 5000.0, 0.0), (398, -5000.0, 0.0)]
    points = [(draw.uniform(-3e6, 3e6), draw.uniform(-6e6, 1e6)) for _ in range(60)]
    points += [(draw.uniform(-50, 200), draw.uniform(-50, 200)) for _ in range(60)] + [(5000.0, 0.0), (0.0, 9e7)]
    wanted = {}
    for x, y in points:
        distance, target = min((math.hypot(a - x, b - y), i) for i, a, b in targets)
        wanted[x, y] = target, round(distance, 6)
    assert found(spark, targets, points) == wanted


def test_equally_near_targets_and_none(spark):
    assert found(spark, [(7, 10.0, 0.0), (3, -10.0, 0.0), (9, 0.0, 10.0)], [(0.0, 0.0)]) == {(0.0, 0.0): (3, 10.0)}
    assert found(spark, [], [(0.0, 0.0)]) == {}


def test_crowds_far_apart_and_positions_that_are_not_finite(spark):
    """No point is near a target, and positions without a number neither find a target nor are one."""
    draw = random.Random(6)
    targets = [(i, draw.uniform(0, 2000), draw.uniform(0, 2000)) for i in range(400)]
    points = [(draw.uniform(60000, 62000), draw.uniform(0, 2000)) for _ in range(400)] + [(math.nan, 0.0), (math.inf, 0.0)]
    wanted = {p: min((round(math.hypot(a - p[0], b - p[1]), 6), i) for i, a, b in targets)[::-1] for p in points[:-2]}
    assert found(spark, targets + [(-1, math.nan, 5.0)], points) == wanted
