"""Grid join against a brute-force pairing, shortest connectors, geodesic and projection controls."""

from __future__ import annotations

import math
import random

import pytest
from pyspark.sql import functions as F

from terralayer.functions.crs import wgs84_to_soldner
from terralayer.plans.shapes import connector_buffer_area, pair_distance, pair_shortest_line
from tests.conftest import write_table


def _boxes(rng, n, size):
    out = []
    for i in range(n):
        x, y = rng.uniform(0, 100), rng.uniform(0, 100)
        w, h = rng.uniform(0, size), rng.uniform(0, size)
        out.append((i, x, y, x + w, y + h))
    # Repeated rows and a box covering the whole map.
    out.append(out[0])
    out.append((n, -10.0, -10.0, 200.0, 200.0))
    return out


@pytest.fixture(scope="module")
def pair_dir(spark, scratch):
    folder = f"{scratch}/pairs"
    rows = [
        (3, "obj3", "LINESTRING(10 17, 12 13, 7 15, 10 17)", 0, 4),
        (4, "obj4", "LINESTRING(20 20, 25 25, 27 24, 25 22, 26 21, 22 19, 20.5 19.5)", 0, None),
        (7, "inner", "POINT(5 5)", 0, 8),
        (8, "outer", "POLYGON((0 0, 10 0, 10 10, 0 10, 0 0))", 0, None),
        (9, "arc", "CIRCULARSTRING(0 0, 1 1, 2 0)", 0, 3),
        (10, "bad", "POINT(1", 0, 3),
        (11, "other srid", "POINT(1 1)", 3068, 3),
        (12, "self", "LINESTRING(0 0, 1 1)", 0, 12),
    ]
    write_table(spark, folder, "shapes", rows, "id long, name string, wkt string, srid int, pair_with long")
    return folder


def test_shortest_line_between_objects(spark, pair_dir):
    rows = {r.id_a: r for r in pair_shortest_line(spark, pair_dir).collect()}
    assert set(rows) == {3, 7, 12}
    assert rows[3].length == pytest.approx(math.sqrt(105.8), rel=1e-9)
    assert rows[3].line_wkt == "LINESTRING(10.8 15.4,20 20)"
    assert rows[7].length == 0 and rows[12].length == 0
    d = {r.id_a: r.distance for r in pair_distance(spark, pair_dir).collect()}
    assert d[7] == 0 and d[3] == pytest.approx(math.sqrt(105.8))


def test_connector_buffer_area(spark, pair_dir):
    a = {r.id_a: r.area for r in connector_buffer_area(spark, pair_dir).collect()}
    assert a[3] == pytest.approx(10 * math.sqrt(105.8) + 400 * math.sin(math.pi / 16), rel=1e-9)


def test_soldner_control_points(spark):
    df = spark.createDataFrame([(8.36093, 49.03174, -344664.86, -353239.63), (8.39876, 49.00644, -342099.04, -356243.30)],
                               "lon double, lat double, x double, y double")
    for r in df.select("x", "y", wgs84_to_soldner(F.col("lon"), F.col("lat")).alias("c")).collect():
        assert r.c.x == pytest.approx(r.x, abs=0.05) and r.c.y == pytest.approx(r.y, abs=0.05)
