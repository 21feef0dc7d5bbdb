"""Nearest waterways and development areas against all pairs, measured with the JTS library."""

from __future__ import annotations

import random
from itertools import combinations

import pytest
from conftest import write_table
from pyspark.sql import functions as F

from terralayer.functions import geometry as G
from terralayer.operators.nearest_line import nearest_line
from terralayer.plans import proximity


def square(x, y, size, hole=False):
    def ring(x, y, s):
        return f"({x} {y},{x + s} {y},{x + s} {y + s},{x} {y + s},{x} {y})"

    return f"POLYGON({ring(x, y, size)}{',' + ring(x + size / 4, y + size / 4, size / 2) if hole else ''})"


@pytest.fixture(scope="module")
def city(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("city"))
    draw = random.Random(12)
    old, new = {}, {}
    for gid in range(70):
        new[gid] = square(draw.randint(0, 2000), draw.randint(0, 2000), draw.choice([10, 20, 60]), draw.random() < 0.3)
    # A long row of neighbours, copies, a building far away, one with a stream in its courtyard, one without shape.
    new |= {100 + i: square(3000 + 105 * i, 0, 10) for i in range(40)}
    new |= {200: new[3], 201: new[3], 202: square(900_000, -500_000, 10), 203: square(4000, 4000, 400, True), 204: None}
    old |= {gid: square(gid, 9000, 5) for gid in (1, 2, 3, 105)} | {5: new[5]}
    rows = [(gid, year, wkt, 0) for year, table in ((2018, old), (2019, new)) for gid, wkt in table.items()]
    write_table(spark, folder, "footprints", rows, "gid long, snap_year int, geom_wkt string, srid int")
    lines = {i: f"MULTILINESTRING(({draw.randint(0, 3000)} {draw.randint(0, 3000)},{draw.randint(0, 3000)} {draw.randint(0, 3000)}))" for i in range(9)}
    lines |= {20: "MULTILINESTRING((4150 4150,4200 4160,4250 4200))", 21: lines[4]}
    rows = [(i, "waterway", wkt, 0) for i, wkt in lines.items()] + [(50, "railway", "MULTILINESTRING((900000 -500000,900001 -500000))", 0)]
    write_table(spark, folder, "rail_water_lines", rows, "gid long, layer string, geom_wkt string, srid int")
    read = spark._jvm.org.locationtech.jts.io.WKTReader().read
    return folder, old, {gid: read(wkt) for gid, wkt in new.items() if wkt}, {gid: read(wkt) for gid, wkt in lines.items()}


def test_nearest_waterway(spark, city):
    folder, _, buildings, lines = city
    got = {row.gid: (row.water_gid, row.distance) for row in proximity.nearest_waterway(spark, folder).collect()}
    assert got.keys() == buildings.keys()
    for gid, building in buildings.items():
        distance, line = min((building.distance(line), i) for i, line in lines.items())
        assert got[gid] == (line, pytest.approx(distance, abs=1e-6))


def test_development_areas(spark, city):
    folder, old, buildings, _ = city
    changed = {gid: shape for gid, shape in buildings.items() if gid != 5}
    area = {gid: gid for gid in changed}
    for a, b in combinations(changed, 2):
        if changed[a].isWithinDistance(changed[b], 100.000001) and area[a] != area[b]:
            low, high = sorted((area[a], area[b]))
            area = {gid: low if of == high else of for gid, of in area.items()}
    expected = {}
    for gid, of in area.items():
        n, renovated, size = expected.get(of, (0, 0, 0.0))
        expected[of] = (n + 1, renovated + (gid in old), size + changed[gid].getArea())
    got = {row.area_id: tuple(row)[1:] for row in proximity.development_areas(spark, folder).collect()}
    assert got == {of: pytest.approx(found) for of, found in expected.items()}
    assert expected[100][0] == 40


def test_shapes_are_read_once(spark):
    reads = spark.sparkContext.accumulator(0)

    @F.udf("string")
    def counted(text):
        reads.add(1)
        return text

    texts = [(i, square(40 * i, 30, 10)) for i in range(50)]
    shapes = spark.createDataFrame(texts, "id long, wkt string").select("id", G.from_wkt_simple(counted("wkt")).alias("geom"))
    lines = spark.createDataFrame([(7, "LINESTRING(0 0,3000 0)"), (8, "LINESTRING(0 90,3000 90)")], "line_id long, wkt string")
    found = nearest_line(shapes, lines.select("line_id", G.from_wkt_simple("wkt").alias("geom")), "read-once").collect()
    assert {(row.line_id, row.distance) for row in found} == {(7, 30.0)} and len(found) == 50
    assert reads.value == 50
