"""Measures, predicates and equality on small literal layers with hand-computed answers."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from terralayer.functions import geometry as G
from terralayer.sources.wkt import ingest_column

# A toy city: five buildings, two roads and five points, in one plane.
CITY = [
    ("BuildingA", "POLYGON((8 1.5, 10.5 1.5, 10.5 4, 8 4, 8 1.5))"),
    ("BuildingB", "POLYGON((4 7, 6 7, 6 5, 4 5, 4 7))"),
    ("BuildingC", "POLYGON((3 6, 5 6, 5 8, 3 8, 3 6))"),
    ("BuildingD", "POLYGON((9 8, 10 8, 10 9, 9 9, 9 8))"),
    ("BuildingF", "POLYGON((1 1, 2 1, 2 2, 1 2, 1 1))"),
    ("RoadX", "LINESTRING(0 4.5, 12 4.5)"),
    ("RoadY", "LINESTRING(7.5 0, 7.5 10.5)"),
    ("K", "POINT(6 9.5)"),
]

# Mixed objects with arcs, 3-D points and collections.
OBJECTS = [
    (1, "COMPOUNDCURVE((0 1, 1 1), CIRCULARSTRING(1 1, 2 0, 3 1), CIRCULARSTRING(3 1, 4 2, 5 1), (5 1, 6 1))"),
    (2, "GEOMETRYCOLLECTION(LINESTRING(10 2, 10 6, 14 6), CIRCULARSTRING(14 6, 16 4, 14 2), "
        "CIRCULARSTRING(14 2, 12 0, 10 2), CIRCULARSTRING(11 2, 12 3, 13 2), CIRCULARSTRING(13 2, 12 1, 11 2))"),
    (3, "LINESTRING(10 17, 12 13, 7 15, 10 17)"),
    (4, "LINESTRING(20 20, 25 25, 27 24, 25 22, 26 21, 22 19, 20.5 19.5)"),
    (5, "GEOMETRYCOLLECTION(POINTZ(30 30 59), POINTZ(38 32 234))"),
    (6, "GEOMETRYCOLLECTION(LINESTRING(1 1, 3 2), POINT(4 2))"),
]


@pytest.fixture(scope="module")
def city(spark):
    df = spark.createDataFrame(CITY, "name string, wkt string")
    return df.withColumn("geom", G.from_wkt_simple("wkt")).cache()


@pytest.fixture(scope="module")
def objects(spark):
    df = spark.createDataFrame(OBJECTS, "id long, wkt string")
    return df.withColumn("p", ingest_column("wkt", F.lit(0))).withColumn("geom", F.col("p.geom")).cache()


def _by_name(df, col):
    return {r[0]: r[1] for r in df.select("name", col).collect()}


def test_areas_and_perimeters(city):
    m = city.select("name", G.area("geom").alias("a"), G.perimeter("geom").alias("p"))
    areas = _by_name(m, "a")
    assert areas["BuildingA"] == pytest.approx(6.25)
    assert [areas[k] for k in ("BuildingB", "BuildingC", "BuildingD", "BuildingF")] == pytest.approx([4, 4, 1, 1])
    assert _by_name(m, "p")["BuildingA"] == pytest.approx(10.0)
    assert areas["RoadX"] == 0 and areas["K"] == 0


def test_total_road_length(city):
    total = city.where(F.col("name").startswith("Road")).agg(F.sum(G.length("geom"))).first()[0]
    assert total == pytest.approx(22.5)


def test_point_distance_and_north_of(city):
    d = city.where("name = 'BuildingC'").select(G.point_distance("geom", F.lit(6.0), F.lit(9.5))).first()[0]
    assert d == pytest.approx(math.sqrt(3.25), rel=1e-12)
    road_y = city.where("name = 'RoadX'").select(G.centroid("geom")["y"]).first()[0]
    north = city.where(F.col("name").startswith("Building") & (G.centroid("geom")["y"] > road_y))
    assert sorted(r.name for r in north.collect()) == ["BuildingB", "BuildingC", "BuildingD"]


def test_lengths_with_arcs(objects):
    lengths = {r.id: r.l for r in objects.select("id", G.length("geom").alias("l")).collect()}
    assert lengths[1] == pytest.approx(2 + 2 * math.pi, rel=1e-9)
    assert lengths[2] == pytest.approx(8 + 6 * math.pi, rel=1e-9)


def test_has_arc_and_closed(objects):
    rows = {r.id: (r.a, r.c) for r in objects.select("id", G.has_arc("geom").alias("a"), G.is_closed("geom").alias("c")).collect()}
    assert rows[1][0] and rows[2][0] and not rows[3][0] and not rows[5][0]
    assert rows[3][1] is True and rows[4][1] is False


def test_centroid_weighting(spark):
    df = spark.createDataFrame([
        (1, "POLYGON((0 0, 4 0, 4 2, 0 2, 0 0), (1 1, 2 1, 2 1.5, 1 1.5, 1 1))"),
        (2, "LINESTRING(0 0, 2 0, 2 2)"),
        (3, "MULTIPOINT((0 0), (3 3))"),
    ], "id long, wkt string").select("id", G.centroid(G.from_wkt_simple("wkt")).alias("c"))
    c = {r.id: (r.c.x, r.c.y) for r in df.collect()}
    # Shell area 8 about (2, 1), hole area 0.5 about (1.5, 1.25).
    assert c[1] == pytest.approx(((8 * 2 - 0.5 * 1.5) / 7.5, (8 * 1 - 0.5 * 1.25) / 7.5))
    assert c[2] == pytest.approx((1.5, 0.5))
    assert c[3] == pytest.approx((1.5, 1.5))


def test_interior_excludes_boundary(spark):
    df = spark.createDataFrame([("POLYGON((0 0, 10 0, 10 10, 0 10, 0 0), (4 4, 6 4, 6 6, 4 6, 4 4))",)], "wkt string")
    g = df.select(G.from_wkt_simple("wkt").alias("g"))
    probe = [(1.0, 1.0, True), (10.0, 5.0, False), (5.0, 5.0, False), (4.0, 5.0, False), (11.0, 5.0, False)]
    for x, y, want in probe:
        got = g.select(G.contains_point_interior("g", F.lit(x), F.lit(y))).first()[0]
        assert got is want, (x, y)


def test_intersects_cases(spark):
    rows = [
        ("POLYGON((0 0, 2 0, 2 2, 0 2, 0 0))", "POLYGON((2 0, 3 0, 3 1, 2 1, 2 0))", True),   # touching edges
        ("POLYGON((0 0, 10 0, 10 10, 0 10, 0 0))", "POLYGON((4 4, 5 4, 5 5, 4 5, 4 4))", True),  # containment
        ("POLYGON((0 0, 1 0, 1 1, 0 1, 0 0))", "POLYGON((2 2, 3 2, 3 3, 2 3, 2 2))", False),
        ("LINESTRING(0 0, 2 2)", "LINESTRING(0 2, 2 0)", True),
        ("LINESTRING(0 0, 1 0)", "POINT(0.5 0)", True),
    ]
    df = spark.createDataFrame(rows, "a string, b string, want boolean")
    got = df.select("want", G.intersects(G.from_wkt_simple("a"), G.from_wkt_simple("b")).alias("got")).collect()
    assert [r.got for r in got] == [r.want for r in got]


def test_canonical_equality(spark):
    base = "POLYGON((0 0, 4 0, 4 3, 0 3, 0 0))"
    same = [
        "POLYGON((4 0, 4 3, 0 3, 0 0, 4 0))",                     # other start vertex
        "POLYGON((0 0, 0 3, 4 3, 4 0, 0 0))",                     # reversed ring
        "POLYGON((0 0, 2 0, 4 0, 4 3, 0 3, 0 0))",                # extra vertex on a straight edge
        "MULTIPOLYGON(((0 0, 4 0, 4 3, 0 3, 0 0)))",              # single versus multi
        "polygon (( 0 0,4 0, 4 3 ,0 3,0 0 ))",                    # spelling
    ]
    other = ["POLYGON((0 0, 4 0, 4 3.5, 0 3, 0 0))", "POLYGON((0 0, 4 0, 4 3, 0 3, 0 0), (1 1, 2 1, 2 2, 1 1))"]
    df = spark.createDataFrame([(w,) for w in [base] + same + other], "wkt string")
    keys = [r.k for r in df.select(G.canonical_polygonal(G.from_wkt_simple("wkt")).alias("k")).collect()]
    assert all(k == keys[0] for k in keys[1:1 + len(same)])
    assert all(k != keys[0] for k in keys[1 + len(same):])


def test_simple_decoder_rejects_bad_text(spark):
    df = spark.createDataFrame([("POINT(1 2)",), ("POINT(1,5 2)",), ("",), (None,), ("CIRCLE(1 2)",), ("POINT EMPTY",)], "wkt string")
    got = [r.g for r in df.select(G.from_wkt_simple("wkt").alias("g")).collect()]
    assert got[0] is not None and got[1] is None and got[2] is None and got[3] is None and got[4] is None
    assert got[5] is not None and got[5].parts == []
