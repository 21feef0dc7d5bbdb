"""The general WKT reader and canonical writer."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from terralayer.sources.wkt import canonical_text, export_wkt, format_number, ingest_column, parse_wkt, to_wkt


@pytest.mark.parametrize("text,kind,n,z", [
    ("POINT(1 2)", "POINT", 1, False),
    ("pointz(1 2 3)", "POINT", 1, True),
    ("POINT Z (1 2 3)", "POINT", 1, True),
    ("LINESTRING(0 0, 1 1)", "LINESTRING", 2, False),
    ("POLYGON((0 0,1 0,1 1,0 0),(0.2 0.1,0.3 0.1,0.3 0.2,0.2 0.1))", "POLYGON", 8, False),
    ("MULTIPOINT(1 2, 3 4)", "MULTIPOINT", 2, False),
    ("MULTIPOINT((1 2), (3 4))", "MULTIPOINT", 2, False),
    ("CIRCULARSTRING(0 0, 1 1, 2 0)", "CIRCULARSTRING", 3, False),
    ("COMPOUNDCURVE((0 1, 1 1), CIRCULARSTRING(1 1, 2 0, 3 1))", "COMPOUNDCURVE", 5, False),
    ("GEOMETRYCOLLECTION(POINT(1 2), LINESTRING(0 0, 1 1))", "GEOMETRYCOLLECTION", 3, False),
    ("MULTIPOLYGON EMPTY", "MULTIPOLYGON", 0, False),
])
def test_accepts(text, kind, n, z):
    r = parse_wkt(text)
    assert (r["status"], r["kind"], r["n_points"], r["has_z"]) == ("ok", kind, n, z)


@pytest.mark.parametrize("text", [
    "", "CIRCLE(1 2)", "POINT(1,5 2)", "LINESTRING(1 2)", "POLYGON((0 0, 1 0, 1 1))",
    "POLYGON((0 0, 1 0, 1 1, 0 1))", "CIRCULARSTRING(0 0, 1 1)", "POINT(1 2", "POINT(1 2) x",
])
def test_rejects(text):
    assert parse_wkt(text)["status"] == "rejected"


def test_null_status():
    assert parse_wkt(None)["status"] == "null"


def test_numbers_are_shortest_round_trip():
    assert [format_number(v) for v in (8.0, 0.5, -0.0, 1e16, 0.1 + 0.2, 1e-7)] == [
        "8", "0.5", "0", "10000000000000000", "0.30000000000000004", "0.0000001"]


@pytest.mark.parametrize("text", [
    "POINT(1 2)", "POINT Z(1 2 3)", "LINESTRING(0 0,1.5 1)", "MULTIPOINT((1 2),(3 4))",
    "POLYGON((0 0,1 0,1 1,0 0))", "MULTIPOLYGON(((0 0,1 0,1 1,0 0)),((5 5,6 5,6 6,5 5)))",
    "COMPOUNDCURVE((0 1,1 1),CIRCULARSTRING(1 1,2 0,3 1))",
    "GEOMETRYCOLLECTION(POINT(1 2),LINESTRING(0 0,1 1))", "LINESTRING EMPTY",
])
def test_round_trip(text):
    out = to_wkt(parse_wkt(text)["geom"])
    assert out == text
    assert parse_wkt(out)["geom"] == parse_wkt(text)["geom"]


def test_spark_columns(spark):
    df = spark.createDataFrame([(1, "point(8.0 1)", 0), (2, "bogus", 0), (3, None, 0)], "id long, wkt string, srid int")
    rows = df.select("id", ingest_column("wkt", "srid").alias("p")).select(
        "id", "p.status", export_wkt(F.col("p.geom")).alias("w")).orderBy("id").collect()
    assert [(r.status, r.w) for r in rows] == [("ok", "POINT(8 1)"), ("rejected", None), ("null", None)]


@pytest.mark.parametrize("text,expected", [
    ("geometrycollection( pointz(1 2 3), POINT(4.0 5e0) )", "GEOMETRYCOLLECTION(POINT Z(1 2 3),POINT(4 5))"),
    ("GEOMETRYCOLLECTION(POINT EMPTY,LINESTRING(0 0,1 1))", "GEOMETRYCOLLECTION(POINT EMPTY,LINESTRING(0 0,1 1))"),
    ("GEOMETRYCOLLECTION(GEOMETRYCOLLECTION(MULTIPOINT(1 2,3 4)))", "GEOMETRYCOLLECTION(GEOMETRYCOLLECTION(MULTIPOINT((1 2),(3 4))))"),
    ("LINESTRING(0 0 1,1 1 2)", "LINESTRING Z(0 0 1,1 1 2)"), ("MULTIPOLYGON(((0 0,1 0,1 1,0 0)))", "MULTIPOLYGON(((0 0,1 0,1 1,0 0)))"),
    ("compoundcurve((0 1,1 1),circularstring(1 1,2 0,3 1))", "COMPOUNDCURVE((0 1,1 1),CIRCULARSTRING(1 1,2 0,3 1))"),
    ("polygon((0 0,1 0,1 1,0 0),(.2 .1,.3 .1,.3 .2,.2 .1))", "POLYGON((0 0,1 0,1 1,0 0),(0.2 0.1,0.3 0.1,0.3 0.2,0.2 0.1))"),
    ("POINT(1e400 2)", None), ("POINT(1 2", None), (None, None),
])
def test_canonical_text(text, expected):
    assert canonical_text(text) == expected
    assert canonical_text(expected) == expected
