"""City, shape and street jobs on a few rows worked out by hand."""

from __future__ import annotations

import csv
import glob
import gzip
import io
import math
import zipfile

import pytest
from conftest import write_table
from pyspark.sql import functions as F
from terralayer.plans import  shapes, streets
from terralayer.sources.wkt import parse_wkt


def square(x, y, size=10):
    return f"POLYGON(({x} {y},{x + size} {y},{x + size} {y + size},{x} {y + size},{x} {y}))"


@pytest.fixture(scope="module")
def city(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("city"))
    turned = "MULTIPOLYGON(((10 10,10 0,0 0,0 5,0 10,10 10)))"
    rows = [
        # Unchanged but written differently, reshaped, demolished, without a shape in either year, new, and id reused.
        (1, 2018, square(0, 0)), (1, 2019, turned), (2, 2018, square(100, 0)), (2, 2019, square(100, 0, 20)), (3, 2018, square(200, 0)),
        (4, 2018, None), (4, 2019, None), (5, 2019, square(0, 2000, 30)), (6, 2018, square(300, 0)), (6, 2019, square(900, 0)),
    ]
    write_table(spark, folder, "footprints", [(*row, 0) for row in rows], "gid long, snap_year int, geom_wkt string, srid int")
    # Two parks at one place near both ends of building 2, an old one, one beyond reach, one of no type.
    pois = [
        (1, 2019, "Park", "POINT(100 -400)"), (2, 2019, "Park", "POINT (100.0 -400)"), (3, 2018, "Park", "POINT(50 50)"), (4, 2019, "Park", "POINT(50.0 50.00)"),
        (5, 2019, "Park", "POINT(100 -501)"), (6, 2019, None, "POINT(950 5)"), (7, 2019, "Sporting Goods Store", "POINT(5 5)"), (8, 2019, "Park", "POINT(0 3000)"),
    ]
    write_table(spark, folder, "poi_points", [(*row[:3], "name", row[3], 0) for row in pois], "gid long, snap_year int, poi_type string, poi_name string, geom_wkt string, srid int")
    areas = [(1, "a", square(5, 5)), (2, "a", square(310, 5)), (3, "b", square(200, 200, 50)), (4, "b", None)]
    write_table(spark, folder, "land_use", [(*row, 0) for row in areas], "gid long, lu_type string, geom_wkt string, srid int")
    write_table(spark, folder, "rail_water_lines", [(9, "railway", "LINESTRING(0 900,0 1100)", 0), (4, "railway", "LINESTRING(0 4,9 4)", 0)], "gid long, layer string, geom_wkt string, srid int")
    return folder


def rows(frame):
    return [tuple(row) for row in frame.collect()]


def test_shape_jobs(spark, tmp_path):
    folder = str(tmp_path)
    table = [
        (1, "a", "LINESTRING(0 0 1,4 0 2,4 3 3,0 0 1)", 2), (2, "b", "LINESTRING(0 0,4 0,4 3)", None), (3, "x" * 256, "POINT(1 2)", 1),
        (4, "d", "POINT(3 4)", 3), (5, "e", "POLYGON((0 0,1 0))", 4), (5, "f", "LINESTRING(0 0,1 1)", None), (None, "g", None, None),
    ]
    write_table(spark, folder, "shapes", [(i, name, wkt, 0, pair) for i, name, wkt, pair in table], "id long, name string, wkt string, srid int, pair_with long")
    assert rows(shapes.lines_to_polygons(spark, folder)) == [(1, "POLYGON Z((0 0 1,4 0 2,4 3 3,0 0 1))", 6)]
    assert rows(shapes.close_and_polygonize(spark, folder)) == [(2, "POLYGON((0 0,4 0,4 3,0 0))", 6, 12)]
    assert sorted(rows(shapes.layer_constraint_violations(spark, folder)), key=str) == [(3, "too_long"), (5, "bad_geometry"), (5, "repeated_key"), (5, "repeated_key"), (None, "null_key")]
    pairs = {row.id_a: (row.id_b, row.kind, parse_wkt(row.geom_wkt)) for row in shapes.collect_pairs(spark, folder).collect()}
    assert pairs.keys() == {1, 3, 4} and pairs[4][:2] == (3, "MULTIPOINT") and pairs[3][:2] == (1, "GEOMETRYCOLLECTION")
    assert [ring[0]["x"] for part in pairs[4][2]["geom"]["parts"] for ring in part["rings"]] == [3, 1]


def test_street_jobs(spark, tmp_path):
    folder = str(tmp_path)
    line = "MULTILINESTRING((13.4 52.5,13.41 52.5))"
    table = [(1, line, 0), (2, line, 4326), (3, None, 0)]
    attributes = [name for name in streets.STREET_ATTRS if name != "gid"]
    frame = spark.createDataFrame(table, "gid long, geom_wkt string, srid int").withColumns({name: F.lit("1") for name in attributes})
    frame.write.parquet(f"{folder}/streets.parquet")
    assert sorted(rows(streets.street_srid_audit(spark, folder)), key=str) == [(0, 1), (4326, 1), (None, 1)]
    assert sorted(rows(streets.street_srid_backfill(spark, folder).select("gid", "geom_wkt", "srid"))) == [(1, line, 4326), (2, line, 4326), (3, None, 0)]
    # Waypoints near the system's origin, entered out of order; a route of one point has no corridor.
    stops = [(3, 7, 13.65, 52.42), (1, 7, 13.63, 52.42), (2, 7, 13.64, 52.42), (4, 8, 13.6, 52.4)]
    write_table(spark, folder, "waypoints", stops, "point_id long, route_id long, lon double, lat double")
    routes = {r.route_id: r for r in streets.waypoint_routes(spark, folder).collect()}
    assert [p["x"] for p in parse_wkt(routes[7].route_wkt)["geom"]["parts"][0]["rings"][0]] == [13.63, 13.64, 13.65]
    assert (routes[8].n_points, routes[8].route_wkt) == (1, None)
    nodes = [(1, 1, "POINT(13.64 52.4215)", 0), (2, 2, "POINT(13.64 52.4225)", 4326), (3, 3, None, 0), (4, 4, "POINT(13.652 52.42)", 0)]
    write_table(spark, folder, "street_nodes", nodes, "gid long, node_id long, geom_wkt string, srid int")
    assert sorted(rows(streets.route_corridor_nodes(spark, folder).select("route_id", "gid"))) == [(7, 1), (7, 4)]
    corridor = {r.route_id: r for r in streets.route_corridors(spark, folder).collect()}
    length = 1360.5
    assert corridor[7].area == pytest.approx(400 * length + math.pi * 200**2, rel=0.01) and corridor[8].area is None
