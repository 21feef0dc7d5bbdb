"""Crossings of lines that run together for a while, and holes of islands in Shapefile rings."""

from __future__ import annotations

from conftest import write_table

from terralayer.plans.rail_water import rail_water_bridges
from terralayer.sources.shapefile import polygons_from_rings


def test_the_end_of_an_overlap_is_no_isolated_point(spark, tmp_path):
    lines = [
        (1, "railway", "MULTILINESTRING((0.1 0.7,1.3 2.9,3 3))"),
        (2, "waterway", "MULTILINESTRING((0.1 0.7,1.3 2.9,3 1))"),
        (3, "waterway", "MULTILINESTRING((2 0,2 5))"),
    ]
    rows = [(gid, layer, None, wkt, 0) for gid, layer, wkt in lines]
    write_table(spark, str(tmp_path), "rail_water_lines", rows,
                "gid long, layer string, feat_name string, geom_wkt string, srid int")
    got = {row.water_gid: row for row in rail_water_bridges(spark, str(tmp_path)).collect()}
    assert (got[2].n_points, got[2].geom_wkt.split("(")[0]) == (0, "LINESTRING")
    assert (got[3].n_points, got[3].geom_wkt.split("(")[0]) == (1, "POINT")


def _square(low: float, high: float, clockwise: bool) -> list:
    ring = [(low, low), (low, high), (high, high), (high, low), (low, low)]
    return ring if clockwise else ring[::-1]


def test_a_hole_belongs_to_the_smallest_shell_around_it():
    outer, island = _square(0, 10, True), _square(3, 7, True)
    lake, pond = _square(2, 8, False), _square(4, 5, False)
    assert polygons_from_rings([outer, island, lake, pond]) == [[outer, lake], [island, pond]]
