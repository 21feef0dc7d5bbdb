"""A sound and a broken polygon for each rule, and random ones judged by the JTS library."""

from __future__ import annotations

import random

import pyarrow as pa
from conftest import write_table

from terralayer.functions.plain_rings import plain_rings
from terralayer.plans.audits import polygon_validity_audit

BOX = "(0 0,9 0,9 9,0 9,0 0)"
CASES = {
    f"POLYGON({BOX})": True, f"POLYGON({BOX},(2 2,4 2,4 4,2 2))": True, "MULTIPOLYGON EMPTY": True, None: None,
    "POLYGON((0 0,0 0,5 0,9 0,9 9,0 9,0 0))": True,  # repeated vertex, vertex on an edge
    "POLYGON((0 0,9 9,9 0,0 9,0 0))": False,  # crosses itself
    "POLYGON((0 0,9 0,9 9,4 0,0 9,0 0))": False,  # touches itself
    "POLYGON((0 0,9 0,9 9,9 0,0 0))": False, "POLYGON((0 0,5 5,9 9,0 0))": False,  # spike, no area
    f"POLYGON({BOX},(20 20,22 20,22 22,20 20))": False,  # hole outside
    f"POLYGON({BOX},(5 5,12 5,12 7,5 5))": False,  # hole crosses the shell
    f"POLYGON({BOX},(0 4,3 3,3 5,0 4))": True,  # hole touches the shell at one point
    f"POLYGON({BOX},(0 4,9 4,5 6,0 4))": False,  # and at two: the interior is cut in two
    f"POLYGON({BOX},(0 2,0 5,3 5,0 2))": False,  # shares a stretch
    f"POLYGON({BOX},(1 1,6 1,6 6,1 6,1 1),(2 2,4 2,4 4,2 2))": False,  # hole in a hole
    f"POLYGON({BOX},(1 1,4 1,4 4,1 1),(4 4,7 4,7 7,4 4))": True,  # holes that touch
    f"MULTIPOLYGON(({BOX}),((9 9,12 9,12 12,9 9)))": True, f"MULTIPOLYGON(({BOX}),((9 2,12 2,12 5,9 5,9 2)))": False,
    f"MULTIPOLYGON(({BOX}),((2 2,3 2,3 3,2 2)))": False, f"MULTIPOLYGON(({BOX}),({BOX}))": False,
    f"MULTIPOLYGON(({BOX},(1 1,7 1,7 7,1 7,1 1)),((2 2,5 2,5 5,2 2)))": True,  # a member in another's hole
    "POLYGON((0 0,9 0,9 9,0 9))": False, "POLYGON((0 0,9 x,9 9,0 0))": False, "POINT(1 1)": False,
}


def test_every_rule(spark, tmp_path):
    cases = dict(CASES)
    draw = random.Random(5)
    reader = spark._jvm.org.locationtech.jts.io.WKTReader()
    while len(cases) < 160:
        rings = []
        for _ in range(draw.choice([1, 1, 2, 3])):
            x, y, size = draw.randint(0, 4), draw.randint(0, 4), draw.randint(2, 8)
            ring = [(x + draw.randint(0, size), y + draw.randint(0, size)) for _ in range(draw.randint(3, 5))]
            rings.append("(" + ",".join(f"{px} {py}" for px, py in [*ring, ring[0]]) + ")")
        wkt = f"POLYGON({','.join(rings)})" if draw.random() < 0.6 else f"MULTIPOLYGON({','.join(f'({r})' for r in rings)})"
        cases[wkt] = reader.read(wkt).isValid()
    texts = list(cases)
    write_table(spark, str(tmp_path), "land_use", [(i, wkt) for i, wkt in enumerate(texts)], "gid long, geom_wkt string")
    write_table(spark, str(tmp_path), "footprints", [(1, 2019, texts[0]), (1, 2018, texts[5])], "gid long, snap_year int, geom_wkt string")
    got = {(r.layer, r.gid): r.is_valid for r in polygon_validity_audit(spark, str(tmp_path)).collect()}
    assert got.pop(("footprints_2019", 1)) is True and got.pop(("footprints_2018", 1)) is False
    assert {texts[i]: valid for (_, i), valid in got.items()} == cases


def test_plain_rings_need_no_joins():
    point = pa.list_(pa.struct([("x", pa.float64()), ("y", pa.float64())]))
    plain = [[(0, 0), (9, 0), (9, 9), (0, 9), (0, 0)], [(0, 0), (9, 0), (4, 3), (9, 9), (0, 9), (0, 0)]]
    # Crossing, touching, with a spike, without area, with a repeated corner, and with a corner almost on an edge.
    doubtful = [
        [(0, 0), (9, 9), (9, 0), (0, 9), (0, 0)], [(0, 0), (9, 0), (9, 9), (4, 0), (0, 9), (0, 0)], [(0, 0), (9, 0), (9, 9), (9, 0), (0, 0)],
        [(0, 0), (5, 5), (9, 9), (0, 0)], [(0, 0), (0, 0), (9, 0), (9, 9), (0, 0)], [(0, 0), (9, 0), (9, 9), (4, 1e-13), (0, 9), (0, 0)], None,
    ]
    rings = pa.array([ring and [{"x": x, "y": y} for x, y in ring] for ring in [None, *plain, *doubtful]], point)
    # Far from the origin too, and in a part of a longer column.
    assert plain_rings(rings.slice(1)).to_pylist() == [True] * len(plain) + [False] * len(doubtful)
    moved = pa.array([[{"x": x + 4e5, "y": y + 5e6} for x, y in ring] for ring in plain + doubtful[:2]], point)
    assert plain_rings(moved).to_pylist() == [True, True, False, False]
