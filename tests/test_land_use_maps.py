"""Dissolved areas, built area, store gaps and buffers against counts of unit squares and plain geometry."""

from __future__ import annotations

import math
import random

import pytest
from conftest import write_table
from pyspark.sql import functions as F
from terralayer.operators.components import connected_components

SIZE = 14
# A ring that crosses itself and encloses two squares that meet at a corner.
BOW_TIE = ("MULTIPOLYGON(((0 0,2 0,2 4,4 4,4 2,0 2,0 0)))", {(0, 0), (1, 0), (0, 1), (1, 1), (2, 2), (3, 2), (2, 3), (3, 3)})


def box(x, y, w, h, hole=False):
    cells = {(i, j) for i in range(x, x + w) for j in range(y, y + h)}
    ring = f"({x} {y},{x + w} {y},{x + w} {y + h},{x} {y + h},{x} {y})"
    if hole and w > 2 and h > 2:
        cells.remove((x + 1, y + 1))
        ring += f",({x + 1} {y + 1},{x + 1} {y + 2},{x + 2} {y + 2},{x + 2} {y + 1},{x + 1} {y + 1})"
    return f"MULTIPOLYGON(({ring}))", cells


def random_boxes(draw, count, most):
    return [box(draw.randrange(SIZE), draw.randrange(SIZE), draw.randint(1, most), draw.randint(1, most), draw.random() < 0.4) for _ in range(count)]


@pytest.fixture(scope="module")
def city(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("city"))
    draw = random.Random(8)
    areas = {i: (draw.choice("ab"), *shape) for i, shape in enumerate([BOW_TIE, BOW_TIE, *random_boxes(draw, 24, 4)], 1)}
    buildings = random_boxes(draw, 25, 3)
    buildings.append(buildings[0])
    rows = [(i, kind, wkt, 0) for i, (kind, wkt, _) in areas.items()] + [(99, "a", None, 0)]
    write_table(spark, folder, "land_use", rows, "gid long, lu_type string, geom_wkt string, srid int")
    rows = [(i, 2019, wkt, 0) for i, (wkt, _) in enumerate(buildings)] + [(90, 2018, box(0, 0, 9, 9)[0], 0), (91, 2019, None, 0)]
    write_table(spark, folder, "footprints", rows, "gid long, snap_year int, geom_wkt string, srid int")
    return folder, areas, buildings


def pieces(cells):
    """Sets of unit squares that hang together over shared sides."""
    left = set(cells)
    while left:
        todo, piece = [left.pop()], set()
        while todo:
            x, y = todo.pop()
            piece.add((x, y))
            beside = {(x + 1, y), (x - 1, y), (x, y + 1), (x, y - 1)} & left
            left -= beside
            todo += beside
        yield piece


def test_components(spark):
    draw = random.Random(2)
    ids = draw.sample(range(10_000), 700)
    # A long chain in random order, a star, loops and repeated links.
    links = list(zip(ids[:400], ids[1:400])) + [(ids[500], i) for i in ids[501:600]] + [(ids[600], ids[600]), (ids[601], ids[602]), (ids[602], ids[601])]
    groups = [ids[:400], ids[500:600], ids[601:603]] + [[i] for i in [*ids[400:500], ids[600], *ids[603:]]]
    nodes = spark.createDataFrame([(i,) for i in ids], "id long")
    got = {r.id: r.component for r in connected_components(nodes, spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {i: min(group) for group in groups for i in group}
