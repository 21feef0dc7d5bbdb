"""Point, line and polygon Shapefiles written byte by byte and read in ranges."""

from __future__ import annotations

import struct

import pytest

from terralayer.sources.shapefile import read_shapefiles


def box_of(points):
    return *map(min, zip(*points)), *map(max, zip(*points))


def parts(kind, *pieces):
    points = [p for piece in pieces for p in piece]
    starts = [sum(map(len, pieces[:i])) for i in range(len(pieces))]
    flat = [c for p in points for c in p]
    return struct.pack(f"<i4d2i{len(pieces)}i{len(flat)}d", kind, *box_of(points), len(pieces), len(points), *starts, *flat)


NOTHING = struct.pack("<i", 0)
SHELL, HOLE = [(0, 0), (0, 9), (9, 9), (0, 0)], [(1, 2), (3, 4), (1, 4), (1, 2)]
LAYERS = {
    "points": ([struct.pack("<i2d", 1, 1.5, -2), NOTHING, struct.pack("<i2d", 1, 3, 4)], ["POINT(1.5 -2)", None, "POINT(3 4)"]),
    "lines": ([parts(3, [(0, 0), (1, 1)], [(5, 5), (6, 5), (7, 5)]), parts(3, [(0, 0), (1, 0)]), NOTHING], ["MULTILINESTRING((0 0,1 1),(5 5,6 5,7 5))", "MULTILINESTRING((0 0,1 0))", None]),
    "areas": ([parts(5, SHELL, HOLE), NOTHING, parts(5, SHELL)], ["MULTIPOLYGON(((0 0,0 9,9 9,0 0),(1 2,3 4,1 4,1 2)))", None, "MULTIPOLYGON(((0 0,0 9,9 9,0 0)))"]),
}
# A name with a leading space and one in another script, a number beyond 32 bits, and missing values.
ATTRIBUTES = [(" Łan", "9000000000"), ("", ""), ("b", "-7")]


@pytest.mark.parametrize("layer", LAYERS)
def test_records_keep_shape_and_attributes(spark, tmp_path, layer):
    contents, expected = LAYERS[layer]
    shp, shx = bytes(100), bytes(100)
    for i, content in enumerate(contents, 1):
        shx += struct.pack(">2i", len(shp) // 2, len(content) // 2)
        shp += struct.pack(">2i", i, len(content) // 2) + content
    fields = [(b"NAME", b"C", 8, 0), (b"NUMBER", b"N", 20, 0)]
    dbf = struct.pack("<4xIHH20x", 3, 33 + 32 * 2, 29) + b"".join(struct.pack("<11sc4xBB14x", *field) for field in fields) + b"\r"
    dbf += b"".join(b" " + name.encode().ljust(8) + number.rjust(20).encode() for name, number in ATTRIBUTES)
    for suffix, data in (("shp", shp), ("shx", shx), ("dbf", dbf)):
        (tmp_path / f"{layer}.{suffix}").write_bytes(data)
    for size in (1, 2, 100):
        rows = read_shapefiles(spark, str(tmp_path), records_per_partition=size).orderBy("record_no").collect()
        assert [(r.record_no, r.name, r.number, r.geom_wkt) for r in rows] == [
            (1, " Łan", 9_000_000_000, expected[0]), (2, None, None, expected[1]), (3, "b", -7, expected[2])
        ]
