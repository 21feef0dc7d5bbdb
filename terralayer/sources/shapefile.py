"""Point, line and polygon Shapefiles as a Spark data source (``spark.read.format("shapefile")``).

A Shapefile is three files: ``.shp`` (shapes), ``.shx`` (the byte offset of every record) and
``.dbf`` (attributes, fixed-width dBase records). Partitions are ranges of at most
``records_per_partition`` records of one file, found from the ``.shx`` index, so large files are
read by many tasks and each task seeks straight to its records. Output per record:
``source_file``, ``record_no`` (1-based), the attribute columns lower-cased, and ``geom_wkt``: the
shape as POINT, MULTILINESTRING or MULTIPOLYGON WKT (outer rings run clockwise in the format, holes
counter-clockwise), NULL for a null shape. Coordinates are kept exactly as stored.
"""

from __future__ import annotations

import glob as _glob
import os
import struct

from pyspark.sql import SparkSession
from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition

from terralayer.sources.wkt import format_number

_DBF_TYPES = {"N": "double", "F": "double", "C": "string", "L": "boolean", "D": "string"}


def _dbf_fields(path: str):
    with open(path, "rb") as f:
        head = f.read(32)
        n_records, header_len, record_len = struct.unpack("<IHH", head[4:12])
        fields = []
        while True:
            d = f.read(32)
            if not d or d[0] == 0x0D:
                break
            name = d[:11].split(b"\x00")[0].decode("ascii").strip().lower()
            ftype = chr(d[11])
            length, decimals = d[16], d[17]
            fields.append((name, ftype, length, decimals))
    return n_records, header_len, record_len, fields


def _field_type(ftype: str, length: int, decimals: int) -> str:
    if ftype == "N" and decimals == 0:
        return "int" if length <= 11 else "long"
    return _DBF_TYPES.get(ftype, "string")


def _parse_value(raw: bytes, ftype: str, decimals: int, encoding: str):
    text = raw.decode(encoding, errors="replace").rstrip(" \x00")
    if ftype == "C":
        return text or None
    text = text.strip()
    if ftype in ("N", "F"):
        if not text or set(text) <= {"*", "?"}:
            return None
        return int(text) if ftype == "N" and decimals == 0 else float(text)
    if ftype == "L":
        return None if text in ("", "?") else text.upper() in ("T", "Y")
    return text if text else None


def _signed_area2(ring) -> float:
    s = 0.0
    x0, y0 = ring[0]
    for (ax, ay), (bx, by) in zip(ring, ring[1:]):
        s += (ax - x0) * (by - y0) - (bx - x0) * (ay - y0)
    return s


def _inside(pt, ring) -> bool:
    x, y = pt
    hit = False
    for (ax, ay), (bx, by) in zip(ring, ring[1:]):
        if (ay > y) != (by > y) and x < (bx - ax) * (y - ay) / (by - ay) + ax:
            hit = not hit
    return hit


def polygons_from_rings(rings: list) -> list:
    """Group Shapefile rings into polygons: clockwise rings are shells, the others holes of the
    smallest shell that contains them (else of the last shell)."""
    polys = []
    holes = []
    for r in rings:
        if _signed_area2(r) <= 0:
            polys.append([r])
        else:
            holes.append(r)
    for h in holes:
        around = [p for p in polys if _inside(h[0], p[0])]
        target = min(around, key=lambda p: -_signed_area2(p[0]), default=polys[-1] if polys else None)
        if target is None:
            polys.append([h])
        else:
            target.append(h)
    return polys


def _points_text(points) -> str:
    return "(" + ",".join(f"{format_number(x)} {format_number(y)}" for x, y in points) + ")"


def _read_shape(content: bytes):
    shape_type = struct.unpack("<i", content[:4])[0]
    if shape_type == 0:
        return None
    # Types from 11 and from 21 are the same shapes with heights or measures behind the plane coordinates.
    plain = shape_type % 10
    if plain == 1:
        return "POINT" + _points_text([struct.unpack("<2d", content[4:20])])
    if plain not in (3, 5):
        raise ValueError(f"shape type {shape_type} is no point, line or polygon")
    n_parts, n_points = struct.unpack("<ii", content[36:44])
    bounds = [*struct.unpack(f"<{n_parts}i", content[44:44 + 4 * n_parts]), n_points]
    off = 44 + 4 * n_parts
    xy = struct.unpack(f"<{2 * n_points}d", content[off:off + 16 * n_points])
    points = list(zip(xy[0::2], xy[1::2]))
    pieces = [points[start:end] for start, end in zip(bounds, bounds[1:])]
    if plain == 3:
        return "MULTILINESTRING(" + ",".join(map(_points_text, pieces)) + ")"
    return "MULTIPOLYGON(" + ",".join("(" + ",".join(map(_points_text, p)) + ")" for p in polygons_from_rings(pieces)) + ")"


class _Range(InputPartition):
    def __init__(self, shp: str, first: int, count: int):
        super().__init__((shp, first, count))
        self.shp, self.first, self.count = shp, first, count


class ShapefileReader(DataSourceReader):
    def __init__(self, options, fields, per_partition: int, encoding: str):
        self.options = options
        self.fields = fields
        self.per_partition = per_partition
        self.encoding = encoding

    def partitions(self):
        out = []
        for shp in _shp_files(self.options["path"]):
            n = (os.path.getsize(shp[:-4] + ".shx") - 100) // 8
            for first in range(0, n, self.per_partition):
                out.append(_Range(shp, first, min(self.per_partition, n - first)))
        return out

    def read(self, partition):
        shp, first, count = partition.shp, partition.first, partition.count
        base = shp[:-4]
        n_records, header_len, record_len, fields = _dbf_fields(base + ".dbf")
        with open(base + ".shx", "rb") as shx, open(shp, "rb") as sf, open(base + ".dbf", "rb") as dbf:
            shx.seek(100 + 8 * first)
            index = [struct.unpack(">ii", shx.read(8)) for _ in range(count)]
            dbf.seek(header_len + record_len * first)
            for k, (offset_words, length_words) in enumerate(index):
                sf.seek(offset_words * 2)
                rec_no, _ = struct.unpack(">ii", sf.read(8))
                wkt = _read_shape(sf.read(length_words * 2))
                rec = dbf.read(record_len)
                pos = 1
                values = []
                for _name, ftype, length, decimals in fields:
                    values.append(_parse_value(rec[pos:pos + length], ftype, decimals, self.encoding))
                    pos += length
                yield (os.path.basename(shp), first + k + 1, *values, wkt)


def _shp_files(path: str) -> list:
    if os.path.isdir(path):
        return sorted(_glob.glob(os.path.join(path, "*.shp")))
    return sorted(_glob.glob(path))


class ShapefileDataSource(DataSource):
    """Options: ``path`` (a folder of .shp files or a glob), ``recordsPerPartition`` (default
    50000), ``encoding`` of the attribute file (default utf-8)."""

    @classmethod
    def name(cls):
        return "shapefile"

    def _fields(self):
        files = _shp_files(self.options["path"])
        if not files:
            raise FileNotFoundError(f"no .shp files under {self.options['path']}")
        return _dbf_fields(files[0][:-4] + ".dbf")[3]

    def schema(self):
        cols = ", ".join(f"{n} {_field_type(t, size, d)}" for n, t, size, d in self._fields())
        return f"source_file string, record_no long, {cols + ', ' if cols else ''}geom_wkt string"

    def reader(self, schema):
        return ShapefileReader(
            self.options, self._fields(), int(self.options.get("recordsPerPartition", 50000)),
            self.options.get("encoding", "utf-8"),
        )


def register(spark: SparkSession) -> None:
    spark.dataSource.register(ShapefileDataSource)


def read_shapefiles(spark: SparkSession, path: str, records_per_partition: int = 50000, encoding: str = "utf-8"):
    """Shapefiles of one layer under ``path`` as a DataFrame (see the module docstring)."""
    register(spark)
    return (
        spark.read.format("shapefile").option("path", path)
        .option("recordsPerPartition", str(records_per_partition)).option("encoding", encoding).load()
    )
