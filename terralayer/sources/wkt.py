"""WKT ingest for every kind, and canonical WKT export.

The city layers only hold straight-edged 2-D kinds and are decoded natively
(``terralayer.functions.geometry.from_wkt_simple``). Free shape tables also hold circular strings,
compound curves, nested collections, Z coordinates, EMPTY forms and malformed text; those are
decoded by a small recursive-descent reader running in Arrow-batched UDFs, one batch per task, so
the work is spread by Spark like any projection. Rows that do not parse, or break a structural rule,
get status 'rejected' instead of failing the job.

Structural rules: a line needs 2 points, a circular string an odd count of at least 3, a polygon
ring 4 or more points with the first equal to the last.
"""

from __future__ import annotations

import math
import re

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_type

from terralayer.functions.geometry import GEOM_T
from terralayer.functions.slices import map_rows

INGEST_T = T.StructType(
    [
        T.StructField("status", T.StringType()),
        T.StructField("kind", T.StringType()),
        T.StructField("n_points", T.IntegerType()),
        T.StructField("has_z", T.BooleanType()),
        T.StructField("error", T.StringType()),
        T.StructField("geom", GEOM_T),
    ]
)

_KINDS = {
    "POINT", "LINESTRING", "POLYGON", "MULTIPOINT", "MULTILINESTRING", "MULTIPOLYGON",
    "CIRCULARSTRING", "COMPOUNDCURVE", "GEOMETRYCOLLECTION",
}
_TOKEN = re.compile(r"\s*(?:([A-Za-z]+)|([-+]?(?:\d+\.?\d*|\.\d+)(?:[eE][-+]?\d+)?)(?![\w.+-])|([(),]))")


class WktError(ValueError):
    pass


def _tokens(text: str) -> list:
    out = []
    pos = 0
    n = len(text)
    while pos < n:
        if text[pos].isspace():
            pos += 1
            continue
        m = _TOKEN.match(text, pos)
        if not m or m.end() == pos:
            raise WktError(f"unexpected character at {pos}")
        word, num, punct = m.groups()
        if word is not None:
            out.append(("w", word.upper()))
        elif num is not None:
            value = float(num)
            if math.isinf(value):
                raise WktError(f"number out of range at {pos}")
            out.append(("n", value))
        else:
            out.append(("p", punct))
        pos = m.end()
    return out


class _Reader:
    def __init__(self, text: str):
        self.t = _tokens(text)
        self.i = 0
        self.n_points = 0
        self.has_z = False

    def peek(self):
        return self.t[self.i] if self.i < len(self.t) else (None, None)

    def take(self, kind=None, value=None):
        tok = self.peek()
        if tok[0] is None or (kind and tok[0] != kind) or (value is not None and tok[1] != value):
            raise WktError(f"expected {value or kind} at token {self.i}")
        self.i += 1
        return tok

    def punct(self, p):
        self.take("p", p)

    def is_punct(self, p):
        return self.peek() == ("p", p)

    # geometry := KIND [Z] (EMPTY | body)
    def geometry(self):
        _, word = self.take("w")
        z = False
        if word not in _KINDS and word.endswith("Z") and word[:-1] in _KINDS:
            word, z = word[:-1], True
        if word not in _KINDS:
            raise WktError(f"unknown kind {word}")
        if self.peek() == ("w", "Z"):
            self.take()
            z = True
        elif self.peek() in (("w", "M"), ("w", "ZM")):
            raise WktError("measures are not supported")
        if z:
            self.has_z = True
        if self.peek() == ("w", "EMPTY"):
            self.take()
            return word, []
        return word, self.body(word, z)

    def coord(self, z):
        nums = []
        while self.peek()[0] == "n":
            nums.append(self.take()[1])
        if len(nums) not in (2, 3) or (z and len(nums) != 3):
            raise WktError("a coordinate needs 2 or 3 numbers")
        if len(nums) == 3:
            self.has_z = True
        self.n_points += 1
        return {"x": nums[0], "y": nums[1], "z": nums[2] if len(nums) == 3 else None}

    def coords(self, z):
        self.punct("(")
        pts = [self.coord(z)]
        while self.is_punct(","):
            self.take()
            pts.append(self.coord(z))
        self.punct(")")
        return pts

    def line(self, z):
        pts = self.coords(z)
        if len(pts) < 2:
            raise WktError("a line needs 2 points")
        return pts

    def arc(self, z):
        pts = self.coords(z)
        if len(pts) < 3 or len(pts) % 2 == 0:
            raise WktError("a circular string needs an odd count of at least 3 points")
        return pts

    def polygon(self, z):
        self.punct("(")
        rings = [self.ring(z)]
        while self.is_punct(","):
            self.take()
            rings.append(self.ring(z))
        self.punct(")")
        return rings

    def ring(self, z):
        pts = self.coords(z)
        if len(pts) < 4 or (pts[0]["x"], pts[0]["y"]) != (pts[-1]["x"], pts[-1]["y"]):
            raise WktError("a ring needs 4 points and must close")
        return pts

    def _list(self, item):
        self.punct("(")
        out = [item()]
        while self.is_punct(","):
            self.take()
            out.append(item())
        self.punct(")")
        return out

    def body(self, kind, z):
        """Parts of one geometry as (kind, rings) pairs."""
        if kind == "POINT":
            return [("POINT", [self.coords_one(z)])]
        if kind == "LINESTRING":
            return [("LINESTRING", [self.line(z)])]
        if kind == "CIRCULARSTRING":
            return [("CIRCULARSTRING", [self.arc(z)])]
        if kind == "POLYGON":
            return [("POLYGON", self.polygon(z))]
        if kind == "MULTIPOINT":
            def mp():
                if self.is_punct("("):
                    self.take()
                    p = self.coord(z)
                    self.punct(")")
                    return [("POINT", [[p]])]
                return [("POINT", [[self.coord(z)]])]
            return self._list(mp)
        if kind == "MULTILINESTRING":
            return self._list(lambda: [("LINESTRING", [self.line(z)])])
        if kind == "MULTIPOLYGON":
            return self._list(lambda: [("POLYGON", self.polygon(z))])
        if kind == "COMPOUNDCURVE":
            def member():
                if self.peek()[0] == "w":
                    _, w = self.take("w")
                    if w == "CIRCULARSTRING":
                        return ("CIRCULARSTRING", [self.arc(z)])
                    if w == "LINESTRING":
                        return ("LINESTRING", [self.line(z)])
                    raise WktError(f"{w} cannot be part of a compound curve")
                return ("LINESTRING", [self.line(z)])
            return [self._list(member)]
        if kind == "GEOMETRYCOLLECTION":
            return self._list(self.geometry)
        raise WktError(f"unknown kind {kind}")

    def coords_one(self, z):
        self.punct("(")
        p = self.coord(z)
        self.punct(")")
        return [p]


def _flatten(kind: str, body) -> list:
    """Flat parts with top-level member index and member kind."""
    parts = []
    if kind in ("POINT", "LINESTRING", "CIRCULARSTRING", "POLYGON"):
        for k, rings in body:
            parts.append({"member": 0, "member_kind": kind, "kind": k, "rings": rings})
    elif kind in ("MULTIPOINT", "MULTILINESTRING", "MULTIPOLYGON"):
        for i, member in enumerate(body):
            for k, rings in member:
                parts.append({"member": i, "member_kind": k, "kind": k, "rings": rings})
    elif kind == "COMPOUNDCURVE":
        for group in body:
            for k, rings in group:
                parts.append({"member": 0, "member_kind": kind, "kind": k, "rings": rings})
    elif kind == "GEOMETRYCOLLECTION":
        for i, (mkind, mbody) in enumerate(body):
            for p in _flatten(mkind, mbody):
                parts.append({"member": i, "member_kind": mkind, "kind": p["kind"], "rings": p["rings"]})
    return parts


def parse_wkt(text, srid=0) -> dict:
    """Decode one WKT text into the ingest struct as a Python dict."""
    if text is None:
        return {"status": "null", "kind": None, "n_points": None, "has_z": None, "error": None, "geom": None}
    try:
        r = _Reader(text)
        kind, body = r.geometry()
        if r.i != len(r.t):
            raise WktError("trailing text")
    except (WktError, ValueError, IndexError, TypeError) as e:
        return {"status": "rejected", "kind": None, "n_points": None, "has_z": None, "error": str(e), "geom": None}
    geom = {"kind": kind, "srid": int(srid or 0), "has_z": r.has_z, "parts": _flatten(kind, body)}
    return {"status": "ok", "kind": kind, "n_points": r.n_points, "has_z": r.has_z, "error": None, "geom": geom}


_INGEST_ARROW = None


def _ingest_arrow_type():
    global _INGEST_ARROW
    if _INGEST_ARROW is None:
        _INGEST_ARROW = to_arrow_type(INGEST_T)
    return _INGEST_ARROW


@F.arrow_udf(INGEST_T)
def _ingest_udf(wkt: pa.Array, srid: pa.Array) -> pa.Array:
    return map_rows(parse_wkt, _ingest_arrow_type(), wkt, srid)


def ingest_column(wkt, srid) -> Column:
    """struct<status, kind, n_points, has_z, error, geom> for a WKT column of any kind."""
    w = F.col(wkt) if isinstance(wkt, str) else wkt
    s = F.col(srid) if isinstance(srid, str) else srid
    return _ingest_udf(w, s.cast("int"))


def ingest_wkt(df: DataFrame, wkt_col: str = "wkt", srid_col: str = "srid", out: str = "parsed") -> DataFrame:
    """``df`` with the ingest struct in column ``out``."""
    return df.withColumn(out, ingest_column(wkt_col, srid_col))


# ---------------------------------------------------------------------------------------------
# Export
# ---------------------------------------------------------------------------------------------


def format_number(v: float) -> str:
    """Shortest decimal text that reads back as the same double, without exponent or trailing zeros."""
    s = np.format_float_positional(v, trim="-")
    return "0" if s in ("-0", "-0.") else s


def _pt(p, z) -> str:
    s = f"{format_number(p['x'])} {format_number(p['y'])}"
    if z:
        s += f" {format_number(p['z'] if p['z'] is not None else 0.0)}"
    return s


def _seq(pts, z) -> str:
    return "(" + ",".join(_pt(p, z) for p in pts) + ")"


def _tag(kind: str, z: bool) -> str:
    return kind + (" Z" if z else "")


def _member_text(kind: str, parts: list, z: bool, tagged: bool) -> str:
    """WKT of one top-level member (or the whole geometry for single kinds)."""
    if kind == "POINT":
        body = _seq(parts[0]["rings"][0], z)
    elif kind in ("LINESTRING", "CIRCULARSTRING"):
        body = _seq(parts[0]["rings"][0], z)
    elif kind == "POLYGON":
        body = "(" + ",".join(_seq(r, z) for r in parts[0]["rings"]) + ")"
    elif kind == "COMPOUNDCURVE":
        items = []
        for p in parts:
            seq = _seq(p["rings"][0], z)
            items.append(seq if p["kind"] == "LINESTRING" else _tag("CIRCULARSTRING", False) + seq)
        body = "(" + ",".join(items) + ")"
    else:
        inner_tagged = kind == "GEOMETRYCOLLECTION"
        body = "(" + ",".join(_member_text(p["kind"], [p], z, inner_tagged) for p in parts) + ")"
    return (_tag(kind, z) + body) if tagged else body


def to_wkt(geom: dict | None) -> str | None:
    if geom is None:
        return None
    kind, z, parts = geom["kind"], bool(geom["has_z"]), geom["parts"] or []
    if not parts:
        return f"{kind} EMPTY"
    if kind in ("POINT", "LINESTRING", "CIRCULARSTRING", "POLYGON", "COMPOUNDCURVE"):
        return _member_text(kind, parts, z, True)
    members: dict = {}
    for p in parts:
        members.setdefault(p["member"], []).append(p)
    items = []
    for m in sorted(members):
        mp = members[m]
        mkind = mp[0]["member_kind"]
        if kind == "GEOMETRYCOLLECTION":
            items.append(_member_text(mkind, mp, z, True))
        else:
            items.append(_member_text(mkind, mp, z, False))
    return _tag(kind, z) + "(" + ",".join(items) + ")"


def _points_text(points: list) -> str:
    return "(" + ",".join(" ".join(format_number(p[c]) for c in "xyz" if p[c] is not None) for p in points) + ")"


def _part_text(kind: str, rings: list) -> str:
    return "(" + ",".join(map(_points_text, rings)) + ")" if kind == "POLYGON" else _points_text(rings[0])


def _canonical(kind: str, body: list) -> tuple[str, set[bool]]:
    """(text of a parsed geometry, whether its points have heights). Members keep their nesting, order and heights;
    a kind is tagged Z if all its points have one."""
    if not body:
        return f"{kind} EMPTY", set()
    if kind == "GEOMETRYCOLLECTION":
        members = [_canonical(*member) for member in body]
        heights = set().union(*(found for _, found in members))
        text = "(" + ",".join(member for member, _ in members) + ")"
    else:
        parts = [part for group in body for part in (group if isinstance(group, list) else [group])]
        heights = {p["z"] is not None for _, rings in parts for ring in rings for p in ring}
        # Arcs inside a compound curve are the only parts that carry their kind.
        texts = [("CIRCULARSTRING" if kind == "COMPOUNDCURVE" and part == "CIRCULARSTRING" else "") + _part_text(part, rings) for part, rings in parts]
        text = texts[0] if isinstance(body[0], tuple) else "(" + ",".join(texts) + ")"
    return kind + (" Z" if heights == {True} else "") + text, heights


def canonical_text(text: str | None) -> str | None:
    """The WKT text in canonical spelling; None if it is missing or not accepted."""
    if text is None:
        return None
    try:
        reader = _Reader(text)
        kind, body = reader.geometry()
    except (WktError, ValueError, IndexError, TypeError):
        return None
    return _canonical(kind, body)[0] if reader.i == len(reader.t) else None


@F.arrow_udf(T.StringType())
def canonical_wkt(wkt: pa.Array) -> pa.Array:
    """A column of WKT text in canonical spelling, NULL where it is not accepted."""
    return map_rows(canonical_text, pa.string(), wkt)


@F.arrow_udf(T.StringType())
def _export_udf(geom: pa.Array) -> pa.Array:
    return map_rows(to_wkt, pa.string(), geom)


def export_wkt(geom) -> Column:
    """Canonical WKT of a geometry column: upper-case kind, ' Z' when 3-D, no space before '(',
    shortest round-trip numbers (8 not 8.0, no exponent)."""
    g = F.col(geom) if isinstance(geom, str) else geom
    return _export_udf(g)
