"""Geometry as a Spark struct, and native column expressions over it.

A geometry value is::

    struct<kind: string,            -- top-level kind, upper case, e.g. MULTIPOLYGON
           srid: int,               -- 0 when unknown
           has_z: boolean,
           parts: array<struct<member: int,         -- index of the top-level member
                               member_kind: string, -- kind of that member
                               kind: string,        -- POINT, LINESTRING, CIRCULARSTRING or POLYGON
                               rings: array<array<struct<x, y, z: double>>>>>>

Every point, line, arc string and polygon is one flat part: a point or line has one ring, a
polygon's first ring is its shell and the rest are holes. Collections and compound curves become
several parts sharing ``member``. A flat layout keeps every measure a pair of higher-order
functions (``aggregate`` / ``transform`` / ``exists``) evaluated inside the JVM, with no Python
worker on the hot path, and lets Catalyst prune to the fields a query reads.

Measures and predicates are planar and 2-D; Z is carried but ignored. NULL in gives NULL out.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

POINT_T = T.StructType(
    [
        T.StructField("x", T.DoubleType()),
        T.StructField("y", T.DoubleType()),
        T.StructField("z", T.DoubleType()),
    ]
)
RING_T = T.ArrayType(POINT_T)
PART_T = T.StructType(
    [
        T.StructField("member", T.IntegerType()),
        T.StructField("member_kind", T.StringType()),
        T.StructField("kind", T.StringType()),
        T.StructField("rings", T.ArrayType(RING_T)),
    ]
)
GEOM_T = T.StructType(
    [
        T.StructField("kind", T.StringType()),
        T.StructField("srid", T.IntegerType()),
        T.StructField("has_z", T.BooleanType()),
        T.StructField("parts", T.ArrayType(PART_T)),
    ]
)

TWO_PI = 2.0 * math.pi


def _zero() -> Column:
    return F.lit(0.0)


def _c(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _sum(arr: Column) -> Column:
    return F.aggregate(arr, _zero(), lambda acc, v: acc + v)


def let(expr: Column, fn) -> Column:
    """Evaluate ``expr`` once and pass it to ``fn``: keeps expression trees linear in size."""
    return F.get(F.transform(F.array(expr), fn), 0)


def bind(fn, **exprs) -> Column:
    """Evaluate each named expression once; ``fn`` receives a struct holding them by name."""
    return let(F.struct(*[e.alias(k) for k, e in exprs.items()]), fn)


def _edges(ring: Column, fn) -> Column:
    """``fn(p, q)`` for every consecutive vertex pair of ``ring``."""

    def pairs(r):
        n = F.greatest(F.size(r) - 1, F.lit(0))
        return F.zip_with(F.slice(r, 1, n), F.slice(r, 2, n), fn)

    return let(ring, pairs)


def point(x, y, z=None) -> Column:
    return F.struct(
        _c(x).cast("double").alias("x"),
        _c(y).cast("double").alias("y"),
        (F.lit(None).cast("double") if z is None else _c(z).cast("double")).alias("z"),
    )


def make_point(x, y, srid=0) -> Column:
    """A POINT geometry from coordinate columns; NULL when either coordinate is NULL."""
    x, y = _c(x), _c(y)
    part = F.struct(
        F.lit(0).alias("member"),
        F.lit("POINT").alias("member_kind"),
        F.lit("POINT").alias("kind"),
        F.array(F.array(point(x, y))).alias("rings"),
    )
    g = F.struct(
        F.lit("POINT").alias("kind"),
        (F.lit(srid) if not isinstance(srid, Column) else srid).cast("int").alias("srid"),
        F.lit(False).alias("has_z"),
        F.array(part).alias("parts"),
    )
    return F.when(x.isNotNull() & y.isNotNull(), g)


def make_line(points: Column, srid=0) -> Column:
    """A LINESTRING geometry from an array of point structs."""
    part = F.struct(
        F.lit(0).alias("member"),
        F.lit("LINESTRING").alias("member_kind"),
        F.lit("LINESTRING").alias("kind"),
        F.array(points).alias("rings"),
    )
    return F.struct(
        F.lit("LINESTRING").alias("kind"),
        (F.lit(srid) if not isinstance(srid, Column) else srid).cast("int").alias("srid"),
        F.lit(False).alias("has_z"),
        F.array(part).alias("parts"),
    )


def with_srid(g, srid) -> Column:
    g = _c(g)
    return F.when(g.isNotNull(), g.withField("srid", F.lit(srid).cast("int") if not isinstance(srid, Column) else srid.cast("int")))


# ---------------------------------------------------------------------------------------------
# Native WKT decoding for the straight-edged 2-D kinds
# ---------------------------------------------------------------------------------------------

_SIMPLE_KINDS = ("POINT", "LINESTRING", "POLYGON", "MULTIPOINT", "MULTILINESTRING", "MULTIPOLYGON")


def _coords(text: Column) -> Column:
    """'x y,x y,...' -> array of points; a malformed coordinate yields a NULL x or y."""

    def one(c):
        xy = F.split(F.trim(c), " ")
        ok = F.size(xy) == 2
        return F.struct(
            F.when(ok, F.get(xy, 0).try_cast("double")).alias("x"),
            F.when(ok, F.get(xy, 1).try_cast("double")).alias("y"),
            F.lit(None).cast("double").alias("z"),
        )

    return F.transform(F.split(text, ","), one)


def _parts(kind: str, member: Column, rings: Column) -> Column:
    return F.struct(member.cast("int").alias("member"), F.lit(kind).alias("member_kind"),
                    F.lit(kind).alias("kind"), rings.alias("rings"))


def from_wkt_simple(wkt, srid=None) -> Column:
    """Decode 2-D POINT / LINESTRING / POLYGON and their MULTI kinds from WKT, natively.

    Kind names may be in any case and spacing may vary. Text of any other kind, with Z, or that
    does not decode cleanly gives NULL; ``terralayer.sources.wkt.ingest_wkt`` handles every kind.
    """
    wkt = _c(wkt)
    u = F.upper(F.trim(wkt))
    rest = F.trim(F.regexp_replace(u, r"^[A-Z]+", ""))
    head = F.struct(
        F.regexp_extract(u, r"^([A-Z]+)", 1).alias("kind"),
        (rest == "EMPTY").alias("empty"),
        F.regexp_replace(F.regexp_replace(rest, r"\s*([(),])\s*", "$1"), r"\s+", " ").alias("body"),
    )
    srid_col = F.lit(0) if srid is None else _c(srid)
    return let(head, lambda h: let(_simple_parts(h), lambda parts: _simple_geom(h["kind"], srid_col, parts)))


def _simple_parts(h: Column) -> Column:
    kind, body = h["kind"], h["body"]

    def strip(depth):
        return F.regexp_extract(body, r"^\({%d}(.*)\){%d}$" % (depth, depth), 1)

    point_parts = F.array(_parts("POINT", F.lit(0), F.array(_coords(strip(1)))))
    line_parts = F.array(_parts("LINESTRING", F.lit(0), F.array(_coords(strip(1)))))
    poly_parts = F.array(
        _parts("POLYGON", F.lit(0), F.transform(F.split(strip(2), r"\),\("), _coords))
    )
    mpoint_parts = F.transform(
        _coords(F.regexp_replace(body, r"[()]", "")),
        lambda p, i: _parts("POINT", i, F.array(F.array(p))),
    )
    mline_parts = F.transform(
        F.split(strip(2), r"\),\("), lambda s, i: _parts("LINESTRING", i, F.array(_coords(s)))
    )
    mpoly_parts = F.transform(
        F.split(strip(3), r"\)\),\(\("),
        lambda s, i: _parts("POLYGON", i, F.transform(F.split(s, r"\),\("), _coords)),
    )
    return (
        F.when(h["empty"], F.array().cast(T.ArrayType(PART_T)))
        .when(kind == "POINT", point_parts)
        .when(kind == "LINESTRING", line_parts)
        .when(kind == "POLYGON", poly_parts)
        .when(kind == "MULTIPOINT", mpoint_parts)
        .when(kind == "MULTILINESTRING", mline_parts)
        .when(kind == "MULTIPOLYGON", mpoly_parts)
    )


def _simple_geom(kind: Column, srid_col: Column, parts: Column) -> Column:
    bad = F.exists(
        parts,
        lambda p: F.exists(
            p["rings"],
            lambda r: (F.size(r) == 0) | F.exists(r, lambda q: q["x"].isNull() | q["y"].isNull()),
        ),
    )
    g = F.struct(
        kind.alias("kind"),
        srid_col.cast("int").alias("srid"),
        F.lit(False).alias("has_z"),
        parts.alias("parts"),
    )
    return F.when(kind.isin(*_SIMPLE_KINDS) & parts.isNotNull() & ~bad, g)


# ---------------------------------------------------------------------------------------------
# Measures
# ---------------------------------------------------------------------------------------------


def ring_area2(ring: Column) -> Column:
    """Twice the signed shoelace area, relative to the first vertex for precision."""

    def shoelace(r):
        x0 = F.get(r, 0)["x"]
        y0 = F.get(r, 0)["y"]
        return _sum(_edges(r, lambda p, q: (p["x"] - x0) * (q["y"] - y0) - (q["x"] - x0) * (p["y"] - y0)))

    return let(ring, shoelace)


def ring_length(ring: Column) -> Column:
    return _sum(_edges(ring, lambda p, q: F.hypot(q["x"] - p["x"], q["y"] - p["y"])))


def polygon_area(part: Column) -> Column:
    rings = part["rings"]
    holes = F.slice(rings, 2, F.greatest(F.size(rings) - 1, F.lit(0)))
    return (
        F.abs(ring_area2(F.get(rings, 0)))
        - F.aggregate(holes, _zero(), lambda acc, r: acc + F.abs(ring_area2(r)))
    ) / 2.0


def _polygons(g: Column) -> Column:
    return F.filter(g["parts"], lambda p: p["kind"] == "POLYGON")


def _lines(g: Column) -> Column:
    return F.filter(g["parts"], lambda p: p["kind"] == "LINESTRING")


def _arcs(g: Column) -> Column:
    return F.filter(g["parts"], lambda p: p["kind"] == "CIRCULARSTRING")


def area(g) -> Column:
    """Planar area of polygon members: shells minus holes, summed without dissolving."""
    g = _c(g)
    return F.aggregate(_polygons(g), _zero(), lambda acc, p: acc + polygon_area(p))


def perimeter(g) -> Column:
    """Length of all rings of polygon members, holes included."""
    g = _c(g)
    return F.aggregate(
        _polygons(g), _zero(), lambda acc, p: acc + F.aggregate(p["rings"], _zero(), lambda a, r: a + ring_length(r))
    )


def arc_length(a: Column, b: Column, c: Column) -> Column:
    """Length of the circular arc from ``a`` through ``b`` to ``c``; straight when collinear."""
    bx, by = b["x"] - a["x"], b["y"] - a["y"]
    cx, cy = c["x"] - a["x"], c["y"] - a["y"]
    d = 2.0 * (bx * cy - by * cx)
    b2 = bx * bx + by * by
    c2 = cx * cx + cy * cy
    ux = (cy * b2 - by * c2) / d
    uy = (bx * c2 - cx * b2) / d
    r = F.hypot(ux, uy)
    t0 = F.atan2(-uy, -ux)
    t2 = F.atan2(cy - uy, cx - ux)
    sweep = F.when(d > 0, F.pmod(t2 - t0, F.lit(TWO_PI))).otherwise(F.pmod(t0 - t2, F.lit(TWO_PI)))
    full_circle = (cx == 0) & (cy == 0)
    return (
        F.when(full_circle, math.pi * F.hypot(bx, by))
        .when(d == 0, F.hypot(bx, by) + F.hypot(c["x"] - b["x"], c["y"] - b["y"]))
        .otherwise(r * sweep)
    )


def _arc_triples(ring: Column) -> Column:
    k = F.floor((F.size(ring) - 1) / 2).cast("int")
    idx = F.when(k > 0, F.sequence(F.lit(0), k - 1)).otherwise(F.array().cast("array<int>"))
    return F.transform(
        idx, lambda i: F.struct(F.get(ring, 2 * i).alias("a"), F.get(ring, 2 * i + 1).alias("b"),
                                F.get(ring, 2 * i + 2).alias("c"))
    )


def length(g) -> Column:
    """2-D length of lines and circular arcs; polygons and points add nothing."""
    g = _c(g)
    straight = F.aggregate(_lines(g), _zero(), lambda acc, p: acc + ring_length(F.get(p["rings"], 0)))
    curved = F.aggregate(
        _arcs(g),
        _zero(),
        lambda acc, p: acc
        + _sum(F.transform(_arc_triples(F.get(p["rings"], 0)), lambda t: arc_length(t["a"], t["b"], t["c"]))),
    )
    return straight + curved


def has_arc(g) -> Column:
    g = _c(g)
    return F.exists(g["parts"], lambda p: p["kind"] == "CIRCULARSTRING")


def is_empty(g) -> Column:
    g = _c(g)
    return F.size(g["parts"]) == 0


def vertices(g) -> Column:
    """Every coordinate of the geometry, in order."""
    g = _c(g)
    return F.flatten(F.transform(g["parts"], lambda p: F.flatten(p["rings"])))


def bbox(g) -> Column:
    """struct<xmin, ymin, xmax, ymax> over all vertices; NULL for NULL or EMPTY."""
    def box(v):
        xs = F.transform(v, lambda p: p["x"])
        ys = F.transform(v, lambda p: p["y"])
        return F.when(
            F.size(v) > 0,
            F.struct(
                F.array_min(xs).alias("xmin"),
                F.array_min(ys).alias("ymin"),
                F.array_max(xs).alias("xmax"),
                F.array_max(ys).alias("ymax"),
            ),
        )

    return let(vertices(_c(g)), box)


def _ring_moments(ring: Column) -> Column:
    """struct(a2, mx, my): twice the signed area and 6x its first moments (coordinates as given)."""

    def term(p, q):
        cr = p["x"] * q["y"] - q["x"] * p["y"]
        return F.struct(cr.alias("a2"), ((p["x"] + q["x"]) * cr).alias("mx"), ((p["y"] + q["y"]) * cr).alias("my"))

    init = F.struct(_zero().alias("a2"), _zero().alias("mx"), _zero().alias("my"))
    return F.aggregate(
        _edges(ring, term),
        init,
        lambda acc, t: F.struct(
            (acc["a2"] + t["a2"]).alias("a2"), (acc["mx"] + t["mx"]).alias("mx"), (acc["my"] + t["my"]).alias("my")
        ),
    )


def centroid(g) -> Column:
    """Centroid weighted by area, else by length, else by point count (straight-edged shapes).

    Returns struct<x, y>. Polygon members with positive area decide alone; otherwise line members
    (length-weighted segment midpoints); otherwise the mean of all vertices. Large coordinates are
    handled by shifting to a local origin (the first vertex) before accumulating moments.
    """
    g = _c(g)
    return let(F.get(vertices(g), 0), lambda v0: _centroid_about(g, v0))


def _centroid_about(g: Column, v0: Column) -> Column:
    ox, oy = v0["x"], v0["y"]

    def shift_ring(r):
        return F.transform(r, lambda p: F.struct((p["x"] - ox).alias("x"), (p["y"] - oy).alias("y")))

    def poly_moments(p):
        rings = p["rings"]

        def signed(m, i):
            sgn = F.when(m["a2"] >= 0, F.lit(1.0)).otherwise(F.lit(-1.0))
            sgn = F.when(i == 0, sgn).otherwise(-sgn)
            return F.struct((m["a2"] * sgn).alias("a2"), (m["mx"] * sgn).alias("mx"), (m["my"] * sgn).alias("my"))

        def ring_term(r, i):
            return let(_ring_moments(shift_ring(r)), lambda m: signed(m, i))

        return F.transform(rings, ring_term)

    init = F.struct(_zero().alias("a2"), _zero().alias("mx"), _zero().alias("my"))
    pm = F.aggregate(
        F.flatten(F.transform(_polygons(g), poly_moments)),
        init,
        lambda acc, t: F.struct(
            (acc["a2"] + t["a2"]).alias("a2"), (acc["mx"] + t["mx"]).alias("mx"), (acc["my"] + t["my"]).alias("my")
        ),
    )
    linear = F.flatten(
        F.transform(
            F.filter(g["parts"], lambda p: p["kind"] == "LINESTRING"),
            lambda p: _edges(
                shift_ring(F.get(p["rings"], 0)),
                lambda a, b: F.struct(
                    F.hypot(b["x"] - a["x"], b["y"] - a["y"]).alias("w"),
                    ((a["x"] + b["x"]) / 2.0).alias("x"),
                    ((a["y"] + b["y"]) / 2.0).alias("y"),
                ),
            ),
        )
    )
    lm = F.aggregate(
        linear,
        F.struct(_zero().alias("w"), _zero().alias("x"), _zero().alias("y")),
        lambda acc, t: F.struct(
            (acc["w"] + t["w"]).alias("w"), (acc["x"] + t["w"] * t["x"]).alias("x"), (acc["y"] + t["w"] * t["y"]).alias("y")
        ),
    )
    pts = F.transform(vertices(g), lambda p: F.struct((p["x"] - ox).alias("x"), (p["y"] - oy).alias("y")))

    def pick(w):
        pm, lm, pts = w["pm"], w["lm"], w["pts"]
        n = F.size(pts)
        mean_x = _sum(F.transform(pts, lambda p: p["x"])) / n
        mean_y = _sum(F.transform(pts, lambda p: p["y"])) / n
        cx = (
            F.when(pm["a2"] > 0, pm["mx"] / (3.0 * pm["a2"]))
            .when(lm["w"] > 0, lm["x"] / lm["w"])
            .otherwise(mean_x)
        )
        cy = (
            F.when(pm["a2"] > 0, pm["my"] / (3.0 * pm["a2"]))
            .when(lm["w"] > 0, lm["y"] / lm["w"])
            .otherwise(mean_y)
        )
        return F.when(n > 0, F.struct((cx + ox).alias("x"), (cy + oy).alias("y")))

    return let(F.struct(pm.alias("pm"), lm.alias("lm"), pts.alias("pts")), pick)


def is_closed(g) -> Column:
    """True when every linear member starts where it ends (x and y)."""
    g = _c(g)
    lin = F.filter(g["parts"], lambda p: p["kind"].isin("LINESTRING", "CIRCULARSTRING"))

    def member_first_last(m):
        ps = F.filter(lin, lambda p: p["member"] == m)
        first = F.get(F.get(F.get(ps, 0)["rings"], 0), 0)
        last_ring = F.get(F.get(ps, F.size(ps) - 1)["rings"], 0)
        last = F.get(last_ring, F.size(last_ring) - 1)
        return (first["x"] == last["x"]) & (first["y"] == last["y"])

    members = F.array_distinct(F.transform(lin, lambda p: p["member"]))
    return F.forall(members, member_first_last)


# ---------------------------------------------------------------------------------------------
# Segments, distances and predicates
# ---------------------------------------------------------------------------------------------


def segments(g, kinds=("LINESTRING", "POLYGON")) -> Column:
    """array<struct<ax, ay, bx, by>> of every straight edge of the given part kinds."""
    g = _c(g)
    parts = F.filter(g["parts"], lambda p: p["kind"].isin(*kinds))
    return F.flatten(
        F.transform(
            parts,
            lambda p: F.flatten(
                F.transform(
                    p["rings"],
                    lambda r: _edges(
                        r,
                        lambda a, b: F.struct(
                            a["x"].alias("ax"), a["y"].alias("ay"), b["x"].alias("bx"), b["y"].alias("by")
                        ),
                    ),
                )
            ),
        )
    )


def point_segment_distance(px: Column, py: Column, s: Column) -> Column:
    dx = s["bx"] - s["ax"]
    dy = s["by"] - s["ay"]
    l2 = dx * dx + dy * dy
    t = F.when(l2 == 0, _zero()).otherwise(
        F.greatest(_zero(), F.least(F.lit(1.0), ((px - s["ax"]) * dx + (py - s["ay"]) * dy) / l2))
    )
    return F.hypot(px - (s["ax"] + t * dx), py - (s["ay"] + t * dy))


def _on_segment(px, py, s) -> Column:
    cross = (s["bx"] - s["ax"]) * (py - s["ay"]) - (s["by"] - s["ay"]) * (px - s["ax"])
    return (
        (cross == 0)
        & (px >= F.least(s["ax"], s["bx"]))
        & (px <= F.greatest(s["ax"], s["bx"]))
        & (py >= F.least(s["ay"], s["by"]))
        & (py <= F.greatest(s["ay"], s["by"]))
    )


def _polygon_has_inside(part: Column, px: Column, py: Column) -> Column:
    """Even-odd ray crossing over all rings of one polygon part."""
    crossings = F.aggregate(
        part["rings"],
        F.lit(0),
        lambda acc, r: acc
        + F.size(
            F.filter(
                _edges(r, lambda a, b: ((a["y"] > py) != (b["y"] > py))
                       & (px < (b["x"] - a["x"]) * (py - a["y"]) / (b["y"] - a["y"]) + a["x"])),
                lambda x: x,
            )
        ),
    )
    return F.pmod(crossings, F.lit(2)) == 1


def point_in_polygonal(g, px, py) -> Column:
    """True when the point is inside or on the boundary of any polygon member."""
    g = _c(g)
    inside = F.exists(_polygons(g), lambda p: _polygon_has_inside(p, px, py))
    return inside | point_on_boundary(g, px, py)


def point_on_boundary(g, px, py) -> Column:
    return F.exists(segments(_c(g), ("POLYGON",)), lambda s: _on_segment(px, py, s))


def contains_point_interior(g, px, py) -> Column:
    """True when the point lies in the interior of a polygon member (boundary excluded)."""
    g = _c(g)
    inside = F.exists(_polygons(g), lambda p: _polygon_has_inside(p, px, py))
    return inside & ~point_on_boundary(g, px, py)


def point_distance(g, px, py) -> Column:
    """Least planar distance from (px, py) to the geometry; 0 inside a polygon member."""
    g = _c(g)
    seg_d = F.array_min(F.transform(segments(g), lambda s: point_segment_distance(px, py, s)))
    pt_d = F.array_min(
        F.transform(
            F.filter(g["parts"], lambda p: p["kind"] == "POINT"),
            lambda p: F.hypot(F.get(F.get(p["rings"], 0), 0)["x"] - px, F.get(F.get(p["rings"], 0), 0)["y"] - py),
        )
    )
    d = F.least(seg_d, pt_d)
    return F.when(g.isNotNull(), F.when(point_in_polygonal(g, px, py), _zero()).otherwise(d))


def _orient(ax, ay, bx, by, cx, cy) -> Column:
    v = (bx - ax) * (cy - ay) - (by - ay) * (cx - ax)
    return F.signum(v)


def segments_intersect(s: Column, t: Column) -> Column:
    """Closed-segment intersection test (touching and collinear overlap count)."""
    o1 = _orient(s["ax"], s["ay"], s["bx"], s["by"], t["ax"], t["ay"])
    o2 = _orient(s["ax"], s["ay"], s["bx"], s["by"], t["bx"], t["by"])
    o3 = _orient(t["ax"], t["ay"], t["bx"], t["by"], s["ax"], s["ay"])
    o4 = _orient(t["ax"], t["ay"], t["bx"], t["by"], s["bx"], s["by"])
    boxes = (
        (F.greatest(F.least(s["ax"], s["bx"]), F.least(t["ax"], t["bx"]))
         <= F.least(F.greatest(s["ax"], s["bx"]), F.greatest(t["ax"], t["bx"])))
        & (F.greatest(F.least(s["ay"], s["by"]), F.least(t["ay"], t["by"]))
           <= F.least(F.greatest(s["ay"], s["by"]), F.greatest(t["ay"], t["by"])))
    )
    collinear = (o1 == 0) & (o2 == 0) & (o3 == 0) & (o4 == 0)
    return F.when(collinear, boxes).otherwise((o1 * o2 <= 0) & (o3 * o4 <= 0))


def segment_distance(s: Column, t: Column) -> Column:
    """Least distance between two segments; 0 when they meet."""
    ends = [point_segment_distance(a[f"{end}x"], a[f"{end}y"], b) for a, b in ((s, t), (t, s)) for end in "ab"]
    return F.when(segments_intersect(s, t), _zero()).otherwise(F.least(*ends))


def box_distance(a: Column, b: Column) -> Column:
    """Least distance between two boxes; 0 when they meet."""
    dx = F.greatest(a["xmin"] - b["xmax"], b["xmin"] - a["xmax"], _zero())
    dy = F.greatest(a["ymin"] - b["ymax"], b["ymin"] - a["ymax"], _zero())
    return F.hypot(dx, dy)


def _first_vertices(g: Column, kinds) -> Column:
    return F.transform(
        F.filter(g["parts"], lambda p: p["kind"].isin(*kinds)), lambda p: F.get(F.get(p["rings"], 0), 0)
    )


def intersects(a, b) -> Column:
    """True when two straight-edged geometries share at least one point, boundaries included."""
    a, b = _c(a), _c(b)
    # Only segments whose box meets the other shape's box can cross it: filtering first turns the
    # pairwise scan of a small shape against a large one into a scan of the few nearby edges.
    edge_hit = let(
        F.struct(_segments_near(segments(a), bbox(b)).alias("sa"), _segments_near(segments(b), bbox(a)).alias("sb")),
        lambda w: F.exists(w["sa"], lambda s: F.exists(w["sb"], lambda t: segments_intersect(s, t))),
    )
    a_in_b = F.exists(_first_vertices(a, ("POINT", "LINESTRING", "POLYGON")),
                      lambda p: point_in_polygonal(b, p["x"], p["y"]))
    b_in_a = F.exists(_first_vertices(b, ("POINT", "LINESTRING", "POLYGON")),
                      lambda p: point_in_polygonal(a, p["x"], p["y"]))
    pts_a = _first_vertices(a, ("POINT",))
    pts_b = _first_vertices(b, ("POINT",))
    pt_hit = F.exists(pts_a, lambda p: F.exists(pts_b, lambda q: (p["x"] == q["x"]) & (p["y"] == q["y"])))
    pt_on_line_a = let(segments(b), lambda sb: F.exists(pts_a, lambda p: F.exists(sb, lambda s: _on_segment(p["x"], p["y"], s))))
    pt_on_line_b = let(segments(a), lambda sa: F.exists(pts_b, lambda p: F.exists(sa, lambda s: _on_segment(p["x"], p["y"], s))))
    # Linear-time tests first; the edge scan runs only when they all fail.
    return a_in_b | b_in_a | pt_hit | pt_on_line_a | pt_on_line_b | edge_hit


def _segments_near(segs: Column, box: Column) -> Column:
    """The segments whose bounding box overlaps ``box``."""
    return F.filter(segs, lambda s: (F.least(s["ax"], s["bx"]) <= box["xmax"])
                    & (F.greatest(s["ax"], s["bx"]) >= box["xmin"])
                    & (F.least(s["ay"], s["by"]) <= box["ymax"])
                    & (F.greatest(s["ay"], s["by"]) >= box["ymin"]))


# ---------------------------------------------------------------------------------------------
# Canonical form for spatial equality
# ---------------------------------------------------------------------------------------------


def _canonical_ring(ring: Column, want_ccw: bool, tol: float) -> Column:
    """Open ring without repeated or collinear vertices, oriented, starting at its least vertex."""
    xy = F.transform(ring, lambda p: F.struct(p["x"].alias("x"), p["y"].alias("y")))

    def drop_repeats(opened):
        return F.filter(
            opened,
            lambda p, i: (i == 0) | (p["x"] != F.get(opened, i - 1)["x"]) | (p["y"] != F.get(opened, i - 1)["y"]),
        )

    def drop_closing(dedup):
        # A ring may write its closing vertex more than once.
        last = F.get(dedup, F.size(dedup) - 1)
        closed = (F.size(dedup) > 1) & (last["x"] == F.get(dedup, 0)["x"]) & (last["y"] == F.get(dedup, 0)["y"])
        return F.when(closed, F.slice(dedup, 1, F.size(dedup) - 1)).otherwise(dedup)

    def drop_collinear(dedup):
        n = F.size(dedup)

        def keep(p, i):
            prev = F.get(dedup, F.pmod(i - 1 + n, n))
            nxt = F.get(dedup, F.pmod(i + 1, n))
            ux, uy = p["x"] - prev["x"], p["y"] - prev["y"]
            vx, vy = nxt["x"] - p["x"], nxt["y"] - p["y"]
            cross = ux * vy - uy * vx
            dot = ux * vx + uy * vy
            # Collinear and continuing forward: a redundant vertex on a straight edge.
            return ~((F.abs(cross) <= tol * F.hypot(ux, uy) * F.hypot(vx, vy)) & (dot > 0))

        return F.filter(dedup, keep)

    def orient(simp):
        a2 = ring_area2(F.concat(simp, F.slice(simp, 1, 1)))
        return F.when((a2 > 0) == F.lit(want_ccw), simp).otherwise(F.reverse(simp))

    def rotate(o):
        m = F.size(o)
        k = F.array_position(o, F.array_min(o)).cast("int")
        return F.when(
            m > 0,
            F.concat(F.slice(o, F.greatest(k, F.lit(1)), F.greatest(m - k + 1, F.lit(0))),
                     F.slice(o, 1, F.greatest(k - 1, F.lit(0)))),
        ).otherwise(o)

    opened = let(xy, lambda v: F.slice(v, 1, F.greatest(F.size(v) - 1, F.lit(0))))
    return let(let(let(let(let(opened, drop_repeats), drop_closing), drop_collinear), orient), rotate)


def canonical_polygonal(g, tol: float = 1e-9) -> Column:
    """A value equal for two (multi)polygons exactly when they cover the same point set.

    Start vertex, ring direction, redundant collinear vertices and single versus multi do not
    matter. Shells run counter-clockwise and holes clockwise, holes and parts are sorted. The value
    is an array of arrays and can be a hash-join key directly; NULL geometry gives NULL.
    """
    g = _c(g)

    def poly(p):
        rings = p["rings"]
        shell = _canonical_ring(F.get(rings, 0), True, tol)
        holes = F.array_sort(
            F.transform(F.slice(rings, 2, F.greatest(F.size(rings) - 1, F.lit(0))),
                        lambda r: _canonical_ring(r, False, tol))
        )
        return F.concat(F.array(shell), holes)

    return F.when(g.isNotNull(), F.array_sort(F.transform(_polygons(g), poly)))


# ---------------------------------------------------------------------------------------------
# Native WKT text for the straight-edged 2-D kinds
# ---------------------------------------------------------------------------------------------


def _num(c: Column) -> Column:
    return c.cast("string")


def _seq_text(ring: Column) -> Column:
    return F.concat(
        F.lit("("),
        F.array_join(F.transform(ring, lambda p: F.concat(_num(p["x"]), F.lit(" "), _num(p["y"]))), ","),
        F.lit(")"),
    )


def to_wkt_simple(g) -> Column:
    """WKT text of a 2-D POINT / LINESTRING / POLYGON / MULTI* geometry, built in the JVM.

    Numbers use Spark's double-to-text conversion (very large or small values take an exponent,
    which WKT readers accept). Other kinds give NULL; ``terralayer.sources.wkt.export_wkt`` writes
    every kind with shortest round-trip numbers.
    """
    g = _c(g)
    parts = g["parts"]

    def poly(p):
        return F.concat(F.lit("("), F.array_join(F.transform(p["rings"], _seq_text), ","), F.lit(")"))

    def first_ring(p):
        return _seq_text(F.get(p["rings"], 0))

    body = (
        F.when(g["kind"] == "POINT", first_ring(F.get(parts, 0)))
        .when(g["kind"] == "LINESTRING", first_ring(F.get(parts, 0)))
        .when(g["kind"] == "POLYGON", poly(F.get(parts, 0)))
        .when(g["kind"] == "MULTIPOINT", F.concat(F.lit("("), F.array_join(F.transform(parts, first_ring), ","), F.lit(")")))
        .when(g["kind"] == "MULTILINESTRING", F.concat(F.lit("("), F.array_join(F.transform(parts, first_ring), ","), F.lit(")")))
        .when(g["kind"] == "MULTIPOLYGON", F.concat(F.lit("("), F.array_join(F.transform(parts, poly), ","), F.lit(")")))
    )
    return F.when(F.size(parts) == 0, F.concat(g["kind"], F.lit(" EMPTY"))).otherwise(F.concat(g["kind"], body))


def within_distance(g, box, px, py, d: float) -> Column:
    """``point_distance(g, px, py) <= d``, deciding most rows from the geometry's box alone.

    If the box is farther than ``d`` the point is out; if even the box's farthest corner is within
    ``d`` every point of the geometry is, so the point is in. Only points in the band between run
    the exact per-edge test. The box tests are plain scalar expressions inside code generation.
    """
    g, box = _c(g), _c(box)
    dx = F.greatest(box["xmin"] - px, F.lit(0.0), px - box["xmax"])
    dy = F.greatest(box["ymin"] - py, F.lit(0.0), py - box["ymax"])
    near = dx * dx + dy * dy
    fx = F.greatest(px - box["xmin"], box["xmax"] - px)
    fy = F.greatest(py - box["ymin"], box["ymax"] - py)
    far = fx * fx + fy * fy
    dd = d * d
    return (
        F.when(near > dd, F.lit(False))
        .when(far <= dd, F.lit(True))
        .otherwise(point_distance(g, px, py) <= d)
    )
