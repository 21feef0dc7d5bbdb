"""Jobs over a free shape table: ingest, export, measures, curve and closure audits, line repair,
constraint checks and per-pair geometry (collect, distance, shortest connector).

The shape table (``id``, ``name``, ``wkt``, ``srid``, ``pair_with``) holds objects of any kind. WKT
is decoded once per row by the Arrow-batched reader in ``terralayer.sources.wkt``; everything after
that is native column expressions over the geometry struct. Pairs are formed by an equi-join of
``pair_with`` to ``id``: each row names at most one partner, so the pair count is bounded by the
row count and there is no cross product.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from terralayer.functions import geometry as G
from terralayer.functions.nearest import closest_segments
from terralayer.operators.buffer_area import area_outside_buffer as buffer_area_outside
from terralayer.operators.buffer_area import buffer_area
from terralayer.session import materialize
from terralayer.sources.tables import load, spread
from terralayer.sources.wkt import canonical_wkt, export_wkt, ingest_column

LINEAR_KINDS = ("LINESTRING", "MULTILINESTRING", "CIRCULARSTRING", "COMPOUNDCURVE")
MAX_NAME_CHARS = 255


def parsed_shapes(spark: SparkSession, base_dir: str, table: str = "shapes") -> DataFrame:
    """Every shape row with its ingest struct ``p`` (status, kind, n_points, has_z, error, geom)."""
    return spread(load(spark, base_dir, table)).withColumn("p", ingest_column("wkt", "srid"))


def accepted_shapes(spark: SparkSession, base_dir: str, table: str = "shapes") -> DataFrame:
    """Rows whose WKT was accepted, with the geometry in ``geom``."""
    return parsed_shapes(spark, base_dir, table).where(F.col("p.status") == "ok").withColumn("geom", F.col("p.geom"))


def wkt_ingest(spark: SparkSession, base_dir: str) -> DataFrame:
    """Parse status per row ('ok', 'null' or 'rejected'), with kind, point count and Z flag for
    accepted rows. Rejected rows are written with their text and the reason to a reject table."""
    parsed = materialize(
        parsed_shapes(spark, base_dir).select("id", "wkt", "srid", "p"), "shapes_parsed"
    )
    materialize(
        parsed.where(F.col("p.status") == "rejected").select("id", "wkt", F.col("p.error").alias("error")),
        "shapes_rejected",
    )
    return parsed.select(
        "id", F.col("p.status").alias("status"), F.col("p.kind").alias("kind"),
        F.col("p.n_points").alias("n_points"), F.col("p.has_z").alias("has_z"),
    )


def wkt_export(spark: SparkSession, base_dir: str) -> DataFrame:
    """Canonical WKT of every accepted shape; nesting, heights and EMPTY members stay as they are."""
    shapes = spread(load(spark, base_dir, "shapes")).select("id", canonical_wkt("wkt").alias("wkt_out"))
    return shapes.where(F.col("wkt_out").isNotNull())


def shape_length(spark: SparkSession, base_dir: str) -> DataFrame:
    """2-D length of lines and curves (arcs as radius times swept angle)."""
    return accepted_shapes(spark, base_dir).select("id", G.length("geom").alias("length"))


def shape_area(spark: SparkSession, base_dir: str) -> DataFrame:
    """Planar area of polygon members, holes subtracted, overlaps not dissolved."""
    return accepted_shapes(spark, base_dir).select("id", G.area("geom").alias("area"))


def shape_perimeter(spark: SparkSession, base_dir: str) -> DataFrame:
    """Length of all rings of polygon members; lines, curves and points give 0."""
    return accepted_shapes(spark, base_dir).select("id", G.perimeter("geom").alias("perimeter"))


def shape_centroid(spark: SparkSession, base_dir: str) -> DataFrame:
    """Centroid of straight-edged, non-EMPTY shapes."""
    s = accepted_shapes(spark, base_dir).where(~G.has_arc("geom") & ~G.is_empty("geom"))
    c = G.centroid("geom")
    return s.select("id", c.alias("c")).select("id", F.col("c.x").alias("cx"), F.col("c.y").alias("cy"))


def curve_filter(spark: SparkSession, base_dir: str) -> DataFrame:
    """Whether a shape is or contains a circular arc, at any depth."""
    return accepted_shapes(spark, base_dir).select("id", G.has_arc("geom").alias("has_arc"))


def open_line_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    """Closure of every non-EMPTY linear shape (a multi-line is closed only if every member is)."""
    s = accepted_shapes(spark, base_dir).where(F.col("geom.kind").isin(*LINEAR_KINDS) & ~G.is_empty("geom"))
    return s.select("id", G.is_closed("geom").alias("is_closed"))


def _line_points(geom):
    return F.get(F.get(geom["parts"], 0)["rings"], 0)


def _polygon_from_ring(ring, srid):
    """A POLYGON with this ring; heights stay if all its points have one."""
    part = F.struct(F.lit(0).alias("member"), F.lit("POLYGON").alias("member_kind"),
                    F.lit("POLYGON").alias("kind"), F.array(ring).alias("rings"))
    return F.struct(F.lit("POLYGON").alias("kind"), srid.alias("srid"),
                    F.forall(ring, lambda p: p["z"].isNotNull()).alias("has_z"), F.array(part).alias("parts"))


def lines_to_polygons(spark: SparkSession, base_dir: str) -> DataFrame:
    """Closed LINESTRING shapes of 4 or more points as polygons with the same ring, and their area."""
    s = accepted_shapes(spark, base_dir).where(F.col("geom.kind") == "LINESTRING")
    pts = _line_points(F.col("geom"))
    first, last = F.get(pts, 0), F.get(pts, F.size(pts) - 1)
    closed = (first["x"] == last["x"]) & (first["y"] == last["y"]) & (F.size(pts) >= 4)
    poly = s.where(closed).select("id", _polygon_from_ring(pts, F.col("geom.srid")).alias("poly"))
    return poly.select("id", export_wkt("poly").alias("polygon_wkt"), G.area("poly").alias("area"))


def _open_line_rule(geom):
    pts = _line_points(geom)
    first, last = F.get(pts, 0), F.get(pts, F.size(pts) - 1)
    distinct_xy = F.size(F.array_distinct(F.transform(pts, lambda p: F.struct(p["x"], p["y"]))))
    return (geom["kind"] == "LINESTRING") & ~((first["x"] == last["x"]) & (first["y"] == last["y"])) & (distinct_xy >= 3)


def close_and_polygonize(spark: SparkSession, base_dir: str) -> DataFrame:
    """Open LINESTRING shapes with at least 3 distinct points, closed with a segment from the last
    point to the first and turned into polygons. The shape table is rewritten with the new
    geometries; other rows are untouched."""
    s = parsed_shapes(spark, base_dir)
    geom = F.col("p.geom")
    target = (F.col("p.status") == "ok") & _open_line_rule(geom)
    pts = _line_points(geom)
    ring = F.concat(pts, F.slice(pts, 1, 1))
    fixed = s.withColumn("poly", F.when(target, _polygon_from_ring(ring, geom["srid"])))
    fixed = fixed.withColumn("new_wkt", F.when(target, export_wkt("poly")))
    stored = materialize(
        fixed.select("id", "name", F.coalesce("new_wkt", "wkt").alias("wkt"), "srid", "pair_with",
                     F.col("new_wkt").isNotNull().alias("_changed"), "poly"),
        "shapes_polygonized",
    )
    out = stored.where("_changed")
    return out.select("id", F.col("wkt").alias("polygon_wkt"), G.area("poly").alias("area"),
                      G.perimeter("poly").alias("perimeter"))


def _violations(parsed: DataFrame) -> DataFrame:
    dup_ids = parsed.where(F.col("id").isNotNull()).groupBy("id").count().where("count > 1").select("id")
    null_key = parsed.where(F.col("id").isNull()).select("id", F.lit("null_key").alias("rule"))
    repeated = parsed.join(dup_ids, "id", "left_semi").select("id", F.lit("repeated_key").alias("rule"))
    too_long = parsed.where(F.char_length("name") > MAX_NAME_CHARS).select("id", F.lit("too_long").alias("rule"))
    bad = parsed.where(F.col("p.status") == "rejected").select("id", F.lit("bad_geometry").alias("rule"))
    return null_key.unionByName(repeated).unionByName(too_long).unionByName(bad)


def store_checked_shapes(parsed: DataFrame, name: str = "shapes_checked") -> bool:
    """Write the shape table only when it has no constraint violation; returns whether it wrote."""
    if _violations(parsed).limit(1).count() > 0:
        return False
    materialize(parsed.select("id", "name", "wkt", "srid", "pair_with"), name)
    return True


def layer_constraint_violations(spark: SparkSession, base_dir: str) -> DataFrame:
    """(id, rule) for every broken declaration: NULL or repeated key, name over 255 characters,
    unparsable geometry. The table is written only when there is none."""
    parsed = parsed_shapes(spark, base_dir)
    store_checked_shapes(parsed)
    return _violations(parsed)


# ---------------------------------------------------------------------------------------------
# Pairs
# ---------------------------------------------------------------------------------------------


def shape_pairs(spark: SparkSession, base_dir: str, allow_arcs: bool = False) -> DataFrame:
    """(a, b) for every row a naming an existing row b in ``pair_with``; both accepted, non-EMPTY,
    equal srid, and arc-free unless ``allow_arcs``. Columns: id_a, id_b, ga, gb."""
    s = accepted_shapes(spark, base_dir).where(~G.is_empty("geom"))
    if not allow_arcs:
        s = s.where(~G.has_arc("geom"))
    a = s.select(F.col("id").alias("id_a"), F.col("pair_with").alias("_bid"), F.col("geom").alias("ga"))
    b = s.select(F.col("id").alias("id_b"), F.col("geom").alias("gb"))
    # Geometries are far larger in memory than their compressed table suggests, so no side is gathered for a broadcast.
    return (
        a.where(F.col("_bid").isNotNull())
        .join(b.hint("merge"), F.col("_bid") == F.col("id_b"))
        .where(F.col("ga.srid") == F.col("gb.srid"))
        .drop("_bid")
    )


_MULTI_OF = {"POINT": "MULTIPOINT", "LINESTRING": "MULTILINESTRING", "POLYGON": "MULTIPOLYGON"}


def collect_pairs(spark: SparkSession, base_dir: str) -> DataFrame:
    """Both shapes of each pair in one geometry, not dissolved: the MULTI kind when both are the
    same single kind, else a GEOMETRYCOLLECTION holding a then b.

    The Z tag is written when both members have heights. If only one does, the text has no tag and each
    member keeps the coordinates it came with."""
    p = shape_pairs(spark, base_dir, allow_arcs=True)
    p = p.withColumn("wa", export_wkt("ga")).withColumn("wb", export_wkt("gb"))
    ka, kb = F.col("ga.kind"), F.col("gb.kind")
    same = (ka == kb) & ka.isin(*_MULTI_OF)
    z = F.col("ga.has_z") & F.col("gb.has_z")
    multi = F.coalesce(*[F.when(ka == k, F.lit(m)) for k, m in _MULTI_OF.items()])

    def body(w):
        return F.regexp_replace(w, r"^[A-Z]+( Z)?", "")

    kind = F.when(same, multi).otherwise(F.lit("GEOMETRYCOLLECTION"))
    tag = F.concat(kind, F.when(z & same, F.lit(" Z")).otherwise(F.lit("")))
    wkt = F.when(
        same, F.concat(tag, F.lit("("), body(F.col("wa")), F.lit(","), body(F.col("wb")), F.lit(")"))
    ).otherwise(F.concat(F.lit("GEOMETRYCOLLECTION("), F.col("wa"), F.lit(","), F.col("wb"), F.lit(")")))
    return p.select("id_a", "id_b", kind.alias("kind"), wkt.alias("geom_wkt"))


def _pieces(g):
    """Segments of a geometry, with points as zero-length segments."""
    pts = F.transform(
        F.filter(g["parts"], lambda p: p["kind"] == "POINT"),
        lambda p: F.struct(
            F.get(F.get(p["rings"], 0), 0)["x"].alias("ax"), F.get(F.get(p["rings"], 0), 0)["y"].alias("ay"),
            F.get(F.get(p["rings"], 0), 0)["x"].alias("bx"), F.get(F.get(p["rings"], 0), 0)["y"].alias("by"),
        ),
    )
    return F.concat(G.segments(g), pts)


def _inside_point(inner, outer):
    """A vertex of ``inner`` lying in a polygon member of ``outer``, else NULL."""
    firsts = F.transform(inner["parts"], lambda p: F.get(F.get(p["rings"], 0), 0))
    return F.get(F.filter(firsts, lambda q: G.point_in_polygonal(outer, q["x"], q["y"])), 0)


def shortest_connector(ga, gb):
    """struct(d, ax, ay, bx, by): a shortest segment from geometry a to geometry b; a vertex of one
    shape inside a polygon of the other gives a zero-length connector there."""

    def at(q):
        return F.struct(F.lit(0.0).alias("d"), q["x"].alias("ax"), q["y"].alias("ay"),
                        q["x"].alias("bx"), q["y"].alias("by"))

    a_in, b_in = _inside_point(ga, gb), _inside_point(gb, ga)
    seg_best = closest_segments(_pieces(ga), _pieces(gb))
    return F.when(a_in.isNotNull(), at(a_in)).when(b_in.isNotNull(), at(b_in)).otherwise(seg_best)


def pair_distance(spark: SparkSession, base_dir: str) -> DataFrame:
    """Least planar distance between the two shapes of each pair (0 when they meet or nest)."""
    p = shape_pairs(spark, base_dir)
    return p.select("id_a", "id_b", shortest_connector(F.col("ga"), F.col("gb"))["d"].alias("distance"))


def _connectors(spark: SparkSession, base_dir: str) -> DataFrame:
    p = shape_pairs(spark, base_dir)
    return p.select("id_a", "id_b", shortest_connector(F.col("ga"), F.col("gb")).alias("c"))


def pair_shortest_line(spark: SparkSession, base_dir: str) -> DataFrame:
    """A shortest connecting segment from the first to the second shape of each pair."""
    c = _connectors(spark, base_dir)
    line = G.make_line(F.array(G.point(F.col("c.ax"), F.col("c.ay")), G.point(F.col("c.bx"), F.col("c.by"))))
    return c.select("id_a", "id_b", export_wkt(line).alias("line_wkt"),
                    F.hypot(F.col("c.bx") - F.col("c.ax"), F.col("c.by") - F.col("c.ay")).alias("length"))


def connector_buffer_area(spark: SparkSession, base_dir: str, distance: float = 5.0,
                          quad_segs: int = 8) -> DataFrame:
    """Area of the round-ended buffer of each pair's shortest connector: 2 d L plus the area of the
    4 * ``quad_segs``-gon of radius d with its vertices on the circle."""
    n = 4 * quad_segs
    cap = 0.5 * n * distance * distance * math.sin(2.0 * math.pi / n)
    c = _connectors(spark, base_dir)
    length = F.hypot(F.col("c.bx") - F.col("c.ax"), F.col("c.by") - F.col("c.ay"))
    return c.select("id_a", "id_b", (2.0 * distance * length + cap).alias("area"))


def area_outside_buffer(spark: SparkSession, base_dir: str, distance: float = 0.5) -> DataFrame:
    """Per pair, the planar area of shape a farther than ``distance`` from shape b: a minus the
    round buffer of b (8 chords per quarter circle), integrated over scan lines; 0 for points and
    lines and when nothing is left."""
    pairs = shape_pairs(spark, base_dir)
    out = buffer_area_outside(pairs, "id_a", "ga", "gb", distance, carry=("id_b",))
    return out.select("id_a", "id_b", F.col("area").alias("area_difference"))


def arc_free_buffer_total(spark: SparkSession, base_dir: str, distance: float = 5.0) -> DataFrame:
    """Sum over arc-free, non-EMPTY accepted shapes of their dissolved buffer areas (overlap between
    different shapes counts twice); NULL when no shape qualifies."""
    s = accepted_shapes(spark, base_dir).where(~G.has_arc("geom") & ~G.is_empty("geom"))
    areas = buffer_area(s.select("id", "wkt"), "id", "wkt", distance)
    return areas.agg(F.sum("buffer_area").alias("total_area"))
