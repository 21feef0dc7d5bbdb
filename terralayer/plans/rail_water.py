"""Railway and waterway centre lines: crossings ("bridges") and merging of split pieces.

Crossings are found segment by segment: every line is exploded into its segments, segment boxes
are grid-joined, and the exact intersection of each candidate segment pair is computed natively (a
point, or an overlap segment for collinear pieces). Results are then grouped per (railway,
waterway) pair, so a long line is spread over many tasks instead of being tested whole against
every other line.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from terralayer.functions import geometry as G
from terralayer.functions.geometry import bind
from terralayer.operators.spatial_join import box_of, grid_join
from terralayer.session import materialize
from terralayer.sources.layers import layer
from terralayer.sources.tables import load
from terralayer.sources.wkt import format_number, parse_wkt


def _segments(lines: DataFrame, prefix: str) -> DataFrame:
    seg = lines.select(F.col("gid").alias(f"{prefix}_gid"), F.explode(G.segments("geom")).alias("s"))
    return seg.select(
        f"{prefix}_gid",
        F.col("s").alias(f"{prefix}_seg"),
        box_of(F.least("s.ax", "s.bx"), F.least("s.ay", "s.by"), F.greatest("s.ax", "s.bx"),
               F.greatest("s.ay", "s.by")).alias(f"{prefix}_box"),
    )


def _orient(ax, ay, bx, by, cx, cy):
    return (bx - ax) * (cy - ay) - (by - ay) * (cx - ax)


def segment_intersection(s, t):
    """struct(kind, x1, y1, x2, y2): 'point' with its coordinates, 'segment' for a collinear
    overlap (from (x1, y1) to (x2, y2)), or NULL when the closed segments do not meet.

    A crossing at an end point reports that end point exactly, so the same crossing found from
    neighbouring segments compares equal.
    """
    def calc(w):
        o1, o2, o3, o4 = w["o1"], w["o2"], w["o3"], w["o4"]
        collinear = (o1 == 0) & (o2 == 0)
        den = (s["bx"] - s["ax"]) * (t["by"] - t["ay"]) - (s["by"] - s["ay"]) * (t["bx"] - t["ax"])
        u = ((t["ax"] - s["ax"]) * (t["by"] - t["ay"]) - (t["ay"] - s["ay"]) * (t["bx"] - t["ax"])) / den
        px = (F.when(o3 == 0, s["ax"]).when(o4 == 0, s["bx"]).when(o1 == 0, t["ax"]).when(o2 == 0, t["bx"])
              .otherwise(s["ax"] + u * (s["bx"] - s["ax"])))
        py = (F.when(o3 == 0, s["ay"]).when(o4 == 0, s["by"]).when(o1 == 0, t["ay"]).when(o2 == 0, t["by"])
              .otherwise(s["ay"] + u * (s["by"] - s["ay"])))
        point = F.struct(F.lit("point").alias("kind"), px.alias("x1"), py.alias("y1"), px.alias("x2"), py.alias("y2"))
        # Collinear: order the four end points along the dominant axis and keep the shared stretch.
        use_x = F.abs(s["bx"] - s["ax"]) >= F.abs(s["by"] - s["ay"])

        def key(x, y):
            return F.when(use_x, x).otherwise(y)

        ends_s = F.array_sort(F.array(F.struct(key(s["ax"], s["ay"]).alias("k"), s["ax"].alias("x"), s["ay"].alias("y")),
                                      F.struct(key(s["bx"], s["by"]).alias("k"), s["bx"].alias("x"), s["by"].alias("y"))))
        ends_t = F.array_sort(F.array(F.struct(key(t["ax"], t["ay"]).alias("k"), t["ax"].alias("x"), t["ay"].alias("y")),
                                      F.struct(key(t["bx"], t["by"]).alias("k"), t["bx"].alias("x"), t["by"].alias("y"))))
        lo = F.greatest(F.get(ends_s, 0), F.get(ends_t, 0))
        hi = F.least(F.get(ends_s, 1), F.get(ends_t, 1))
        overlap = F.when(
            lo["k"] < hi["k"],
            F.struct(F.lit("segment").alias("kind"), lo["x"].alias("x1"), lo["y"].alias("y1"),
                     hi["x"].alias("x2"), hi["y"].alias("y2")),
        ).when(
            lo["k"] == hi["k"],
            F.struct(F.lit("point").alias("kind"), lo["x"].alias("x1"), lo["y"].alias("y1"),
                     lo["x"].alias("x2"), lo["y"].alias("y2")),
        )
        crosses = (F.signum(o1) * F.signum(o2) <= 0) & (F.signum(o3) * F.signum(o4) <= 0)
        return F.when(collinear, overlap).when(crosses, point)

    return bind(
        calc,
        o1=_orient(s["ax"], s["ay"], s["bx"], s["by"], t["ax"], t["ay"]),
        o2=_orient(s["ax"], s["ay"], s["bx"], s["by"], t["bx"], t["by"]),
        o3=_orient(t["ax"], t["ay"], t["bx"], t["by"], s["ax"], s["ay"]),
        o4=_orient(t["ax"], t["ay"], t["bx"], t["by"], s["bx"], s["by"]),
    )


def _fmt(x, y):
    return F.concat(x.cast("string"), F.lit(" "), y.cast("string"))


def rail_water_bridges(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per (railway, waterway) pair that meets, with the shared geometry; stored as the
    bridges table."""
    lines = layer(spark, base_dir, "rail_water_lines").where(F.col("geom").isNotNull())
    rails = _segments(lines.where(F.col("layer") == "railway"), "r")
    waters = _segments(lines.where(F.col("layer") == "waterway"), "w")
    pairs = grid_join(rails, waters, "r_box", "w_box")
    hits = pairs.select("r_gid", "w_gid", segment_intersection(F.col("r_seg"), F.col("w_seg")).alias("h")).where(
        F.col("h").isNotNull()
    )
    grouped = hits.groupBy("r_gid", "w_gid").agg(
        F.array_distinct(F.collect_list(F.when(F.col("h.kind") == "point", F.struct(F.col("h.x1").alias("x"), F.col("h.y1").alias("y"))))).alias("pts"),
        F.array_distinct(F.collect_list(F.when(F.col("h.kind") == "segment", F.col("h")))).alias("segs"),
    )

    def seg_of(h):
        return F.struct(h["x1"].alias("ax"), h["y1"].alias("ay"), h["x2"].alias("bx"), h["y2"].alias("by"))

    def isolated(p, segs):
        # Computed ends of an overlap lie beside it by rounding errors, which grow with the coordinates.
        rounding = 1e-12 * (1 + F.abs(p["x"]) + F.abs(p["y"]))
        return ~F.exists(segs, lambda h: G.point_segment_distance(p["x"], p["y"], seg_of(h)) <= rounding)

    def build(w):
        pts, segs = w["pts"], w["segs"]
        n_pts, n_segs = F.size(pts), F.size(segs)
        pt_text = F.array_join(F.transform(pts, lambda p: F.concat(F.lit("("), _fmt(p["x"], p["y"]), F.lit(")"))), ",")
        seg_text = F.array_join(F.transform(segs, lambda h: F.concat(
            F.lit("("), _fmt(h["x1"], h["y1"]), F.lit(","), _fmt(h["x2"], h["y2"]), F.lit(")"))), ",")
        points_wkt = F.when(n_pts == 1, F.concat(F.lit("POINT"), pt_text)).otherwise(
            F.concat(F.lit("MULTIPOINT("), pt_text, F.lit(")")))
        lines_wkt = F.when(n_segs == 1, F.concat(F.lit("LINESTRING"), seg_text)).otherwise(
            F.concat(F.lit("MULTILINESTRING("), seg_text, F.lit(")")))
        wkt = (
            F.when(n_segs == 0, points_wkt)
            .when(n_pts == 0, lines_wkt)
            .otherwise(F.concat(F.lit("GEOMETRYCOLLECTION("), points_wkt, F.lit(","), lines_wkt, F.lit(")")))
        )
        return F.struct(wkt.alias("geom_wkt"), n_pts.alias("n_points"))

    def keep_isolated(w):
        return bind(build, pts=F.filter(w["pts"], lambda p: isolated(p, w["segs"])), segs=w["segs"])

    out = grouped.select(
        F.col("r_gid").alias("rail_gid"), F.col("w_gid").alias("water_gid"),
        bind(keep_isolated, pts=F.filter(F.col("pts"), lambda p: p.isNotNull()), segs=F.col("segs")).alias("b"),
    ).select("rail_gid", "water_gid", "b.geom_wkt", F.col("b.n_points").cast("int").alias("n_points"))
    return materialize(out, "bridges")


# ---------------------------------------------------------------------------------------------
# Line merging
# ---------------------------------------------------------------------------------------------

MERGE_T = T.StructType([T.StructField("n_lines", T.IntegerType()), T.StructField("geom_wkt", T.StringType())])


def merge_pieces(pieces: list) -> list:
    """Join pieces end to end where exactly two piece ends meet and no other piece passes.

    ``pieces`` are lists of (x, y); pieces are reversed as needed. Returns the merged lines.
    """
    ends: dict = {}
    interior: set = set()
    for i, pc in enumerate(pieces):
        ends.setdefault(pc[0], []).append((i, 0))
        ends.setdefault(pc[-1], []).append((i, 1))
        interior.update(pc[1:-1])

    edges = np.array([(*a, *b) for pc in pieces for a, b in zip(pc, pc[1:])], np.float64).reshape(-1, 4)
    ax, ay, bx, by = edges.T

    def passed(pt):
        """Whether an edge runs through the point without ending there."""
        x, y = pt
        on_line = (bx - ax) * (y - ay) == (by - ay) * (x - ax)
        within = (np.minimum(ax, bx) <= x) & (x <= np.maximum(ax, bx)) & (np.minimum(ay, by) <= y) & (y <= np.maximum(ay, by))
        at_end = ((ax == x) & (ay == y)) | ((bx == x) & (by == y))
        return bool(np.any(on_line & within & ~at_end))

    def joinable(pt):
        e = ends.get(pt, [])
        return len(e) == 2 and pt not in interior and e[0][0] != e[1][0] and not passed(pt)

    used = [False] * len(pieces)
    out = []
    for start in range(len(pieces)):
        if used[start]:
            continue
        used[start] = True
        line = list(pieces[start])
        # Extend forward from the last point, then backward from the first.
        for forward in (True, False):
            while True:
                pt = line[-1] if forward else line[0]
                if not joinable(pt):
                    break
                nxt = [(i, side) for i, side in ends[pt] if not used[i]]
                if not nxt:
                    break
                i, side = nxt[0]
                used[i] = True
                pc = pieces[i]
                if forward:
                    seq = pc if side == 0 else pc[::-1]
                    line.extend(seq[1:])
                else:
                    seq = pc if side == 1 else pc[::-1]
                    line[:0] = seq[:-1]
        out.append(line)
    return out


def _lines_wkt(lines: list) -> str:
    def seq(line):
        return "(" + ",".join(f"{format_number(x)} {format_number(y)}" for x, y in line) + ")"

    if len(lines) == 1:
        return "LINESTRING" + seq(lines[0])
    return "MULTILINESTRING(" + ",".join(seq(ln) for ln in lines) + ")"


@F.arrow_udf(MERGE_T)
def _merge_udf(wkt: pa.Array) -> pa.Array:
    out = []
    for text in wkt.to_pylist():
        g = parse_wkt(text)["geom"] if text is not None else None
        if g is None:
            out.append(None)
            continue
        pieces = [[(p["x"], p["y"]) for p in part["rings"][0]] for part in g["parts"] if part["kind"] == "LINESTRING"]
        merged = merge_pieces(pieces) if pieces else []
        out.append({"n_lines": len(merged), "geom_wkt": _lines_wkt(merged) if merged else "MULTILINESTRING EMPTY"})
    return pa.array(out, type=pa.struct([("n_lines", pa.int32()), ("geom_wkt", pa.string())]))


def merge_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """Pieces of each rail or water line stitched where exactly two ends meet; per-row work in
    Arrow batches, with no shuffle."""
    lines = load(spark, base_dir, "rail_water_lines").where(F.col("geom_wkt").isNotNull())
    m = lines.select("gid", _merge_udf(F.col("geom_wkt")).alias("m")).where(F.col("m").isNotNull())
    return m.select("gid", F.col("m.n_lines").alias("n_lines"), F.col("m.geom_wkt").alias("geom_wkt"))
