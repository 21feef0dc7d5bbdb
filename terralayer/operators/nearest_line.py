"""Nearest line to every shape, however far away, by descending a pyramid of grid cells.

The lines' segments lie in cells, four by four of which form a larger cell, up to one that holds them all. Every cell
knows the box of its segments and one of their points. From the top down, a shape keeps only the cells whose
box is no farther than the nearest point known so far, so it meets few segments in the end, far-off shapes too.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from terralayer.functions import geometry as G
from terralayer.session import stage

FACTOR = 4
#: Rounding of distances between large coordinates; a cell is dropped only if it is farther by more.
SLACK = 1e-6

_BOX = ["xmin", "ymin", "xmax", "ymax"]


def _union_box() -> Column:
    least = {name: F.min if name.endswith("min") else F.max for name in _BOX}
    return F.struct(*[least[name](f"box.{name}").alias(name) for name in _BOX])


def _pyramid(segments: DataFrame, size: float, n_levels: int, name: str) -> list[DataFrame]:
    """Cells (cx, cy, up_x, up_y, box, px, py) of each level, finest first."""
    levels, below = [], segments
    for _ in range(n_levels):
        cells = below.groupBy("cx", "cy").agg(_union_box().alias("box"), F.min(F.struct("px", "py")).alias("p"))
        up = [F.floor(F.col(c) / FACTOR).alias(u) for c, u in (("cx", "up_x"), ("cy", "up_y"))]
        levels.append(stage(cells.select("cx", "cy", *up, "box", "p.*"), f"{name}-cells"))
        below = levels[-1].select(F.col("up_x").alias("cx"), F.col("up_y").alias("cy"), "box", "px", "py")
    return levels


def nearest_line(shapes: DataFrame, lines: DataFrame, name: str = "nearest") -> DataFrame:
    """(id, line_id, distance) for every shape (id, geom): the line (line_id, geom) at the least planar distance,
    the smallest line_id of equally near ones. A line that touches or crosses a shape or lies in it is at 0; the holes of
    a polygon are not part of it. Both are NULL for empty shapes and without any line."""
    segments = lines.select("line_id", F.explode(G.segments("geom")).alias("s"))
    box = F.struct(*[f("s.a" + c, "s.b" + c).alias(c + end) for end, f in (("min", F.least), ("max", F.greatest)) for c in "xy"])
    segments = segments.select("line_id", "s", box.alias("box"), F.col("s.ax").alias("px"), F.col("s.ay").alias("py"))
    segments = stage(segments, f"{name}-segments")
    extent = segments.agg(F.count("*").alias("n"), *[f(c).alias(f"{n}{c}") for n, f in (("low", F.min), ("high", F.max)) for c in ("px", "py")]).first()
    if not extent.n:
        return shapes.select("id", F.lit(None).cast("long").alias("line_id"), F.lit(None).cast("double").alias("distance"))
    span = max(extent.highpx - extent.lowpx, extent.highpy - extent.lowpy, 1.0)
    size = span / math.sqrt(extent.n)
    n_levels = 1 + math.ceil(math.log(span / size, FACTOR))
    cells = [F.floor((F.col(p) - low) / size).alias(c) for p, low, c in (("px", extent.lowpx, "cx"), ("py", extent.lowpy, "cy"))]
    segments = segments.select("*", *cells)
    levels = _pyramid(segments, size, n_levels, name)

    # Geometries are read from text once, not at every use.
    shapes = stage(shapes.select("id", "geom"), f"{name}-shapes")
    boxed = shapes.withColumn("shape_box", G.bbox("geom")).where("shape_box is not null")
    corner = G.vertices("geom")[0]
    start = boxed.select("id", "shape_box", corner["x"].alias("x"), corner["y"].alias("y"), F.lit(float("inf")).alias("bound"))
    # The top level has a few cells at most.
    tops = [tuple(row) for row in levels[-1].select("up_x", "up_y").distinct().collect()]
    front = start.withColumn("up", F.explode(F.array(*[F.struct(F.lit(x).alias("up_x"), F.lit(y).alias("up_y")) for x, y in tops])))
    front = front.select("id", "shape_box", "x", "y", "bound", "up.*")
    by_id = Window.partitionBy("id")
    for level in reversed(levels):
        # What is beyond the bound cannot lower it either, so it goes before rows are brought together by shape.
        met = front.join(level, ["up_x", "up_y"]).withColumn("gap", G.box_distance(F.col("shape_box"), F.col("box"))).where(F.col("gap") <= F.col("bound") + SLACK)
        seen = F.min(F.hypot(F.col("px") - F.col("x"), F.col("py") - F.col("y"))).over(by_id)
        kept = met.withColumn("bound", F.least("bound", seen)).where(F.col("gap") <= F.col("bound") + SLACK)
        front = stage(kept.select("id", "shape_box", "x", "y", "bound", F.col("cx").alias("up_x"), F.col("cy").alias("up_y")), f"{name}-front")

    leaves = front.withColumnsRenamed({"up_x": "cx", "up_y": "cy"})
    met = leaves.join(segments, ["cx", "cy"]).withColumn("gap", G.box_distance(F.col("shape_box"), F.col("box"))).where(F.col("gap") <= F.col("bound") + SLACK)
    # No point of a shape is farther from its first corner than its box is wide, so the corner's distances tell which segments can be nearest.
    width = F.hypot(F.col("shape_box.xmax") - F.col("shape_box.xmin"), F.col("shape_box.ymax") - F.col("shape_box.ymin"))
    near = met.withColumn("far", G.point_segment_distance(F.col("x"), F.col("y"), F.col("s"))).withColumn("bound", F.least("bound", F.min("far").over(by_id)))
    near = near.where(F.greatest(F.col("gap"), F.col("far") - width) <= F.col("bound") + SLACK)
    pairs = near.select("id", "line_id", "s", "shape_box").join(shapes, "id")
    px, py = F.col("s.ax"), F.col("s.ay")
    in_box = px.between(F.col("shape_box.xmin"), F.col("shape_box.xmax")) & py.between(F.col("shape_box.ymin"), F.col("shape_box.ymax"))
    inside = F.when(in_box, G.point_in_polygonal("geom", px, py)).otherwise(F.lit(False))
    points = F.transform(
        F.filter("geom.parts", lambda p: p["kind"] == "POINT"),
        lambda p: F.struct(*[p["rings"][0][0][c].alias(end + c) for end in "ab" for c in "xy"]),
    )
    # Each edge is a row of its own, which Spark measures much faster than the edges of an array.
    pieces = pairs.select("id", "line_id", "s", inside.alias("inside"), F.explode(F.concat(G.segments("geom"), points)).alias("edge"))
    is_point = (F.col("edge.ax") == F.col("edge.bx")) & (F.col("edge.ay") == F.col("edge.by"))
    apart = F.when(is_point, G.point_segment_distance(F.col("edge.ax"), F.col("edge.ay"), F.col("s"))).otherwise(G.segment_distance(F.col("edge"), F.col("s")))
    distance = F.when(F.col("inside"), F.lit(0.0)).otherwise(apart)
    best = pieces.select("id", "line_id", distance.alias("distance")).groupBy("id").agg(F.min(F.struct("distance", "line_id")).alias("best"))
    return shapes.select("id").join(best, "id", "left").select("id", "best.line_id", "best.distance")
