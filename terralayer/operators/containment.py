"""Which polygons hold which points, as one equi-join over edges.

A point lies in a polygon if a ray towards growing x meets its edges an odd number of times. Points therefore
meet only edges of their own row in a grid of the polygon's size; no polygon is ever scanned whole for a point, and
the edges of one huge polygon spread over many tasks.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from terralayer.functions import geometry as G


def polygon_edges(polygons: DataFrame) -> DataFrame:
    """(poly, member, square, height, ax, ay, bx, by) of every edge of `polygons` (poly, geom). `square` is the width
    of grid columns for polygons of this size, `height` that of rows, less for polygons of many edges."""
    parts = polygons.select("poly", F.posexplode("geom.parts").alias("member", "part")).where("part.kind = 'POLYGON'")
    shell = F.col("part.rings")[0]
    spans = [F.array_max(shell[c]) - F.array_min(shell[c]) for c in "xy"]
    square = F.pow(F.lit(4.0), F.ceil(F.log(F.greatest(*spans, F.lit(1e-9))) / math.log(4)))
    n_edges = F.aggregate("part.rings", F.lit(0), lambda n, ring: n + F.size(ring))
    rows = F.when(n_edges > 1024, 256).when(n_edges > 48, 16).otherwise(1)
    low = F.array_min(shell["x"])
    sized = parts.select("poly", "member", square.alias("square"), (square / rows).alias("height"), low.alias("low_x"), F.explode("part.rings").alias("ring"))
    edge = F.explode(G._edges(F.col("ring"), lambda p, q: F.struct(p["x"].alias("ax"), p["y"].alias("ay"), q["x"].alias("bx"), q["y"].alias("by"))))
    return sized.select("poly", "member", "square", "height", "low_x", edge.alias("e")).select("poly", "member", "square", "height", "low_x", "e.*")


def containing_polygons(points: DataFrame, polygons: DataFrame) -> DataFrame:
    """(x, y, poly, inside, on_border) for each of `points` (x, y) and every polygon (poly, geom) that holds it.
    `inside` tells whether it lies in the interior of a member, `on_border` whether on a ring."""
    edges = polygon_edges(polygons)
    # Sizes are powers of four times at most three row counts, so there are few.
    sizes = [tuple(row) for row in edges.select("square", "height").distinct().collect()]
    if not sizes:
        return points.select("x", "y", F.lit(None).cast(polygons.schema["poly"].dataType).alias("poly"), F.lit(True).alias("inside"), F.lit(True).alias("on_border")).limit(0)
    columns = F.sequence(F.floor(F.col("low_x") / F.col("square")), F.floor(F.greatest("ax", "bx") / F.col("square")))
    levels = F.sequence(F.floor(F.least("ay", "by") / F.col("height")), F.floor(F.greatest("ay", "by") / F.col("height")))
    placed = edges.withColumn("cx", F.explode(columns)).withColumn("cy", F.explode(levels))
    grids = F.explode(F.array(*[F.struct(F.lit(s).alias("square"), F.lit(h).alias("height")) for s, h in sizes]))
    seen = points.select("x", "y").distinct().withColumn("grid", grids).select("x", "y", "grid.*").withColumns(
        {"cx": F.floor(F.col("x") / F.col("square")), "cy": F.floor(F.col("y") / F.col("height"))}
    )
    x, y, ax, ay, bx, by = map(F.col, ("x", "y", "ax", "ay", "bx", "by"))
    side = (bx - ax) * (y - ay) - (by - ay) * (x - ax)
    meets = ((ay > y) != (by > y)) & (F.when(by > ay, side).otherwise(-side) > 0)
    touches = (side == 0) & x.between(F.least(ax, bx), F.greatest(ax, bx)) & y.between(F.least(ay, by), F.greatest(ay, by))
    # Edges take up far more rows than Spark expects of the polygons' table, so they are not gathered for a broadcast.
    met = seen.join(placed.hint("merge"), ["square", "height", "cx", "cy"]).withColumn("meets", meets).withColumn("touches", touches).where("meets or touches")
    members = met.groupBy("x", "y", "poly", "member").agg((F.count_if("meets") % 2 == 1).alias("inside"), F.max("touches").alias("on_border"))
    return members.groupBy("x", "y", "poly").agg(F.max("inside").alias("inside"), F.max("on_border").alias("on_border")).where("inside or on_border")
