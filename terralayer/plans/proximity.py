"""What lies near buildings: the nearest waterway, and areas of building activity."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from terralayer.functions import geometry as G
from terralayer.operators.components import connected_components
from terralayer.operators.nearest_line import nearest_line
from terralayer.operators.spatial_join import expand_box, grid_join
from terralayer.plans.buildings import NEW_YEAR, changed_buildings
from terralayer.session import stage
from terralayer.sources.layers import footprints, layer

#: Differences of distances below this are rounding.
ROUNDING = 1e-6


def nearest_waterway(spark: SparkSession, base_dir: str) -> DataFrame:
    """The nearest waterway of every building of 2019 and its distance, 0 if it touches, crosses or lies in the
    building; a waterway in a courtyard is measured to the wall. Of equally near ones the smallest gid counts."""
    buildings = footprints(spark, base_dir, NEW_YEAR).where(F.col("geom").isNotNull()).groupBy("gid").agg(F.first("geom").alias("geom"))
    water = layer(spark, base_dir, "rail_water_lines").where(F.col("layer") == "waterway")
    found = nearest_line(buildings.withColumnRenamed("gid", "id"), water.select(F.col("gid").alias("line_id"), "geom"), "waterways")
    return found.select(F.col("id").alias("gid"), F.col("line_id").alias("water_gid"), "distance")


def _within(a: str, b: str, distance: float) -> Column:
    """Whether two polygon geometries come within `distance` of each other."""
    corner_a, corner_b = G.vertices(a)[0], G.vertices(b)[0]
    near_edges = F.exists(G.segments(a), lambda s: F.exists(G.segments(b), lambda t: G.segment_distance(s, t) <= distance))
    held = G.point_in_polygonal(a, corner_b["x"], corner_b["y"]) | G.point_in_polygonal(b, corner_a["x"], corner_a["y"])
    return (F.hypot(corner_a["x"] - corner_b["x"], corner_a["y"] - corner_b["y"]) <= distance) | near_edges | held


def development_areas(spark: SparkSession, base_dir: str, distance: float = 100.0) -> DataFrame:
    """Changed buildings linked into areas by chains of neighbours at most `distance` apart: the smallest gid
    of each area, its numbers of buildings and of renovated ones, and their summed area."""
    changed = changed_buildings(spark, base_dir).where(F.col("geom_wkt").isNotNull())
    buildings = stage(
        changed.groupBy("gid").agg(F.first("geom_wkt").alias("geom_wkt"), F.max(F.col("change_type") == "renovated").alias("renovated")),
        "development-buildings",
    )
    # Equal outlines are neighbours anyway, so each is looked at once.
    outlines = buildings.groupBy("geom_wkt").agg(F.min("gid").alias("first"))
    copies = buildings.join(outlines, "geom_wkt").selectExpr("gid as a", "first as b").where("a != b")
    reach = distance + ROUNDING
    shapes = outlines.select(F.col("first").alias("id"), G.from_wkt_simple("geom_wkt").alias("geom")).where(~G.is_empty("geom"))
    # First corners in one cell of this width are within reach: such buildings are linked in a row, not in pairs.
    cell = F.struct(*[F.floor(G.vertices("geom")[0][c] / (distance / 2**0.5)).alias(c) for c in "xy"])
    shapes = stage(shapes.withColumn("cell", cell), "development-outlines")
    least = shapes.groupBy("cell").agg(F.min("id").alias("b"))
    close = shapes.join(least, "cell").selectExpr("id as a", "b").where("a != b")
    left = shapes.select(F.col("id").alias("a"), F.col("geom").alias("ga"), F.col("cell").alias("ca"), expand_box(G.bbox("geom"), reach).alias("box_a"))
    right = shapes.select(F.col("id").alias("b"), F.col("geom").alias("gb"), F.col("cell").alias("cb"), G.bbox("geom").alias("box_b"))
    near = grid_join(left, right, "box_a", "box_b").where((F.col("ca") < F.col("cb")) & _within("ga", "gb", reach)).select("a", "b")
    links = copies.union(close).union(near)
    areas = connected_components(buildings.select(F.col("gid").alias("id")), links, "development")
    sized = buildings.join(areas.withColumnRenamed("id", "gid"), "gid").withColumn("size", G.area(G.from_wkt_simple("geom_wkt")))
    return sized.groupBy(F.col("component").alias("area_id")).agg(
        F.count("*").alias("n_buildings"), F.count_if("renovated").alias("n_renovated"), F.sum("size").alias("built_area")
    )
