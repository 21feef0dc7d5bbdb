"""Overlays of the shape table's pairs: what two shapes share, cover together, or hold alone."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from terralayer.operators.overlay import overlay
from terralayer.plans.shapes import shape_pairs


def overlay_pairs(spark: SparkSession, base_dir: str, operation: str) -> DataFrame:
    """(id_a, id_b, geom_wkt, area, length, n_points) of one overlay operation for every pair of shapes."""
    pairs = shape_pairs(spark, base_dir).withColumn("grp", F.struct("id_a", "id_b"))
    both = F.array(F.struct(F.lit(0).alias("role"), F.col("ga").alias("geom")), F.struct(F.lit(1).alias("role"), F.col("gb").alias("geom")))
    shapes = pairs.select("grp", F.inline(both)).withColumn("shape", F.lit(0))
    return overlay(shapes, operation, f"pair-{operation}").select("grp.*", "geom_wkt", "area", "length", "n_points")


def overlay_intersection_pairs(spark: SparkSession, base_dir: str) -> DataFrame:
    """The shared part of each pair that has one: points where lines cross, segments where they overlap, areas
    where polygons do, or a mix."""
    return overlay_pairs(spark, base_dir, "intersection").where(~F.col("geom_wkt").endswith("EMPTY"))


def overlay_union_pairs(spark: SparkSession, base_dir: str) -> DataFrame:
    """Both shapes of each pair dissolved; line parts inside a polygon are absorbed."""
    return overlay_pairs(spark, base_dir, "union").drop("n_points")


def overlay_difference_pairs(spark: SparkSession, base_dir: str) -> DataFrame:
    """The part of each pair's first shape outside the second; EMPTY when nothing is left."""
    return overlay_pairs(spark, base_dir, "difference").drop("n_points")


def overlay_symdiff_pairs(spark: SparkSession, base_dir: str) -> DataFrame:
    """The parts of each pair that lie in exactly one of its shapes."""
    return overlay_pairs(spark, base_dir, "symdiff").drop("length", "n_points")
