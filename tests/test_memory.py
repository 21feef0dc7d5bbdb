"""Joins whose sides must not be gathered on one machine."""

from __future__ import annotations

from terralayer.functions import geometry as G
from terralayer.operators.containment import containing_polygons
from terralayer.plans.shapes import shape_pairs


def plan_of(rows) -> str:
    return rows._jdf.queryExecution().executedPlan().toString()


def test_pairs_of_shapes_are_joined_without_a_broadcast(spark, sf001):
    assert "Broadcast" not in plan_of(shape_pairs(spark, sf001))


def test_edges_of_polygons_meet_points_without_a_broadcast(spark):
    points = spark.range(3).selectExpr("CAST(id AS double) AS x", "0.5D AS y")
    polygons = spark.range(3).selectExpr("id AS poly", "'POLYGON((0 0,4 0,4 4,0 0))' AS wkt").select("poly", G.from_wkt_simple("wkt").alias("geom"))
    assert "Broadcast" not in plan_of(containing_polygons(points, polygons))
