"""Edge cases of parsing and storage: numbers run together, repeated line ends and vertices, versions."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from terralayer.functions.geometry import canonical_polygonal
from terralayer.plans import shapes
from terralayer.session import materialize, read_table
from terralayer.sources.wkt import ingest_column, parse_wkt
from conftest import write_table


@pytest.mark.parametrize("text", ["POINT(1.5.3)", "POINT(1.5-2)"])
def test_numbers_need_a_separator(text):
    assert parse_wkt(text)["error"]


def test_repeated_closing_vertex_does_not_matter(spark):
    rows = [("POLYGON((0 0,4 0,4 4,0 0))",), ("POLYGON((0 0,4 0,4 4,0 0,0 0))",)]
    parsed = spark.createDataFrame(rows, "wkt string").select(ingest_column(F.col("wkt"), F.lit(0))["geom"].alias("g"))
    assert parsed.select(canonical_polygonal(F.col("g")).cast("string")).distinct().count() == 1


def test_pair_of_points_with_and_without_height_parses(spark, scratch):
    folder = f"{scratch}/mixed-heights"
    rows = [(1, "a", "POINTZ(1 2 3)", 0, 2), (2, "b", "POINT(4 5)", 0, None)]
    write_table(spark, folder, "shapes", rows, "id long, name string, wkt string, srid int, pair_with long")
    row = shapes.collect_pairs(spark, folder).first()
    assert row.kind == "MULTIPOINT" and not parse_wkt(row.geom_wkt)["error"], row


def test_earlier_results_stay_readable(spark):
    first = materialize(spark.range(3), "versions_test")
    materialize(spark.range(5), "versions_test")
    assert first.count() == 3
    assert read_table(spark, "versions_test").count() == 5
