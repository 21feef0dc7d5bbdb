"""Merge overlapping and adjoining areas into connected pieces, for any number of areas at once."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from terralayer.functions import geometry as G
from terralayer.functions.rings import to_wkt
from terralayer.functions.slices import map_rows
from terralayer.operators.arrangement import ENDS, KEY, cover_pieces, cut_edges, on_grid, shape_edges, step_scale
from terralayer.operators.components import connected_components
from terralayer.operators.overlay import area_term, overlay
from terralayer.session import stage


@F.arrow_udf(T.StringType())
def _area_text(edges: pa.Array, scale: pa.Array) -> pa.Array:
    return map_rows(lambda found, step: to_wkt([tuple(edge[end] for end in ENDS) for edge in found], [], [], step), pa.string(), edges, scale)


def simple_areas(areas: DataFrame, name: str = "simple") -> DataFrame:
    """(id, geom) of each geometry of `areas` (id, geom), as polygons whose rings neither cross nor overlap.
    Geometries without an area are left out."""
    shapes = areas.select(F.col("id").alias("grp"), F.lit(0).alias("role"), F.lit(0).alias("shape"), "geom")
    plain = overlay(shapes, "union", name).where("area > 0")
    return plain.select(F.col("grp").alias("id"), G.from_wkt_simple("geom_wkt").alias("geom"))


def dissolve(areas: DataFrame, name: str = "dissolve") -> DataFrame:
    """(kind, min_id, n_areas, area, geom_wkt) of each connected piece covered by areas of one kind.

    `areas` has id (unique), kind and geom. Areas that overlap or share a stretch of border form one piece; those
    that meet only at points stay apart. `n_areas` counts the areas that cover part of the piece, `min_id` is
    their smallest id. A piece must fit in one row; the areas of a kind may be any number."""
    simple = stage(simple_areas(areas, f"{name}-simple").join(areas.select("id", "kind"), "id"), f"{name}-areas")
    raw = shape_edges(simple.select(F.col("kind").alias("grp"), F.lit(0).alias("role"), F.col("id").alias("shape"), "geom"))
    # One scale for all kinds, so that pieces of different kinds share their borders.
    scale = raw.agg(step_scale(F.max(F.greatest(*[F.abs(end) for end in ENDS])))).first()[0]
    if scale is None:
        return areas.select("kind", F.col("id").alias("min_id"), F.lit(0).cast("long").alias("n_areas"), F.lit(0.0).alias("area"), F.lit("").alias("geom_wkt")).limit(0)
    pieces = stage(cut_edges(on_grid(raw, F.lit(scale))), f"{name}-pieces")
    covered = stage(cover_pieces(pieces).where("left or right"), f"{name}-covered")

    # All polygons on either side of a stretch of border belong together.
    borders = covered.groupBy(KEY).agg(F.min("poly").alias("first"), F.max("left").alias("left"), F.max("right").alias("right"))
    links = covered.join(borders.select(*KEY, "first"), KEY).selectExpr("poly as a", "first as b")
    members = simple.select("id", "kind", F.posexplode("geom.parts").alias("at", "part"))
    polygons = members.select("kind", F.col("id").alias("area_id"), F.xxhash64(F.lit(0), "id", "at").alias("id"))
    pieces_of = stage(connected_components(polygons, links, name), f"{name}-components")

    outline = borders.where("left != right").join(pieces_of.withColumnRenamed("id", "first"), "first")
    turned = F.struct(*[F.when(F.col("left"), F.col(a)).otherwise(F.col(b)).alias(a) for a, b in zip(ENDS, ["x2", "y2", "x1", "y1"], strict=True)])
    drawn = outline.select("component", turned.alias("edge")).select("component", "edge", "edge.*").groupBy("component").agg(
        F.collect_list("edge").alias("edges"), (F.sum(area_term()) / scale / scale).alias("area")
    )
    counts = polygons.join(pieces_of, "id").groupBy("component").agg(
        F.first("kind").alias("kind"), F.min("area_id").alias("min_id"), F.countDistinct("area_id").alias("n_areas")
    )
    return drawn.join(counts, "component").select("kind", "min_id", "n_areas", "area", _area_text("edges", F.lit(scale)).alias("geom_wkt"))
