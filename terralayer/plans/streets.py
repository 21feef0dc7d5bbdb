"""Street network and route jobs: coordinate-system audit and labelling, conversion to the Berlin
Soldner metric system, lengths, routes built from waypoints and the street nodes near each route.

Streets and nodes arrive partly unlabelled (SRID 0) though written in WGS 84 degrees; labelling
moves no coordinate. Conversion runs per vertex as native expressions (``terralayer.functions.crs``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from terralayer.functions import geometry as G
from terralayer.functions.crs import SOLDNER_BERLIN, WGS84, transform_geometry, wgs84_to_soldner
from terralayer.operators.buffers import buffer
from terralayer.operators.spatial_join import box_of, grid_join
from terralayer.session import materialize
from terralayer.sources.layers import layer, point_xy
from terralayer.sources.tables import load

STREET_ATTRS = ["gid", "link_id", "st_name", "ref_in_id", "nref_in_id", "func_class", "speed_cat",
                "fr_speed_l", "to_speed_l", "dir_travel"]


def _streets(spark, base_dir):
    return layer(spark, base_dir, "streets")


def total_street_length(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sum of planar lengths of all street geometries in their own units (degrees)."""
    return _streets(spark, base_dir).agg(F.sum(G.length("geom")).alias("total_length"))


def street_srid_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    """Coordinate systems in use on the street layer with link counts; a NULL geometry has none."""
    s = load(spark, base_dir, "streets")
    system = F.when(F.col("geom_wkt").isNotNull(), F.col("srid"))
    return s.groupBy(system.alias("srid")).agg(F.count(F.lit(1)).alias("n_links"))


def backfill_srid(df: DataFrame, srid: int = WGS84, wkt_col: str = "geom_wkt", srid_col: str = "srid") -> DataFrame:
    """Label rows with SRID 0 and a geometry as ``srid``; coordinates and text are untouched."""
    return df.withColumn(
        srid_col,
        F.when((F.col(srid_col) == 0) & F.col(wkt_col).isNotNull(), F.lit(srid)).otherwise(F.col(srid_col)),
    )


def street_srid_backfill(spark: SparkSession, base_dir: str) -> DataFrame:
    """The street table with unlabelled geometries labelled WGS 84, rewritten as a new table."""
    s = backfill_srid(load(spark, base_dir, "streets"))
    return materialize(s.select(*STREET_ATTRS, "geom_wkt", "srid"), "streets_labelled")


def _reprojected(spark, base_dir):
    s = backfill_srid(load(spark, base_dir, "streets"))
    g = transform_geometry(G.from_wkt_simple("geom_wkt", "srid"), SOLDNER_BERLIN)
    return s.select(*STREET_ATTRS, g.alias("geom"))


def streets_reprojected(spark: SparkSession, base_dir: str) -> DataFrame:
    """Streets converted to EPSG 3068, attributes kept, stored as a new table."""
    r = _reprojected(spark, base_dir).select(
        *STREET_ATTRS, G.to_wkt_simple("geom").alias("geom_wkt"), F.lit(SOLDNER_BERLIN).alias("srid")
    )
    return materialize(r, "streets_reprojected")


def street_length_by_class(spark: SparkSession, base_dir: str) -> DataFrame:
    """Links and metres of street per functional class, measured in EPSG 3068."""
    r = _reprojected(spark, base_dir)
    return r.groupBy("func_class").agg(
        F.count(F.lit(1)).alias("n_links"),
        F.coalesce(F.sum(G.length("geom")), F.lit(0.0)).alias("length_m"),
    )


def check_geometry(df: DataFrame, col: str, kind: str, srid: int) -> DataFrame:
    """Fail the job on any non-NULL geometry in ``col`` that is not ``kind`` in ``srid``."""
    g = F.col(col)
    ok = g.isNull() | ((g["kind"] == kind) & (g["srid"] == srid))
    return df.withColumn(col, F.when(ok, g).otherwise(
        F.raise_error(F.lit(f"{col} must be {kind} in SRID {srid}"))))


def waypoint_points(spark: SparkSession, base_dir: str) -> DataFrame:
    """Waypoints as WGS 84 POINT geometries with id = point_id, checked against that declaration."""
    w = load(spark, base_dir, "waypoints")
    pts = w.select(F.col("point_id"), "route_id", G.make_point("lon", "lat", WGS84).alias("geom"))
    return check_geometry(pts, "geom", "POINT", WGS84)


def waypoint_load_reproject(spark: SparkSession, base_dir: str) -> DataFrame:
    """Waypoints converted to EPSG 3068 (the column is retyped and re-checked)."""
    pts = waypoint_points(spark, base_dir)
    pts = check_geometry(pts.withColumn("geom", transform_geometry("geom", SOLDNER_BERLIN)), "geom", "POINT",
                         SOLDNER_BERLIN)
    x, y = point_xy("geom")
    return pts.select("point_id", "route_id", x.alias("x"), y.alias("y"), F.col("geom.srid").alias("srid"))


def waypoint_routes(spark: SparkSession, base_dir: str) -> DataFrame:
    """One LINESTRING per route through its waypoints in point_id order (NULL under two points)."""
    w = load(spark, base_dir, "waypoints")
    grouped = w.groupBy("route_id").agg(
        F.count(F.lit(1)).alias("n_points"),
        F.array_sort(F.collect_list(F.struct("point_id", "lon", "lat"))).alias("pts"),
    )
    pts = F.transform(F.col("pts"), lambda p: G.point(p["lon"], p["lat"]))
    line = G.make_line(pts, WGS84)
    return grouped.select(
        "route_id", "n_points",
        F.when(F.col("n_points") >= 2, G.to_wkt_simple(line)).alias("route_wkt"),
        F.when(F.col("n_points") >= 2, G.length(line)).alias("length_deg"),
    )


def route_segments(spark: SparkSession, base_dir: str) -> DataFrame:
    """Consecutive waypoint pairs of each route, converted to EPSG 3068: route_id, ax, ay, bx, by.

    The route line is never assembled: each segment is its own row, so a very long route spreads
    over many tasks.
    """
    w = load(spark, base_dir, "waypoints")
    c = wgs84_to_soldner(F.col("lon"), F.col("lat"))
    w = w.select("route_id", "point_id", c.alias("c"))
    order = Window.partitionBy("route_id").orderBy("point_id")
    seg = w.select(
        "route_id", F.col("c.x").alias("ax"), F.col("c.y").alias("ay"),
        F.lead("c").over(order).alias("n"),
    ).where(F.col("n").isNotNull())
    return seg.select("route_id", "ax", "ay", F.col("n.x").alias("bx"), F.col("n.y").alias("by"))


def route_corridor_nodes(spark: SparkSession, base_dir: str, distance: float = 200.0) -> DataFrame:
    """Street nodes strictly within ``distance`` metres of each route line (in EPSG 3068), with the
    nodes' original text. Node coordinate systems are backfilled from 0 to WGS 84 first."""
    nodes = backfill_srid(load(spark, base_dir, "street_nodes"))
    nodes = materialize(nodes, "street_nodes_labelled")
    g = transform_geometry(G.from_wkt_simple("geom_wkt", "srid"), SOLDNER_BERLIN)
    n = nodes.select("gid", "geom_wkt", g.alias("g")).where(F.col("g").isNotNull())
    x, y = point_xy("g")
    n = n.select("gid", "geom_wkt", x.alias("nx"), y.alias("ny"))
    n = n.withColumn("n_box", box_of(F.col("nx"), F.col("ny"), F.col("nx"), F.col("ny")))
    seg = route_segments(spark, base_dir)
    seg = seg.withColumn(
        "s_box",
        box_of(F.least("ax", "bx") - distance, F.least("ay", "by") - distance,
               F.greatest("ax", "bx") + distance, F.greatest("ay", "by") + distance),
    )
    pairs = grid_join(seg, n, "s_box", "n_box")
    s = F.struct(F.col("ax").alias("ax"), F.col("ay").alias("ay"), F.col("bx").alias("bx"), F.col("by").alias("by"))
    near = pairs.where(G.point_segment_distance(F.col("nx"), F.col("ny"), s) < distance)
    return near.select("route_id", "gid", "geom_wkt").distinct()


def route_corridors(spark: SparkSession, base_dir: str, distance: float = 200.0) -> DataFrame:
    """The corridor of `distance` metres round each route as one area in EPSG 3068, with round ends and corners.
    Stretches passed twice count once, and places that a route encloses but does not come near are holes. A
    route with fewer than two points has no corridor."""
    at = wgs84_to_soldner(F.col("lon"), F.col("lat"))
    points = load(spark, base_dir, "waypoints").select("route_id", F.struct("point_id", at.alias("at")).alias("stop"))
    routes = points.groupBy("route_id").agg(F.array_sort(F.collect_list("stop")).alias("stops"))
    line = G.make_line(F.transform("stops", lambda stop: G.point(stop["at"]["x"], stop["at"]["y"])), SOLDNER_BERLIN)
    lines = routes.where(F.size("stops") > 1).select(F.col("route_id").alias("id"), line.alias("geom"))
    corridors = buffer(lines, distance, name="route-corridors").withColumnRenamed("id", "route_id")
    return routes.select("route_id").join(corridors, "route_id", "left").select("route_id", "geom_wkt", "area", F.lit(SOLDNER_BERLIN).alias("srid"))
