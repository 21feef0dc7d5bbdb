"""Driving along the street network."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from terralayer.functions import geometry as G
from terralayer.functions.geodesy import vincenty_distance
from terralayer.operators.nearest_line import nearest_line
from terralayer.operators.shortest_paths import shortest_distances
from terralayer.operators.spatial_join import box_of, grid_join
from terralayer.session import stage
from terralayer.sources.layers import layer, point_xy
from terralayer.sources.tables import load, spread

#: A degree of latitude has at least this many metres.
METRES_A_DEGREE = 110_500.0


def _driven_links(streets: DataFrame) -> DataFrame:
    """(a, b, length) for each allowed direction of each street, in geodesic metres."""
    edges = streets.select("gid", F.explode(G.segments("geom")).alias("s"))
    metres = vincenty_distance(F.col("s.ax"), F.col("s.ay"), F.col("s.bx"), F.col("s.by"))
    lengths = edges.groupBy("gid").agg(F.sum(metres).alias("length"))
    ways = F.array(
        F.when(F.col("dir_travel").isin("B", "F"), F.struct(F.col("ref_in_id").alias("a"), F.col("nref_in_id").alias("b"))),
        F.when(F.col("dir_travel").isin("B", "T"), F.struct(F.col("nref_in_id").alias("a"), F.col("ref_in_id").alias("b"))),
    )
    driven = streets.select("gid", F.explode(ways).alias("way")).where("way is not null")
    return driven.join(lengths, "gid").select("way.*", "length")


def _flat(x: Column, y: Column, squeeze: float) -> Column:
    """A place as a line of no length, degrees of longitude shortened to about those of latitude."""
    place = G.point(x * squeeze, y)
    return G.make_line(F.array(place, place))


def nearest_junctions(places: DataFrame, junctions: DataFrame) -> DataFrame:
    """(id, node) of the junction (node, x, y) nearest to each place (id, x, y) on the ellipsoid, the smallest node of
    equally near ones. The nearest one on a flat map bounds the search."""
    middle = junctions.agg(F.avg(F.cos(F.radians("y")))).first()[0] or 1.0
    flat = nearest_line(
        places.select("id", _flat(F.col("x"), F.col("y"), middle).alias("geom")),
        junctions.select(F.col("node").alias("line_id"), _flat(F.col("x"), F.col("y"), middle).alias("geom")), "junctions",
    )
    found = flat.join(places, "id").join(junctions.select(F.col("node").alias("line_id"), F.col("x").alias("nx"), F.col("y").alias("ny")), "line_id")
    reach = vincenty_distance(F.col("x"), F.col("y"), F.col("nx"), F.col("ny")) / METRES_A_DEGREE * 1.01 + 1e-9
    wide = reach / F.greatest(F.cos(F.radians(F.abs("y") + reach)), F.lit(0.01))
    bounded = found.select("id", "x", "y", reach.alias("reach"), wide.alias("wide"))
    x, y = F.col("x"), F.col("y")
    boxed = bounded.withColumn("box", box_of(x - F.col("wide"), y - F.col("reach"), x + F.col("wide"), y + F.col("reach")))
    others = junctions.select("node", F.col("x").alias("nx"), F.col("y").alias("ny")).withColumn("n_box", box_of(F.col("nx"), F.col("ny"), F.col("nx"), F.col("ny")))
    met = grid_join(boxed, others, "box", "n_box")
    metres = vincenty_distance(F.col("x"), F.col("y"), F.col("nx"), F.col("ny"))
    best = met.select("id", F.struct(metres.alias("metres"), "node").alias("to")).groupBy("id").agg(F.min("to").alias("to"))
    return best.select("id", "to.node")


def street_distance_from_routes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Shortest driving distance in metres from the nearest route point to every street junction, one-way streets
    kept; 0 at the junctions nearest to route points, NULL where no way leads."""
    streets = spread(layer(spark, base_dir, "streets")).where("nref_in_id is not null and geom is not null")
    links = stage(_driven_links(streets), "driven-links")
    nodes = stage(layer(spark, base_dir, "street_nodes").select("gid", "node_id", *[c.alias(n) for c, n in zip(point_xy("geom"), "xy", strict=True)]), "junctions")
    junctions = nodes.where("x is not null").groupBy(F.col("node_id").alias("node")).agg(F.min(F.struct("x", "y")).alias("p")).select("node", "p.*")
    stops = load(spark, base_dir, "waypoints").select(F.col("point_id").alias("id"), F.col("lon").alias("x"), F.col("lat").alias("y"))
    starts = nearest_junctions(stops, junctions).select("node")
    # Junctions that the node table lacks still join their links; they lie at no known place.
    ends = links.select(F.explode(F.array("a", "b")).alias("node")).union(junctions.select("node")).distinct()
    places = ends.join(junctions, "node", "left").na.fill(0.0, ["x", "y"])
    found = shortest_distances(links, places, starts, "driving")
    return nodes.select("gid", "node_id").join(found.withColumnRenamed("node", "node_id"), "node_id", "left").select(
        "gid", "node_id", F.col("distance").alias("distance_m")
    )
