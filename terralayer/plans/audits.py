"""Audits of the city's layers before they enter overlays and joins."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from terralayer.functions import geometry as G
from terralayer.operators.validity import invalid_polygons
from terralayer.session import stage
from terralayer.sources.tables import load, spread


def polygon_validity_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    """Whether each building outline and land-use area keeps the rules for polygons. Text that does not parse, or is
    no polygon, is not valid; NULL stays NULL."""
    outlines = load(spark, base_dir, "footprints").select(F.concat(F.lit("footprints_"), "snap_year").alias("layer"), "gid", "geom_wkt")
    areas = load(spark, base_dir, "land_use").select(F.lit("land_use").alias("layer"), "gid", "geom_wkt")
    rows = spread(outlines.union(areas)).withColumn("geom", G.from_wkt_simple("geom_wkt"))
    closed = F.forall("geom.parts", lambda part: F.forall(part["rings"], lambda r: (F.size(r) > 3) & (r[0]["x"] == r[F.size(r) - 1]["x"]) & (r[0]["y"] == r[F.size(r) - 1]["y"])))
    reads = F.coalesce(F.col("geom.kind").isin("POLYGON", "MULTIPOLYGON") & closed, F.lit(False))
    # Equal texts have one verdict.
    rows = stage(rows.select("layer", "gid", "geom_wkt", F.xxhash64("geom_wkt").alias("id"), reads.alias("reads"), "geom"), "audited-polygons")
    shapes = rows.where("reads and geom_wkt is not null").groupBy("id").agg(F.first("geom").alias("geom"))
    broken = invalid_polygons(shapes, "audit").withColumn("broken", F.lit(True))
    verdict = F.when(F.col("geom_wkt").isNotNull(), F.col("reads") & F.col("broken").isNull())
    return rows.join(broken, "id", "left").select("layer", "gid", verdict.alias("is_valid"))
