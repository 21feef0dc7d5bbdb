"""Feature layers: the city tables with their WKT decoded into the geometry struct.

All city layers hold straight-edged 2-D kinds, so decoding is native (``from_wkt_simple``), runs in
the JVM and stays inside whole-stage code generation. Only the columns a job asks for are read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from terralayer.functions import geometry as G
from terralayer.sources.tables import load


def layer(spark: SparkSession, base_dir: str, name: str, wkt_col: str = "geom_wkt",
          srid_col: str = "srid", geom_col: str = "geom") -> DataFrame:
    """Table ``name`` with an added geometry column ``geom_col`` decoded from ``wkt_col``."""
    df = load(spark, base_dir, name)
    return df.withColumn(geom_col, G.from_wkt_simple(F.col(wkt_col), F.col(srid_col)))


def footprints(spark: SparkSession, base_dir: str, year: int | None = None) -> DataFrame:
    df = load(spark, base_dir, "footprints")
    if year is not None:
        df = df.where(F.col("snap_year") == year)
    return df.withColumn("geom", G.from_wkt_simple("geom_wkt", "srid"))


def poi_points(spark: SparkSession, base_dir: str, year: int | None = None) -> DataFrame:
    df = load(spark, base_dir, "poi_points")
    if year is not None:
        df = df.where(F.col("snap_year") == year)
    return df.withColumn("geom", G.from_wkt_simple("geom_wkt", "srid"))


def point_xy(geom) -> tuple:
    """(x, y) columns of a POINT geometry's single vertex."""
    g = F.col(geom) if isinstance(geom, str) else geom
    p = F.get(F.get(F.get(g["parts"], 0)["rings"], 0), 0)
    return p["x"], p["y"]
