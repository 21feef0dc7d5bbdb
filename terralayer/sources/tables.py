"""Table scans: every input table is one Parquet dataset named after the table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def load(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read every row and column of table ``name`` under ``base_dir``.

    Column pruning and filter pushdown reach the Parquet scan because callers only ``select`` and
    ``where`` on the returned DataFrame.
    """
    return spark.read.parquet(f"{base_dir.rstrip('/')}/{name}.parquet")


def table_scan(spark: SparkSession, base_dir: str, name: str = "matches") -> DataFrame:
    """``SELECT * FROM name``."""
    return load(spark, base_dir, name)


def spread(df: DataFrame) -> DataFrame:
    """``df`` spread round-robin over the cluster's default parallelism when its scan yields fewer
    partitions than that (a small or unsplittable file), so CPU-heavy per-row work that follows is
    not left to a few tasks. A scan that is already wide enough is returned as it is, with no
    shuffle added."""
    n = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(n) if df.rdd.getNumPartitions() < n else df
