"""Distributed helpers shared by the corpus jobs: durable intermediate tables and running totals."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F


def checkpoint_folder(spark: SparkSession) -> str:
    """The session's `spark.checkpoint.dir`, which all executors share; a local session that names none
    gets a temporary folder."""
    context = spark.sparkContext
    if context.getCheckpointDir() is None:
        context.setCheckpointDir(spark.conf.get("spark.checkpoint.dir", None) or tempfile.mkdtemp(prefix="corpus-"))
    return context.getCheckpointDir()


def durable(rows: DataFrame) -> DataFrame:
    """`rows` written to the checkpoint folder and read from there, so they are worked out once and
    survive lost executors."""
    checkpoint_folder(rows.sparkSession)
    return rows.checkpoint()


def running_totals(rows: DataFrame, order_by: list[Column], values: dict[str, str]) -> DataFrame:
    """`rows` with, for each `new: column` of `values`, the column's sum over all rows before it.

    Rows are range-partitioned by the order, summed within each partition and shifted by the totals of
    the partitions before it. One frequent key spreads over many partitions."""
    ordered = durable(
        rows.repartitionByRange(*order_by).withColumn("_part", F.spark_partition_id())
    )
    so_far = (Window.unboundedPreceding, -1)
    by_order = Window.orderBy("_part").rowsBetween(*so_far)
    inside = Window.partitionBy("_part").orderBy(*order_by).rowsBetween(*so_far)
    by_part = ordered.groupBy("_part").agg(*[F.sum(column).alias(f"_{new}") for new, column in values.items()])
    # One row for each partition.
    shifts = by_part.select(
        "_part",
        *[F.coalesce(F.sum(f"_{new}").over(by_order), F.lit(0)).alias(f"_{new}") for new in values],
    )
    return (
        ordered.withColumns({new: F.coalesce(F.sum(column).over(inside), F.lit(0)) for new, column in values.items()})
        .join(F.broadcast(shifts), "_part")
        .withColumns({new: F.col(new) + F.col(f"_{new}") for new in values})
        .drop("_part", *[f"_{new}" for new in values])
    )


def stage_folder(spark: SparkSession, job: str) -> str:
    """A folder for one run's tables, in the shared checkpoint folder."""
    return f"{checkpoint_folder(spark)}/{job}-{uuid.uuid4().hex}"


def stored(rows: DataFrame, name: str) -> DataFrame:
    """Like `durable`, as a compressed Parquet table: for rows that carry text."""
    path = stage_folder(rows.sparkSession, name)
    rows.write.option("compression", "zstd").parquet(path)
    return rows.sparkSession.read.parquet(path)


def packed(documents: DataFrame) -> DataFrame:
    """`documents` as (doc_id, text, _rest), so that no other column can clash with a name a job adds."""
    rest = [F.col(f"`{c}`").alias(c) for c in documents.columns if c not in ("doc_id", "text")]
    return documents.select("doc_id", "text", F.struct(F.lit(0).alias("_"), *rest).alias("_rest"))


def unpacked(rows: DataFrame, columns: list[str]) -> DataFrame:
    """Undo `packed`: these columns in their order."""
    return rows.select(*[F.col(c) if c in ("doc_id", "text") else F.col("_rest")[c].alias(c) for c in columns])
