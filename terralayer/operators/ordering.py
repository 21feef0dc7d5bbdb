"""Consecutive ids in a global order without a single-partition window.

``row_number()`` over an unpartitioned window moves every row into one task. Instead the rows are
range-partitioned by the order (Spark samples the keys, so a hot key does not make one partition
hold everything), each row takes its index inside its partition, per-partition counts are summed
into offsets, and the offsets (one row per partition, a bound known in advance) are broadcast back.
The ordered rows are written once before counting so that both uses see the same partitioning.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from terralayer.session import materialize

_LOCAL_BITS = 33


def assign_ids(df: DataFrame, order_by: list, id_col: str = "id", start: int = 1,
               table_name: str = "ordered_rows") -> DataFrame:
    """``df`` with ``id_col`` numbering rows from ``start`` in ``order_by`` order, without gaps.

    ``order_by`` must be a total order for the numbering to be deterministic.
    """
    ordered = df.orderBy(*order_by)
    mid = F.monotonically_increasing_id()
    staged = materialize(
        ordered.withColumn("_part", F.spark_partition_id()).withColumn("_pos", mid), table_name
    )
    local = F.col("_pos").bitwiseAND(F.lit((1 << _LOCAL_BITS) - 1))
    counts = staged.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    # One row per partition of the ordered data: its size is the partition count, not the data.
    offsets = counts.withColumn(
        "_off", F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1))
    ).select("_part", F.coalesce("_off", F.lit(0)).alias("_off"))
    return (
        staged.join(F.broadcast(offsets), "_part")
        .withColumn(id_col, (F.col("_off") + local + start).cast("long"))
        .drop("_part", "_pos", "_off")
    )
