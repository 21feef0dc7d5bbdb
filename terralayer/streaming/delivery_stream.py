"""Continuous customer loading from arriving delivery lines (Structured Streaming).

Rows arrive as files in a landing folder, in any order, late or twice. Each micro-batch:

1. appends its raw rows to a durable received table,
2. finds the deliveries whose result they can change: those that got rows, those that follow one of them in their
   feed, and those that now follow another delivery than before, and
3. loads these deliveries again from all their rows received so far, with the same DataFrame logic as the batch load.

So late rows are right (a late line can turn a loaded line into a copy or make a line of the next delivery "known"),
while the work of a micro-batch follows the rows that arrive, not the history of their feeds.

Every load writes folders of its own. The log of loads, written last, tells which load of each delivery counts, so a
micro-batch that stops halfway shows nothing, and one replayed after a restart changes nothing. Progress (which files
were consumed) lives in the checkpoint folder, so a restart neither loses nor repeats input.
"""

from __future__ import annotations

import datetime as _dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from terralayer.plans.deliveries import CUSTOMER_COLUMNS, REPORT_COLUMNS, lines_of, outputs_of, previous_deliveries
from terralayer.session import stage, table_path

RAW_SCHEMA = ("delivery_id string, feed_id long, delivery_date date, received_at timestamp_ntz, "
              "line_no long, line string")


LOADS_SCHEMA = "delivery_id string, previous_delivery_id string, batch long, load string"


def _last_loads(loads: DataFrame) -> DataFrame:
    """(delivery_id, load, loaded_after): the load that counts for each delivery, and the delivery it was compared with."""
    last = F.max(F.struct("batch", "load", "previous_delivery_id")).alias("last")
    return loads.groupBy("delivery_id").agg(last).select("delivery_id", "last.load", F.col("last.previous_delivery_id").alias("loaded_after"))


def _planned(received: DataFrame, batch: DataFrame, last: DataFrame, load: str) -> DataFrame:
    """(delivery_id, previous_delivery_id, load, due) for all deliveries; those that this micro-batch can change are due,
    and get the new load."""
    arrived = batch.select("delivery_id", F.lit(True).alias("arrived")).distinct()
    before = arrived.toDF("previous_delivery_id", "arrived_before")
    known = received.select("delivery_id").distinct().join(previous_deliveries(received), "delivery_id", "left")
    moved = ~F.col("previous_delivery_id").eqNullSafe(F.col("loaded_after"))
    marked = known.join(last, "delivery_id", "left").join(arrived, "delivery_id", "left").join(before, "previous_delivery_id", "left")
    due = marked.withColumn("due", F.coalesce("arrived", "arrived_before", moved))
    return due.select("delivery_id", "previous_delivery_id", F.when(F.col("due"), F.lit(load)).otherwise(F.col("load")).alias("load"), "due")


def process_batch(spark: SparkSession, batch: DataFrame, batch_id: int, run_date: _dt.date, tables: dict) -> None:
    """Fold one micro-batch of received rows into the stored tables."""
    load = f"load-{batch_id}-{uuid.uuid4().hex}"
    batch.write.mode("append").option("compression", "zstd").partitionBy("feed_id").parquet(tables["received"])
    received = spark.read.schema(RAW_SCHEMA).parquet(tables["received"])
    # A replayed micro-batch starts from what was loaded before it.
    last = _last_loads(spark.read.schema(LOADS_SCHEMA).parquet(tables["loads"]).where(F.col("batch") < batch_id))
    plan = stage(_planned(received, batch, last, load), "delivery_plan")
    due = plan.where("due")

    def store(rows: DataFrame, table: str) -> str:
        path = f"{tables[table]}/load={load}"
        rows.write.option("compression", "zstd").parquet(path)
        return path

    lines = spark.read.parquet(store(lines_of(received.join(due, "delivery_id", "left_semi")), "lines"))
    compared = due.select(F.col("previous_delivery_id").alias("delivery_id")).distinct()
    earlier = spark.read.parquet(tables["lines"]).join(plan.join(compared, "delivery_id", "left_semi"), ["delivery_id", "load"], "left_semi")
    out = outputs_of(lines, earlier, due.where("previous_delivery_id is not null").select("delivery_id", "previous_delivery_id"))
    date = F.lit(run_date)
    store(out["customers"].select(*CUSTOMER_COLUMNS), "customers")
    store(out["rejects"].withColumn("run_date", date), "rejects")
    store(out["report"].withColumn("run_date", date), "report")
    due.select("delivery_id", "previous_delivery_id", F.lit(batch_id).cast("long").alias("batch"), "load").write.mode("append").parquet(tables["loads"])


def stream_tables(spark: SparkSession, name: str = "delivery_stream") -> dict:
    base = table_path(spark, name)
    return {k: f"{base}/{k}" for k in ("received", "lines", "customers", "rejects", "report", "loads", "checkpoint")}


def run_delivery_stream(spark: SparkSession, landing: str, name: str = "delivery_stream",
                        available_now: bool = True, max_files_per_trigger: int = 4,
                        run_date: _dt.date | None = None):
    """Start (or resume) the stream over ``landing``. With ``available_now`` it consumes what has
    arrived and stops; otherwise it keeps running and the caller owns the returned query."""
    run_date = run_date or _dt.date.today()
    tables = stream_tables(spark, name)
    spark.createDataFrame([], LOADS_SCHEMA).write.mode("ignore").parquet(tables["loads"])
    source = (
        spark.readStream.schema(RAW_SCHEMA)
        .option("maxFilesPerTrigger", max_files_per_trigger)
        .parquet(landing)
    )
    writer = source.writeStream.foreachBatch(
        lambda df, batch_id: process_batch(spark, df, batch_id, run_date, tables)
    ).option("checkpointLocation", tables["checkpoint"])
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    query = writer.start()
    if available_now:
        query.awaitTermination()
    return query


def _streamed(spark: SparkSession, name: str, table: str, columns: list[str]) -> DataFrame:
    tables = stream_tables(spark, name)
    last = _last_loads(spark.read.schema(LOADS_SCHEMA).parquet(tables["loads"]))
    return spark.read.parquet(tables[table]).join(last, ["delivery_id", "load"], "left_semi").select(*columns)


def streamed_customers(spark: SparkSession, name: str = "delivery_stream") -> DataFrame:
    return _streamed(spark, name, "customers", CUSTOMER_COLUMNS)


def streamed_rejects(spark: SparkSession, name: str = "delivery_stream") -> DataFrame:
    return _streamed(spark, name, "rejects", ["delivery_id", "line_no", "line", "reason"])


def streamed_report(spark: SparkSession, name: str = "delivery_stream") -> DataFrame:
    return _streamed(spark, name, "report", REPORT_COLUMNS)
