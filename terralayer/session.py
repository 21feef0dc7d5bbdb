"""Session-level helpers: where persisted tables live, and a session builder for command-line use."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

TABLE_ROOT_CONF = "spark.terralayer.table.root"


def table_root(spark: SparkSession) -> str:
    """Folder under which materialised tables are written.

    ``spark.terralayer.table.root`` wins when set; otherwise the shared folder the cluster names in
    ``spark.checkpoint.dir`` is used, so that written tables survive the loss of any executor.
    """
    root = spark.conf.get(TABLE_ROOT_CONF, None)
    if not root:
        base = spark.conf.get("spark.checkpoint.dir", None)
        if not base:
            raise RuntimeError(
                "No table root: set spark.terralayer.table.root or spark.checkpoint.dir on the session"
            )
        root = base.rstrip("/") + "/terralayer-tables"
    return root.rstrip("/")


def table_path(spark: SparkSession, name: str) -> str:
    return f"{table_root(spark)}/{name}"


def _write(df: DataFrame, name: str, partition_by) -> str:
    path = f"{table_path(df.sparkSession, name)}/{uuid.uuid4().hex}"
    writer = df.write
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return path


def stage(df: DataFrame, name: str, partition_by=None) -> DataFrame:
    """Store an intermediate result of a job and return the stored rows, so that they are worked out once and
    later stages restart from durable files. ``read_table`` does not see it."""
    return df.sparkSession.read.parquet(_write(df, name, partition_by))


def materialize(df: DataFrame, name: str, partition_by=None) -> DataFrame:
    """Store ``df`` as a new version of the table called ``name`` and return the stored rows.

    Every call writes a folder of its own, so results returned earlier stay readable and jobs that
    run at once do not overwrite each other. ``read_table`` gives the last version. Reading the
    written rows back cuts the lineage: later stages restart from durable files.
    """
    spark = df.sparkSession
    path = _write(df, name, partition_by)
    version = spark.createDataFrame([(path,)], "path string").coalesce(1)
    version.write.mode("append").parquet(f"{table_path(spark, name)}/versions")
    return spark.read.parquet(path)


def read_table(spark: SparkSession, name: str) -> DataFrame:
    """The last stored version of the table called ``name``."""
    versions = spark.read.parquet(f"{table_path(spark, name)}/versions")
    last = versions.select("path", "_metadata.file_modification_time").orderBy(
        F.desc("file_modification_time"), "path"
    ).first()
    return spark.read.parquet(last["path"])


def build_session(master: str = "local[*]", app_name: str = "terralayer") -> SparkSession:
    """A session for command-line runs: adaptive execution on, no web UI."""
    spark = (
        SparkSession.builder.master(master)
        .appName(app_name)
        .config("spark.ui.enabled", "false")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .getOrCreate()
    )
    if not spark.conf.get("spark.checkpoint.dir", None) and not spark.conf.get(TABLE_ROOT_CONF, None):
        raise RuntimeError("Set spark.checkpoint.dir to a shared folder before running jobs")
    return spark
