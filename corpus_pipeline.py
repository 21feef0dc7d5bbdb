"""Corpus pipeline: from raw documents to the training mix, one stored table a stage."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from terralayer.llm import decontamination, line_dedup, mixing, near_duplicates, quality
from terralayer.llm.tables import stage_folder
from terralayer.sources.tables import load

#: Each stage takes (spark, documents, base_dir) and returns the documents that go on. All but the last
#: keep the columns of `documents`.
STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("quality_rules", quality.keep_good_documents),
    ("line_dedup", line_dedup.keep_first_lines),
    ("near_duplicates", near_duplicates.keep_one_of_each_class),
    ("decontamination", decontamination.drop_contaminated),
    ("source_mix", mixing.draw_mix),
]


def run(spark: SparkSession, base_dir: str) -> DataFrame:
    """Take the documents table through every stage. Each result is written as Parquet to a new folder
    of this run and read back, so a lost executor repeats one stage at most."""
    folder = stage_folder(spark, "corpus-pipeline")
    documents = load(spark, base_dir, "documents")
    for name, stage in STAGES:
        stage(spark, documents, base_dir).write.parquet(f"{folder}/{name}")
        documents = spark.read.parquet(f"{folder}/{name}")
    return documents
