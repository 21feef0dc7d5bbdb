"""Connected components of a graph given as links, as Spark joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from terralayer.llm.tables import durable


def smallest_in_component(links: DataFrame) -> DataFrame:
    """(doc_id, class_id) for every end of the links (a, b): the least id of its component.

    Every node takes the least label around it, then the label of its label, so a chain of n nodes needs
    about log n rounds and a star two."""
    both = durable(links.union(links.selectExpr("b as a", "a as b")).distinct())
    labels = durable(both.groupBy(F.col("a").alias("doc_id")).agg(F.least("a", F.min("b")).alias("class_id")))
    while True:
        around = both.join(labels.selectExpr("doc_id as b", "class_id as near"), "b").groupBy("a").agg(
            F.min("near").alias("near")
        )
        lower = labels.join(around.withColumnRenamed("a", "doc_id"), "doc_id").select(
            "doc_id", F.least("class_id", "near").alias("class_id"), F.col("class_id").alias("was")
        )
        beyond = labels.selectExpr("doc_id as class_id", "class_id as further")
        labels = durable(
            lower.join(beyond, "class_id").select("doc_id", F.least("class_id", "further").alias("class_id"), "was")
        )
        if labels.where("class_id < was").isEmpty():
            return labels.select("doc_id", "class_id")
        labels = labels.select("doc_id", "class_id")
