"""Mix sources to target weights by weighted sampling without replacement.

Every source gets a word budget. Whole passes over a source come first; what is left of its budget goes
to the documents with the smallest exponential keys, -ln(u) / quality (Efraimidis and Spirakis), where u
is a hash of the document's id, so a rerun draws the same mix. Running totals over (source, key) turn the
order into budgets without gathering a source in one task. The document on the edge of the budget is
taken up to it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from terralayer.llm.tables import durable, running_totals
from terralayer.sources.tables import load

#: Weights of the sources in code-point order, repeated as often as needed.
SOURCE_WEIGHTS = (5, 2, 1)
MOST_PASSES = 3
#: Sources up to this many are broadcast; beyond it they are joined by shuffling.
BROADCAST_SOURCES = 200_000
_WORD = r"[^\x20\x09-\x0D]+"
_SYMBOL = r"[#*$%&|<>]"


def _sampling_key(doc_id: Column, quality: Column, seed: int) -> Column:
    uniform = (F.shiftrightunsigned(F.xxhash64(F.lit(seed), doc_id), 11) + 0.5) / float(1 << 53)
    return -F.log(uniform) / quality


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = SOURCE_WEIGHTS,
                   most_passes: int = MOST_PASSES) -> DataFrame:
    """`sizes` (source, source_size; null last) with each source's `target` and the words `before` it.

    Targets share the sum of all sizes by weight. None exceeds `most_passes` times its source; the
    excess goes to the others by weight. That is a common level: target = min(cap, level * weight). With
    sources ordered by cap / weight, the level follows from the totals before each of them."""
    ranked = running_totals(
        sizes.withColumn("one", F.lit(1)), [F.col("source").asc_nulls_last()], {"rank": "one", "before": "source_size"}
    )
    cycle = F.array(*[F.lit(float(w)) for w in weights])
    ranked = ranked.withColumn("weight", F.get(cycle, (F.col("rank") % len(weights)).cast("int"))).withColumn(
        "cap", F.col("source_size") * float(most_passes)
    )
    levels = running_totals(
        ranked.withColumn("full_at", F.col("cap") / F.col("weight")),
        [F.col("full_at"), F.col("source").asc_nulls_last()],
        {"capped": "cap", "spent": "weight"},
    )
    sums = ranked.agg(F.sum("source_size").alias("all_words"), F.sum("weight").alias("all_weight"))
    level = (F.col("all_words") - F.col("capped")) / (F.col("all_weight") - F.col("spent"))
    found = (
        levels.crossJoin(F.broadcast(sums)).withColumn("level", level).where("level <= full_at")
        .agg(F.coalesce(F.max("level"), F.lit(0.0)).alias("level"))
    )
    return ranked.crossJoin(F.broadcast(found)).select(
        "source", "source_size", "before", F.least("cap", F.col("level") * F.col("weight")).alias("target")
    )


def mix_sources(documents: DataFrame, weights: tuple[int, ...] = SOURCE_WEIGHTS,
                most_passes: int = MOST_PASSES, seed: int = 1) -> DataFrame:
    """One row per document: `size` in words, its source's `source_size` and `target`, and `taken`, the
    words the mix takes from it with every repeat counted.

    Documents with many symbol characters per word are drawn later. Null and empty texts have size 0 and
    nothing is taken. A null source is a source of its own. Repeated rows are drawn one by one."""
    symbols = F.regexp_count("text", F.lit(_SYMBOL))
    rows = durable(
        documents.select(
            "doc_id", "source",
            F.coalesce(F.regexp_count("text", F.lit(_WORD)), F.lit(0)).cast("long").alias("size"),
            symbols.alias("symbols"),
        )
    )
    quality = F.greatest(F.lit(0.05), 1 - F.coalesce("symbols", F.lit(0)) / F.greatest("size", F.lit(1)))
    keyed = rows.select("doc_id", "source", "size", _sampling_key(F.col("doc_id"), quality, seed).alias("key"))
    ordered = running_totals(
        keyed, [F.col("source").asc_nulls_last(), F.col("key"), F.col("doc_id"), F.col("size")], {"drawn": "size"}
    )
    targets = durable(
        source_targets(rows.groupBy("source").agg(F.sum("size").alias("source_size")), weights, most_passes)
        .withColumnRenamed("source", "of")
    )
    if targets.count() <= BROADCAST_SOURCES:
        targets = F.broadcast(targets)
    passes = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size") + 1e-9)).otherwise(0)
    rest = F.round(F.col("target") - passes * F.col("source_size")) - (F.col("drawn") - F.col("before"))
    return ordered.join(targets, F.col("source").eqNullSafe(F.col("of"))).select(
        "doc_id", "size", "source_size", "target",
        (passes * F.col("size") + F.greatest(F.lit(0), F.least(F.col("size"), rest))).cast("long").alias("taken"),
        "source",
    )


def source_mix(spark: SparkSession, base_dir: str) -> DataFrame:
    """The mix of all documents."""
    return mix_sources(load(spark, base_dir, "documents"))


def draw_mix(spark: SparkSession, documents: DataFrame, base_dir: str) -> DataFrame:
    """The documents the mix takes words from, with `mix_size`, `mix_target` and `mix_taken` beside their columns.

    Repeated ids are added up. Columns that already have these names are replaced."""
    taken = mix_sources(documents).where("taken > 0").groupBy("doc_id").agg(
        F.sum("size").alias("mix_size"), F.max("target").alias("mix_target"), F.sum("taken").alias("mix_taken")
    )
    return documents.drop("mix_size", "mix_target", "mix_taken").join(taken, "doc_id")
