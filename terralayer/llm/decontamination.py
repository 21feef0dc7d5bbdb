"""Find and remove benchmark text in training documents.

Benchmark items become windows of 13 words (an item with fewer is one window). Their hashes are broadcast
and met with the hashes of every window of every document; hits are then compared word by word in the
document itself, so a chance collision never counts. All of it is DataFrame work.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from terralayer.llm.tables import durable, packed, unpacked
from terralayer.sources.tables import load

WINDOW_WORDS = 13
#: Benchmark windows up to this many are broadcast (about 100 MB); more are met by shuffling.
BROADCAST_WINDOWS = 1_000_000
#: A document is contaminated when at least one word in this many lies in a benchmark window.
CONTAMINATED_SHARE = 20
_WORD = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"


def words_of(text: str) -> Column:
    """Letters-and-digits words in order, A-Z in lower case; other scripts stay as they are."""
    low = F.translate(F.col(text), string.ascii_uppercase, string.ascii_lowercase)
    return F.regexp_extract_all(F.coalesce(low, F.lit("")), F.lit(_WORD), F.lit(0))


def _window_hashes(word_hashes: Column, length: int) -> Column:
    """(at, length, hash) of every run of `length` words; `at` counts from 1."""
    starts = F.when(F.size(word_hashes) >= length, F.sequence(F.lit(1), F.size(word_hashes) - length + 1))
    return F.transform(
        F.coalesce(starts, F.array().cast("array<int>")),
        lambda at: F.struct(
            at.alias("at"), F.lit(length).alias("length"), F.xxhash64(F.slice(word_hashes, at, length)).alias("hash")
        ),
    )


def _hashed(words: str) -> Column:
    return F.transform(F.col(words), lambda word: F.xxhash64(word))


def benchmark_windows(benchmark: DataFrame) -> DataFrame:
    """(length, hash, window, items) of each distinct window, with the items that hold it."""
    items = benchmark.select("item_id", words_of("text").alias("words")).where("size(words) > 0")
    length = F.least(F.size("words"), F.lit(WINDOW_WORDS))
    starts = F.explode(F.sequence(F.lit(1), F.size("words") - length + 1))
    cut = items.select("item_id", "words", length.alias("length"), starts.alias("at"))
    return (
        cut.select("item_id", "length", F.slice("words", F.col("at"), F.col("length")).alias("window"))
        .groupBy("length", "window")
        .agg(F.collect_set(F.coalesce(F.col("item_id").cast("string"), F.lit(""))).alias("items"))
        .withColumn("hash", F.xxhash64(_hashed("window")))
    )


def benchmark_hits(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """`documents` with `words`, `hits` (at, length, items of every benchmark window found) and `hit_at`,
    the places of all words inside one.

    Null and empty texts have no words and no hits. Rows that share an id are compared each by its own
    text."""
    windows = durable(benchmark_windows(benchmark))
    # At most WINDOW_WORDS different lengths.
    lengths = [row["length"] for row in windows.select("length").distinct().collect()]
    met = F.broadcast(windows) if windows.count() <= BROADCAST_WINDOWS else windows
    hashed = documents.select("doc_id", words_of("text").alias("words")).select("doc_id", _hashed("words").alias("h"))
    runs = F.concat(*[_window_hashes(F.col("h"), n) for n in sorted(lengths)]) if lengths else None
    found = (
        hashed.select("doc_id", F.inline(runs)) if lengths
        else hashed.limit(0).selectExpr("doc_id", "1 as at", "1 as length", "0L as hash")
    )
    by_document = (
        found.join(met, ["length", "hash"])
        .groupBy(F.col("doc_id").alias("_doc"))
        .agg(F.collect_set(F.struct("at", "length", "window", "items")).alias("_met"))
    )
    joined = documents.join(by_document, F.col("doc_id").eqNullSafe(F.col("_doc")), "left")
    same = F.filter("_met", lambda hit: F.slice(F.col("words"), hit["at"], hit["length"]) == hit["window"])
    hits = F.coalesce(same, F.array().cast("array<struct<at:int,length:int,window:array<string>,items:array<string>>>"))
    inside = F.flatten(F.transform("hits", lambda hit: F.sequence(hit["at"], hit["at"] + hit["length"] - 1)))
    return (
        joined.withColumn("words", words_of("text"))
        .withColumn("hits", hits)
        .withColumn("hit_at", F.array_distinct(inside))
        .drop("_doc", "_met")
    )


def is_contaminated() -> Column:
    """Whether enough of a document with `words` and `hit_at` is benchmark text."""
    return (F.size("hit_at") > 0) & (CONTAMINATED_SHARE * F.size("hit_at") >= F.size("words"))


def remove_hit_spans(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """`documents` with every word inside a benchmark window cut from the text; what stood between the
    words stays."""
    words = F.regexp_extract_all("text", F.lit(_WORD), F.lit(0))
    between = F.split("text", _WORD, -1)
    parts = F.transform(
        between,
        lambda gap, i: F.concat(gap, F.when(F.array_contains("hit_at", i + 1), F.lit("")).otherwise(F.coalesce(F.get(words, i), F.lit("")))),
    )
    cleaned = F.when(F.size("hit_at") > 0, F.array_join(parts, "")).otherwise(F.col("text"))
    return unpacked(benchmark_hits(packed(documents), benchmark).withColumn("text", cleaned), documents.columns)


def document_contamination(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per document: its words, those in benchmark windows, the items concerned and the verdict."""
    found = benchmark_hits(
        load(spark, base_dir, "documents").select("doc_id", "text"), load(spark, base_dir, "benchmark")
    )
    items = F.array_sort(F.array_distinct(F.flatten(F.transform("hits", lambda hit: hit["items"]))))
    return found.select(
        "doc_id",
        F.size("words").cast("long").alias("n_words"),
        F.size("hit_at").cast("long").alias("n_hit"),
        F.size(items).cast("long").alias("n_items"),
        F.sha2(F.array_join(items, ","), 256).alias("items_sha256"),
        is_contaminated().alias("contaminated"),
    )


def drop_contaminated(spark: SparkSession, documents: DataFrame, base_dir: str) -> DataFrame:
    """The documents that are not contaminated, columns unchanged."""
    found = benchmark_hits(packed(documents), load(spark, base_dir, "benchmark"))
    return unpacked(found.where(~is_contaminated()), documents.columns)
