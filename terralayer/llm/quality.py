"""Quality rules: length and repetition limits, then a likelihood ratio against trusted text.

Words and word pairs are hashed into buckets. One pass counts them over the whole corpus and over all trusted
documents; a second describes each text and scores it by the mean log ratio of its buckets. A document is kept
when it breaks no limit and its mean reaches a fixed threshold. Ratios are whole numbers, so the same counts
always give the same verdict.

Buckets grow with the square root of the corpus, about as its vocabulary does. At two bytes each, the ratios of
30 GB take 6 MB and those of 100 TB 320 MB, so every task holds them all and no word is ever shuffled to them.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from terralayer.llm.tables import durable, packed, stored, unpacked
from terralayer.llm.text_arrays import TextSlice, covered, seen_before, slices
from terralayer.sources.tables import load

#: Buckets for each square root of a byte of text.
BUCKETS_PER_ROOT = 16
#: Ratios are kept as whole multiples of one part in so many, in blocks of so many buckets.
RATIO_PARTS = 1024
RATIO_BLOCK = 1 << 16
#: Occurrences, at the rate of the whole corpus, added to both counts of a bucket: rare buckets weigh little.
PRIOR = 4
#: Up to this many trusted ids, some 100 MB, are broadcast; for more, the texts are shuffled to them once.
BROADCAST_IDS = 2_000_000
#: Mean log ratio a document must reach.
LEAST_RATIO = -0.1
MIN_WORDS = 20
MAX_REPEATED_PERCENT = 30
REPEAT_WINDOW = 8
SYMBOLS = b"#*$%&|<>"

STATISTICS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def _buckets(text: TextSlice, buckets: int) -> tuple[np.ndarray, np.ndarray]:
    """(row, bucket) of every word and every pair of neighbouring words."""
    row = text.words[0]
    first, pairs = text.word_windows(2)
    prints = np.concatenate([text.word_prints, pairs])
    return np.concatenate([row, row[first]]), (prints % np.uint64(buckets)).astype(np.int64)


def bucket_count(documents: DataFrame) -> int:
    """Buckets for the words and pairs of these documents."""
    n_bytes = documents.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    return 1 + int(BUCKETS_PER_ROOT * n_bytes**0.5)


def _counter(buckets: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def count(batches):
        for batch in batches:
            marks = batch.column("trusted").to_numpy(zero_copy_only=False).astype(bool)
            for text in slices(batch.column("text")):
                row, bucket = _buckets(text, buckets)
                used, place, corpus = np.unique(bucket, return_inverse=True, return_counts=True)
                trusted = np.bincount(place[marks[text.first_row + row]], minlength=len(used))
                yield pa.RecordBatch.from_pydict({"bucket": used, "corpus": corpus, "trusted": trusted})

    return count


def _packed_ratios(rows: pa.Table) -> pa.Table:
    """One block of ratios as bytes. Buckets without text have ratio 0."""
    bucket = rows.column("bucket").to_numpy()
    parts = np.zeros(RATIO_BLOCK, np.int16)
    parts[bucket % RATIO_BLOCK] = rows.column("parts").to_numpy()
    return pa.table({"block": [int(bucket[0]) // RATIO_BLOCK], "parts": [parts.tobytes()]})


def log_ratios(documents: DataFrame, trusted_ids: DataFrame) -> np.ndarray:
    """Per bucket, how much likelier it is in trusted text than in the corpus, as a log ratio in units of
    1 / RATIO_PARTS. All documents whose id is in `trusted_ids` (doc_id) are trusted; without any, all ratios are 0."""
    buckets = bucket_count(documents)
    # Stored first: only a known size keeps Spark from shuffling all texts before it looks.
    trusted = durable(trusted_ids.select("doc_id").distinct().withColumn("trusted", F.lit(True)))
    if trusted.count() <= BROADCAST_IDS:
        trusted = F.broadcast(trusted)
    counts = stored(
        documents.select("doc_id", "text").join(trusted, "doc_id", "left")
        .select("text", F.coalesce("trusted", F.lit(False)).alias("trusted"))
        .mapInArrow(_counter(buckets), "bucket long, corpus long, trusted long")
        .groupBy("bucket")
        .agg(F.sum("corpus").alias("corpus"), F.sum("trusted").alias("trusted")),
        "bucket-counts",
    )
    share = counts.agg((F.sum("trusted") / F.sum("corpus")).alias("share"))
    ratio = F.log((F.col("trusted") + PRIOR) / (F.col("corpus") * F.col("share") + PRIOR))
    blocks = (
        counts.crossJoin(F.broadcast(share)).where("share > 0")
        .select("bucket", F.round(ratio * RATIO_PARTS).cast("short").alias("parts"))
        .groupBy(F.expr(f"bucket div {RATIO_BLOCK}"))
        .applyInArrow(_packed_ratios, "block long, parts binary")
    )
    ratios = np.zeros(-(-buckets // RATIO_BLOCK) * RATIO_BLOCK, np.int16)
    for row in blocks.toLocalIterator():
        ratios[row.block * RATIO_BLOCK :][:RATIO_BLOCK] = np.frombuffer(row.parts, np.int16)
    return ratios[:buckets]


def _statistics(text: TextSlice) -> dict[str, np.ndarray]:
    row, start, end = text.words
    code_points = np.concatenate([[0], np.cumsum((text.data & 0xC0) != 0x80)])
    line_row, line_start, line_end = text.lines
    has_word = np.searchsorted(start, line_end) > np.searchsorted(start, line_start)
    line_row = line_row[has_word]
    repeated_line, _ = seen_before(line_row, text.byte_prints.of(line_start[has_word], line_end[has_word]))
    first, prints = text.word_windows(REPEAT_WINDOW)
    _, shared = seen_before(row[first], prints)
    is_symbol = np.isin(np.arange(256), list(SYMBOLS))
    return {
        "n_words": text.count(row),
        "word_chars": text.count(row, code_points[end] - code_points[start]),
        "n_symbols": text.per_row(is_symbol[text.data]),
        "n_dup_lines": text.count(line_row[repeated_line]),
        "n_repeat_words": text.count(row[covered(len(row), first[shared], REPEAT_WINDOW)]),
    }


def _mean_ratio(text: TextSlice, ratios: np.ndarray) -> np.ndarray:
    row, bucket = _buckets(text, len(ratios))
    return np.bincount(row, ratios[bucket], text.n_rows) / np.maximum(text.count(row), 1) / RATIO_PARTS


def _with_verdict(documents: DataFrame, columns: list[str], ratios: np.ndarray, least_ratio: float) -> DataFrame:
    """These columns of every document, then its counts, `log_ratio`, `base_failed` and `kept`."""
    shared = documents.sparkSession.sparkContext.broadcast(ratios)

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for text in slices(batch.column("text")):
                own = {c: batch.column(c).slice(text.first_row, text.n_rows) for c in columns}
                found = {**_statistics(text), "log_ratio": _mean_ratio(text, shared.value)}
                yield pa.RecordBatch.from_pydict({**own, **found})

    schema = StructType([documents.schema[c] for c in columns])
    for name in STATISTICS:
        schema = schema.add(name, "long")
    failed = (F.col("n_words") < MIN_WORDS) | (
        100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words")
    )
    return (
        documents.mapInArrow(describe, schema.add("log_ratio", "double"))
        .withColumn("base_failed", failed)
        .withColumn("kept", ~F.col("base_failed") & (F.col("log_ratio") >= least_ratio))
    )


def assess(documents: DataFrame, ratios: np.ndarray, least_ratio: float = LEAST_RATIO) -> DataFrame:
    """One row per document: word and repetition counts, `base_failed`, `log_ratio` and `kept`.

    Null and empty texts have no words and fail. Other columns of `documents` are not read; repeated
    rows each get their own, equal, row."""
    return _with_verdict(documents.select("doc_id", "text"), ["doc_id"], ratios, least_ratio)


def trusted_documents(labels: DataFrame) -> DataFrame:
    """Ids of all documents labelled good."""
    return labels.where("quality = 1 and doc_id is not null").select("doc_id").distinct()


def document_quality(spark: SparkSession, base_dir: str) -> DataFrame:
    """Statistics and verdict for every document, with the labelled good documents as trusted text."""
    documents = load(spark, base_dir, "documents")
    return assess(documents, log_ratios(documents, trusted_documents(load(spark, base_dir, "labels"))))


def keep_good_documents(spark: SparkSession, documents: DataFrame, base_dir: str) -> DataFrame:
    """The documents the quality rules keep, columns unchanged. Each row is judged by its own text, also
    rows without an id or with a repeated one."""
    ratios = log_ratios(documents, trusted_documents(load(spark, base_dir, "labels")))
    rows = packed(documents)
    return unpacked(_with_verdict(rows, rows.columns, ratios, LEAST_RATIO).where("kept"), documents.columns)
