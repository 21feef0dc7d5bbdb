"""Near-duplicate documents by Order MinHash and banded alignment.

Texts become runs of five words, each labelled with how often it occurred before in the text. A sketch
keeps, for each of several hash functions, the few labelled runs with the least hashes in text order, so
two texts share an entry only when they agree in content and in order. Documents with an entry in common
meet in a bucket, where everyone is compared with the bucket's hub, the member whose entries are the most
common; a group of thousands of copies costs thousands of comparisons, not millions. A comparison aligns
the two runs of labels within the band that an alignment of the wanted similarity can reach. Where a bucket
then still holds several classes, all its members of different classes are compared, in blocks of bounded
size: runs in common are counted for whole blocks at once, and only pairs with enough of them are aligned.
So whether two texts are linked depends on these two alone. Equal texts are folded into one row first.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from terralayer.llm.components import smallest_in_component
from terralayer.llm.tables import durable
from terralayer.llm.text_arrays import BYTE_BASE, WORD_BASE, Fingerprints, TextSlice, mix, slices
from terralayer.sources.tables import load

RUN_WORDS = 5
SIMILARITY = 0.8
#: Entries of a sketch, and labelled runs in an entry. At similarity 0.8 two texts share no entry with
#: probability (1 - 0.8 ** 3) ** 20, under one in a million.
SKETCH_ENTRIES = 20
ENTRY_RUNS = 3
#: Runs in a block of texts that are compared at once, and the runs that a text counts for besides its own.
BLOCK_RUNS = 1 << 19
TEXT_RUNS = 1 << 8
#: Different runs whose texts are marked in one matrix.
MARKED_RUNS = 1 << 12


def labelled_runs(text: TextSlice) -> tuple[np.ndarray, np.ndarray]:
    """(row, fingerprint) of each run of words in text order, labelled with its earlier occurrences in the
    row. A text of fewer words than a run is one run."""
    row, prints = text.words[0], text.word_prints
    first, runs = text.word_windows(RUN_WORDS)
    n_words = text.count(row)
    short = np.flatnonzero((n_words > 0) & (n_words < RUN_WORDS))
    if len(short):
        begin = np.searchsorted(row, short)
        whole = Fingerprints(prints, WORD_BASE).of(begin, begin + n_words[short])
        order = np.argsort(np.concatenate([row[first], short]), kind="stable")
        run_row, runs = np.concatenate([row[first], short])[order], np.concatenate([runs, whole])[order]
    else:
        run_row = row[first]
    key = mix(runs ^ (run_row.astype(np.uint64) * np.uint64(BYTE_BASE)))
    order = np.argsort(key, kind="stable")
    ordered = key[order]
    opens = np.flatnonzero(np.concatenate([[True], ordered[1:] != ordered[:-1]])) if len(key) else np.zeros(0, int)
    earlier = np.arange(len(key)) - np.repeat(opens, np.diff(np.append(opens, len(key))))
    label = np.empty(len(key), np.uint64)
    label[order] = earlier
    return run_row, mix(runs + label * np.uint64(WORD_BASE))


def _entries(row: np.ndarray, runs: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """The sketch of each of `rows`, one column an entry."""
    begin = np.searchsorted(row, rows)
    of = np.searchsorted(rows, row)
    sketch = np.empty((len(rows), SKETCH_ENTRIES), np.uint64)
    none = np.uint64(2**64 - 1)
    for entry in range(SKETCH_ENTRIES):
        hashes = (runs ^ mix(np.array([entry + 1], np.uint64))) * np.uint64(WORD_BASE)
        hashes ^= hashes >> np.uint64(32)
        places = np.full((len(rows), ENTRY_RUNS), len(runs))
        for pick in range(ENTRY_RUNS):
            least = np.minimum.reduceat(hashes, begin)
            found = np.flatnonzero((hashes == least[of]) & (hashes != none))
            places[of[found], pick] = found
            hashes[found] = none
        places.sort(axis=1)
        values = np.append(runs, np.uint64(0))[places]
        total = np.full(len(rows), entry, np.uint64)
        for pick in range(ENTRY_RUNS):
            total = mix(total * np.uint64(BYTE_BASE) + values[:, pick])
        sketch[:, entry] = total
    return sketch


def _sketches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for text in slices(batch.column("text")):
            row, runs = labelled_runs(text)
            rows = np.unique(row)
            if not len(rows):
                continue
            ends = np.searchsorted(row, rows, side="right")
            whole = [Fingerprints(runs, base).of(np.searchsorted(row, rows), ends) for base in (BYTE_BASE, WORD_BASE)]
            entries = pa.array(_entries(row, runs, rows).ravel().view(np.int64))
            offsets = pa.array(np.arange(len(rows) + 1) * SKETCH_ENTRIES, pa.int32())
            yield pa.RecordBatch.from_pydict({
                "doc_id": batch.column("doc_id").take(pa.array(text.first_row + rows)),
                "text1": whole[0].view(np.int64),
                "text2": whole[1].view(np.int64),
                "sketch": pa.ListArray.from_arrays(offsets, entries),
            })


def _runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The labelled runs of every text, cut to 32 bits, in text order."""
    for batch in batches:
        for text in slices(batch.column("text")):
            row, runs = labelled_runs(text)
            offsets = np.searchsorted(row, np.arange(text.n_rows + 1))
            values = pa.array((runs >> np.uint64(32)).astype(np.uint32).view(np.int32))
            yield pa.RecordBatch.from_pydict({
                "doc_id": batch.column("doc_id").slice(text.first_row, text.n_rows),
                "runs": pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values),
            })


def aligned_similarity(left: np.ndarray, right: np.ndarray, wanted: float = SIMILARITY) -> float:
    """Runs in the longest common order over all runs of both texts. Pairs farther off the diagonal than
    an alignment of the `wanted` similarity can stray are left out."""
    total = len(left) + len(right)
    if not total or min(len(left), len(right)) < wanted * max(len(left), len(right)):
        return 0.0
    _, at_left, at_right = np.intersect1d(left, right, return_indices=True)
    band = int(total * (1 - wanted) / (1 + wanted)) + 1
    near = np.abs(at_left - at_right) <= band
    path = at_right[near][np.argsort(at_left[near])]
    common = len(path)
    if np.any(path[1:] < path[:-1]):
        ends: list[int] = []
        for place in path.tolist():
            at = bisect_left(ends, place)
            ends[at : at + 1] = [place]
        common = len(ends)
    return common / (total - common)


@F.pandas_udf(DoubleType())
def _similarity(left: pd.Series, right: pd.Series) -> pd.Series:
    return pd.Series([aligned_similarity(a, b) for a, b in zip(left, right, strict=True)], dtype=float)


def _links(pairs: DataFrame, runs: DataFrame, similarity: float) -> DataFrame:
    """The `pairs` of doc_id and hub whose texts are similar enough."""
    with_runs = pairs.join(runs, "doc_id").join(runs.selectExpr("doc_id as hub", "runs as hub_runs"), "hub")
    return with_runs.where(_similarity("runs", "hub_runs") >= similarity).select(pairs.columns)


def _members(entries: DataFrame) -> DataFrame:
    """(bucket, doc_id, weight) of the buckets that several documents share. The weight of a document says
    how common its entries are."""
    shared = entries.join(entries.groupBy("bucket").agg(F.count("*").alias("size")).where("size > 1"), "bucket")
    weight = shared.groupBy("doc_id").agg(F.sum("size").alias("weight"))
    return shared.select("bucket", "doc_id").join(weight, "doc_id").select("bucket", "doc_id", "weight")


def _with_classes(members: DataFrame, classes: DataFrame) -> DataFrame:
    return (
        members.select("bucket", "doc_id", "weight")
        .join(classes, "doc_id", "left")
        .withColumn("class_id", F.coalesce("class_id", "doc_id"))
    )


def _open_buckets(members: DataFrame) -> DataFrame:
    """The buckets whose members are not all in one class, with their hub and its class."""
    best = F.max(F.struct("weight", (-F.col("doc_id")).alias("id"), "class_id"))
    return (
        members.groupBy("bucket")
        .agg(best.alias("best"), F.min("class_id").alias("least"), F.max("class_id").alias("most"))
        .where("least < most")
        .selectExpr("bucket", "-best.id as hub", "best.class_id as hub_class")
    )


def _meet_hubs(members: DataFrame, runs: DataFrame, similarity: float) -> tuple[DataFrame, DataFrame]:
    """The members of open buckets without the hubs, which have now met everyone in their bucket, and the
    links (doc_id, hub) found."""
    rest = durable(members.join(_open_buckets(members), "bucket").where("doc_id != hub"))
    return rest, durable(_links(rest.select("doc_id", "hub").distinct(), runs, similarity))


def _in_blocks(members: DataFrame, sizes: DataFrame, block_runs: int) -> DataFrame:
    """(bucket, low, high, block, doc_id, class_id): the members of open buckets, dealt into blocks, once for
    every pair of blocks (low, high) to compare. The class of the hub, often most of a bucket, has blocks of
    its own, which need not meet each other."""
    apart = F.col("class_id") != F.col("hub_class")
    cost = F.col("n_runs") + TEXT_RUNS
    blocks = lambda side: F.ceil(F.sum(F.when(side, cost)) / block_runs)
    sized = members.join(_open_buckets(members), "bucket").join(sizes, "doc_id")
    counts = sized.groupBy("bucket").agg(blocks(apart).alias("n_apart"), blocks(~apart).alias("n_with_hub"))
    place = F.xxhash64("doc_id")
    block = F.when(apart, F.pmod(place, "n_apart")).otherwise(F.col("n_apart") + F.pmod(place, "n_with_hub"))
    last = F.col("n_apart") - 1 + F.when(apart, F.col("n_with_hub")).otherwise(0)
    return (
        sized.join(counts, "bucket")
        .select("bucket", "doc_id", "class_id", block.alias("block"), F.explode(F.sequence(F.lit(0).cast("long"), last)).alias("other"))
        .select("bucket", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"), "block", "doc_id", "class_id")
    )


def _shared_runs(runs: list[np.ndarray]) -> np.ndarray:
    """How many different runs each two texts have in common."""
    of = np.repeat(np.arange(len(runs)), [len(r) for r in runs])
    _, run, count = np.unique(np.concatenate(runs), return_inverse=True, return_counts=True)
    column = np.cumsum(count > 1) - 1
    common = count[run] > 1
    of, run = of[common], column[run[common]]
    order = np.argsort(run, kind="stable")
    of, run = of[order], run[order]
    shared = np.zeros((len(runs), len(runs)), np.float32)
    for first in range(0, int(run[-1]) + 1 if len(run) else 0, MARKED_RUNS):
        here = slice(*np.searchsorted(run, (first, first + MARKED_RUNS)))
        marks = np.zeros((len(runs), int(run[here][-1]) - first + 1), np.float32)
        marks[of[here], run[here] - first] = 1
        shared += marks @ marks.T
    return shared


def links_between_classes(
    ids: np.ndarray, classes: np.ndarray, blocks: np.ndarray, runs: list[np.ndarray], similarity: float
) -> list[tuple[int, int]]:
    """Links that join all classes with a similar pair between them. Of two blocks, only pairs across are
    looked at."""
    shared = _shared_runs(runs).astype(float)
    length = np.array([len(r) for r in runs])
    # An alignment has no more runs than the texts have in common.
    most = shared / (length[:, None] + length - shared)
    wanted = np.triu((most >= similarity) & (classes[:, None] != classes), 1)
    if blocks.min() < blocks.max():
        wanted &= blocks[:, None] != blocks
    left, right = np.nonzero(wanted)
    into = {c: c for c in classes.tolist()}

    def joined(label: int) -> int:
        while into[label] != label:
            into[label] = label = into[into[label]]
        return label

    found = []
    for at in np.argsort(-most[left, right], kind="stable"):
        a, b = left[at], right[at]
        one, other = joined(int(classes[a])), joined(int(classes[b]))
        if one != other and aligned_similarity(runs[a], runs[b], similarity) >= similarity:
            into[one] = other
            found.append((int(ids[a]), int(ids[b])))
    return found


def _meet_all(members: DataFrame, runs: DataFrame, similarity: float, block_runs: int) -> DataFrame:
    """Links (doc_id, hub) that join all classes with a similar pair in a bucket of `members`."""

    def compare(block: pa.Table) -> pa.Table:
        ids, classes, blocks = (block.column(c).to_numpy() for c in ("doc_id", "class_id", "block"))
        of_text = block.column("runs").to_pandas().tolist()
        found = links_between_classes(ids, classes, blocks, of_text, similarity)
        return pa.table({
            "doc_id": pa.array([a for a, _ in found], pa.int64()), "hub": pa.array([b for _, b in found], pa.int64()),
        })

    sizes = runs.select("doc_id", F.size("runs").alias("n_runs"))
    dealt = _in_blocks(members, sizes, block_runs).join(runs, "doc_id")
    return dealt.groupBy("bucket", "low", "high").applyInArrow(compare, "doc_id long, hub long")


def near_duplicate_classes(
    documents: DataFrame, similarity: float = SIMILARITY, block_runs: int = BLOCK_RUNS
) -> DataFrame:
    """(doc_id, class_id) per document: the least id among all documents it is linked to, directly or
    through others.

    Only the words and their order count. Null, empty and blank texts, and rows without an id, are alone in
    their class. Rows that share an id are one document."""
    ids = documents.select("doc_id").distinct()
    known = documents.where("doc_id is not null").select("doc_id", "text")
    sketches = durable(known.mapInArrow(_sketches, "doc_id long, text1 long, text2 long, sketch array<long>"))
    same_text = ["text1", "text2"]
    texts = durable(
        sketches.groupBy(*same_text).agg(F.min("doc_id").alias("first_id"), F.min("sketch").alias("sketch"))
    )
    sketched = texts.select(F.col("first_id").alias("doc_id"), "sketch")
    members = durable(_members(sketched.select("doc_id", F.explode("sketch").alias("bucket"))))
    met = members.select("doc_id").distinct()
    runs = durable(known.join(met, "doc_id", "left_semi").mapInArrow(_runs, "doc_id long, runs array<int>"))
    rest, links = _meet_hubs(members.withColumn("class_id", F.col("doc_id")), runs, similarity)
    links = links.selectExpr("doc_id as a", "hub as b")
    rest = durable(_with_classes(rest, smallest_in_component(links)))
    more = _meet_all(rest, runs, similarity, block_runs).selectExpr("doc_id as a", "hub as b")
    classes = smallest_in_component(links.union(more))
    of_text = texts.join(classes.withColumnRenamed("doc_id", "first_id"), "first_id", "left").select(
        *same_text, F.coalesce("class_id", "first_id").alias("class_id")
    )
    classed = sketches.select("doc_id", *same_text).join(durable(of_text), same_text).groupBy("doc_id").agg(
        F.min("class_id").alias("class_id")
    )
    return ids.join(classed, "doc_id", "left").select("doc_id", F.coalesce("class_id", "doc_id").alias("class_id"))


def document_classes(spark: SparkSession, base_dir: str) -> DataFrame:
    """The near-duplicate class of every document."""
    return near_duplicate_classes(load(spark, base_dir, "documents"))


def keep_one_of_each_class(spark: SparkSession, documents: DataFrame, base_dir: str) -> DataFrame:
    """The documents with the least id of their class, columns unchanged; rows without an id stay."""
    repeated = near_duplicate_classes(documents).where("doc_id != class_id").select("doc_id")
    return documents.join(repeated, "doc_id", "left_anti").select(documents.columns)
