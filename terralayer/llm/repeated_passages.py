"""Remove passages of 400 bytes and more that also start anywhere else in the corpus.

Sorting every suffix of a corpus, or merging sorted shards one character a round, takes hundreds of passes
over all bytes. This job merges suffixes by the intervals that share a prefix instead, and drops what is
settled before it looks closer:

1. Every window of 400 bytes is named by the least 32-byte fingerprint inside it, its anchor. Equal windows
   have the same anchor at the same place, so neighbouring windows with one anchor form a block, and about
   one block in 185 bytes stands for all suffixes.
2. Blocks are counted over all documents. A block that occurs twice is repeated as a whole. One whose anchor
   occurs nowhere else is unique. Both are settled.
3. Only blocks that share an anchor but differ somewhere are left: the edges of repeats. Their texts meet
   by anchor, and fingerprints of their single windows tell which of them are repeated.

Anchors shared by very many different blocks are not gathered in one task. Their windows are compared in ranges, by
how far they reach before the anchor: a range whose bytes all recur is repeated, one whose shared bytes do not recur is
unique, and only the rest, where a repeat ends, is split into smaller ranges.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from terralayer.llm.tables import durable, stored
from terralayer.llm.text_arrays import BYTE_BASE, Fingerprints, TextSlice, covered, seen_before, slices
from terralayer.sources.tables import load

REPEAT_BYTES = 400
ANCHOR_BYTES = 32
#: Anchors with more different blocks than this are compared across tasks.
BLOCKS_IN_TASK = 1000
#: Windows in a range, from one comparison across tasks to the next.
RANGE_WINDOWS = (256, 64, 16, 4, 1)

_BLOCK = "anchor long, block long, doc_id long, start int, windows int, at int"
_RANGE = "doc_id long, start int, settled boolean, range int, core long, reach int, stretch long, length int"
_SPAN = "doc_id long, start int, length int"


def _least_in_reach(values: np.ndarray, reach: int) -> np.ndarray:
    """Place of the least of each `reach` neighbouring values, by their upper halves; the first of equals."""
    half = np.uint64(32)
    placed = (values >> half << half) | np.arange(len(values), dtype=np.uint64)
    padded = np.full(-(-len(values) // reach) * reach, 2**64 - 1, np.uint64)
    padded[: len(values)] = placed
    table = padded.reshape(-1, reach)
    ahead = np.minimum.accumulate(table[:, ::-1], axis=1)[:, ::-1].ravel()
    behind = np.minimum.accumulate(table, axis=1).ravel()
    count = len(values) - reach + 1
    least = np.minimum(ahead[:count], behind[reach - 1 : reach - 1 + count])
    return (least & np.uint64(2**32 - 1)).astype(np.int64)


def _blocks_of(text: TextSlice) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """(first window, number of windows, place of the anchor, anchor, fingerprint) of each block of a slice."""
    prints = text.byte_prints.of_length(ANCHOR_BYTES)
    reach = REPEAT_BYTES - ANCHOR_BYTES + 1
    if len(prints) < reach:
        return (np.zeros(0, np.int64),) * 5
    place = _least_in_reach(prints, reach)
    start = np.arange(len(place))
    row = text.rows_of(start)
    inside = start + REPEAT_BYTES <= text.offsets[row + 1]
    opens = inside.copy()
    opens[1:] &= (place[1:] != place[:-1]) | ~inside[:-1]
    first = np.flatnonzero(opens)
    closes = inside.copy()
    closes[:-1] &= opens[1:] | ~inside[1:]
    end = np.flatnonzero(closes) + 1
    return first, end - first, place[first], prints[place[first]], text.byte_prints.of(first, end - 1 + REPEAT_BYTES)


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        ids = batch.column("doc_id").to_numpy(zero_copy_only=False)
        for text in slices(batch.column("text")):
            first, windows, place, anchor, block = _blocks_of(text)
            row = text.rows_of(first)
            yield pa.RecordBatch.from_pydict({
                "anchor": anchor.astype(np.uint64).view(np.int64),
                "block": block.astype(np.uint64).view(np.int64),
                "doc_id": ids[text.first_row + row].astype(np.int64),
                "start": (first - text.offsets[row]).astype(np.int32),
                "windows": windows.astype(np.int32),
                "at": (place - first).astype(np.int32),
            })


def _window_prints(rows: pd.DataFrame) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(row, window, fingerprint) of every single window of the blocks in `rows`."""
    windows = rows["windows"].to_numpy()
    sizes = windows + REPEAT_BYTES - 1
    prints = Fingerprints(np.frombuffer(b"".join(rows["bytes"]), np.uint8), BYTE_BASE).of_length(REPEAT_BYTES)
    row = np.repeat(np.arange(len(rows)), windows)
    window = np.arange(len(row)) - np.repeat(np.cumsum(windows) - windows, windows)
    return row, window, prints[np.repeat(np.cumsum(sizes) - sizes, windows) + window]


def _repeated_in_task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """From blocks sorted by anchor: the repeated stretches of those that are not settled."""
    held = pd.DataFrame()

    def stretches(rows: pd.DataFrame) -> pa.RecordBatch:
        row, window, prints = _window_prints(rows)
        _, shared = seen_before(np.zeros(len(row), np.int64), prints)
        shared &= ~rows["settled"].to_numpy()[row]
        row, window = row[shared], window[shared]
        opens = np.ones(len(row), bool)
        opens[1:] = (row[1:] != row[:-1]) | (window[1:] != window[:-1] + 1)
        first = np.flatnonzero(opens)
        length = np.diff(np.append(first, len(row))) - 1 + REPEAT_BYTES
        at = rows.iloc[row[first]]
        found = {"doc_id": at["doc_id"].to_numpy(), "start": at["start"].to_numpy() + window[first], "length": length}
        return pa.RecordBatch.from_pandas(pd.DataFrame(found).astype({"start": "int32", "length": "int32"}))

    for batch in batches:
        for at in range(0, batch.num_rows, BLOCKS_IN_TASK):
            rows = pd.concat([held, batch.slice(at, BLOCKS_IN_TASK).to_pandas()], ignore_index=True)
            last = rows["anchor"] == rows["anchor"].iloc[-1]
            held = rows[last]
            if not last.all():
                yield stretches(rows[~last].reset_index(drop=True))
    if len(held):
        yield stretches(held.reset_index(drop=True))


def _range_prints(size: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """For each of a block's `ranges`: fingerprints of the bytes that all windows of the range share (`core`), and
    of all bytes of the block's own windows in it (`stretch`), which begin `reach` bytes before the anchor."""

    def ranges_of(rows: pd.DataFrame) -> pa.RecordBatch:
        row = np.repeat(np.arange(len(rows)), rows["ranges"].str.len())
        index = np.concatenate(rows["ranges"].to_numpy())
        sizes = rows["bytes"].str.len().to_numpy()
        prints = Fingerprints(np.frombuffer(b"".join(rows["bytes"]), np.uint8), BYTE_BASE)
        at, windows = rows["at"].to_numpy()[row].astype(np.int64), rows["windows"].to_numpy()[row]
        anchor = (np.cumsum(sizes) - sizes)[row] + at
        least, most = index * size, np.minimum(index * size + size - 1, REPEAT_BYTES - ANCHOR_BYTES)
        nearest, reach = np.maximum(least, at - windows + 1), np.minimum(most, at)
        return pa.RecordBatch.from_pydict({
            "doc_id": rows["doc_id"].to_numpy()[row],
            "start": rows["start"].to_numpy()[row],
            "settled": rows["settled"].to_numpy()[row],
            "range": index.astype(np.int32),
            "core": prints.of(anchor - least, anchor - most + REPEAT_BYTES).view(np.int64),
            "reach": reach.astype(np.int32),
            "stretch": prints.of(anchor - reach, anchor - nearest + REPEAT_BYTES).view(np.int64),
            "length": (reach - nearest + REPEAT_BYTES).astype(np.int32),
        })

    def prints_of(batches):
        for batch in batches:
            for first in range(0, batch.num_rows, BLOCKS_IN_TASK):
                yield ranges_of(batch.slice(first, BLOCKS_IN_TASK).to_pandas())

    return prints_of


def _repeated_across_tasks(blocks: DataFrame) -> DataFrame:
    """The repeated stretches of blocks whose anchors are too frequent for one task."""
    found = blocks.selectExpr("doc_id", "start", "windows as length").limit(0)
    ranges = F.expr(f"sequence((at - windows + 1) div {RANGE_WINDOWS[0]}, at div {RANGE_WINDOWS[0]})")
    level = blocks.withColumn("ranges", ranges.cast("array<int>"))
    places = blocks.select("doc_id", "start", "at")
    for size, smaller in zip(RANGE_WINDOWS, (*RANGE_WINDOWS[1:], 0), strict=True):
        prints = durable(level.mapInArrow(_range_prints(size), _RANGE))
        again = prints.groupBy("reach", "stretch").agg(
            F.count("*").alias("n"), F.min(F.struct("doc_id", "start", "range")).alias("one")
        ).where("n > 1")
        marked = durable(prints.join(again, ["reach", "stretch"], "left"))
        whole = marked.where("n > 1 and not settled").join(places, ["doc_id", "start"])
        found = found.union(whole.selectExpr("doc_id", "start + at - reach as start", "length"))
        # One of several equal stretches stands for all of them.
        going = marked.where("n is null or one = struct(doc_id, start, range)")
        cores = going.groupBy("range", "core").agg(F.count("*").alias("n_core"), F.count_if(F.col("n").isNull()).alias("n_open"))
        still = durable(
            going.join(cores.where("n_core > 1 and n_open > 0"), ["range", "core"], "left_semi")
            .groupBy("doc_id", "start").agg(F.collect_list("range").alias("wide"))
        )
        if not smaller or still.isEmpty():
            break
        parts = size // smaller
        split = F.flatten(F.transform("wide", lambda r: F.sequence(r * parts, r * parts + parts - 1)))
        held = f"filter(ranges, r -> r between (at - windows + 1) div {smaller} and at div {smaller})"
        level = blocks.join(still.select("doc_id", "start", split.alias("ranges")), ["doc_id", "start"]).withColumn("ranges", F.expr(held))
    return found


def repeated_spans(documents: DataFrame) -> DataFrame:
    """(doc_id, start, length) in UTF-8 bytes of stretches made of repeated windows; they may overlap.

    Rows without an id are left out; ids must be distinct."""
    texts = documents.where("doc_id is not null").selectExpr("cast(doc_id as long) as doc_id", "text")
    blocks = texts.mapInArrow(_blocks, _BLOCK)
    counted = blocks.groupBy("anchor", "block").agg(
        F.count("*").alias("n"), F.min(F.struct("doc_id", "start", "windows", "at")).alias("first")
    )
    anchors = counted.groupBy("anchor").agg(F.count("*").alias("n_blocks"), F.sum("n").alias("total"))
    known = durable(counted.join(anchors.where("total > 1"), "anchor").select("anchor", "block", "n", "first.*", "n_blocks"))
    whole = blocks.join(known.where("n > 1").select("anchor", "block"), ["anchor", "block"], "left_semi").selectExpr(
        "doc_id", "start", f"windows + {REPEAT_BYTES - 1} as length"
    )
    wanted = known.where("n_blocks > 1").groupBy("doc_id").agg(
        F.collect_list(F.struct("anchor", "start", "windows", "at", (F.col("n") > 1).alias("settled"), "n_blocks")).alias("open")
    )
    raw = F.encode("text", "UTF-8")
    cut = texts.join(wanted, "doc_id").select("doc_id", F.explode(
        F.transform("open", lambda b: F.struct(
            *[b[name].alias(name) for name in ("anchor", "start", "windows", "at", "settled", "n_blocks")],
            F.substring(raw, b["start"] + 1, b["windows"] + REPEAT_BYTES - 1).alias("bytes"),
        ))
    ).alias("b")).select("doc_id", "b.*")
    edges = stored(cut, "repeat-edges")
    few = edges.where(F.col("n_blocks") <= BLOCKS_IN_TASK).drop("n_blocks")
    near = few.repartition("anchor").sortWithinPartitions("anchor").mapInArrow(_repeated_in_task, _SPAN)
    often = edges.where(F.col("n_blocks") > BLOCKS_IN_TASK).drop("n_blocks")
    return whole.union(near) if often.isEmpty() else whole.union(near).union(_repeated_across_tasks(often))


def _without_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        spans = batch.column("spans")
        offsets = np.concatenate([[0], np.cumsum(pc.fill_null(pc.list_value_length(spans), 0).to_numpy())])
        flat = spans.flatten()
        start, length = (flat.field(i).to_numpy().astype(np.int64) for i in range(2))
        figures = []
        for row, text in enumerate(batch.column("text")):
            data = np.frombuffer((text.as_py() or "").encode(), np.uint8)
            mine = slice(offsets[row], offsets[row + 1])
            gone = covered(len(data), start[mine], length[mine])
            runs = np.count_nonzero(gone[1:] & ~gone[:-1]) + int(gone[:1].any())
            figures.append((len(data), int(gone.sum()), runs, data[~gone].tobytes()))
        columns = zip(*figures, strict=True) if figures else ([],) * 4
        types = (pa.int64(), pa.int64(), pa.int64(), pa.binary())
        arrays = [pa.array(c, t) for c, t in zip(columns, types, strict=True)]
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), *arrays], ["doc_id", "n_bytes", "n_removed", "n_spans", "kept"]
        )


def remove_repeated_passages(documents: DataFrame) -> DataFrame:
    """Per document: `n_bytes`, `n_removed`, `n_spans` (removed stretches) and `kept`, the bytes that stay.

    Every byte of a window of 400 bytes that starts anywhere else too, in the same text or another, is
    removed; windows are judged on the texts as they came. `kept` may end inside a character. Null counts
    as empty. Rows that share an id lose the stretches of each, so ids must be distinct; rows without an id
    lose nothing."""
    spans = repeated_spans(documents).groupBy(F.col("doc_id").alias("_doc")).agg(
        F.collect_list(F.struct("start", "length")).alias("spans")
    )
    doc_id = documents.schema["doc_id"].dataType.simpleString()
    return (
        documents.select("doc_id", "text")
        .join(spans, F.col("doc_id") == F.col("_doc"), "left")
        .select("doc_id", "text", "spans")
        .mapInArrow(_without_spans, f"doc_id {doc_id}, n_bytes long, n_removed long, n_spans long, kept binary")
    )


def documents_without_repeats(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per document, how much of it repeats elsewhere, and a digest of the rest."""
    found = remove_repeated_passages(load(spark, base_dir, "documents"))
    return found.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
