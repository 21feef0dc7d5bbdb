"""Drop lines that other documents already hold, by key order and compressed keep bitmaps.

Line keys are range-partitioned and sorted by (key, document, line). Each partition streams its rows and
knows the first document of every key but the one its range opens with, which earlier partitions may
hold too; those keys, one for each partition at most, are settled in a second step. So one line found in
a third of all documents spreads over many tasks. The result is a bitmap per document, not text.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from terralayer.llm.tables import durable, packed, unpacked
from terralayer.llm.text_arrays import BYTE_BASE, WORD_BASE, Fingerprints, slices
from terralayer.sources.tables import load

#: Shorter lines, in code points after trimming, always stay.
MIN_LINE_CHARS = 10

_ROW = "key long, key2 long, doc_id long, line_no long"


def _line_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Two fingerprints of every line, trimmed and with A-Z in lower case, that is long enough."""
    for batch in batches:
        ids = batch.column("doc_id").to_numpy(zero_copy_only=False)
        for text in slices(batch.column("text")):
            data = text.data + 32 * ((text.data >= 65) & (text.data <= 90)).astype(np.uint8)
            row, start, end = text.lines
            line_no = np.arange(len(row)) - np.searchsorted(row, row)
            solid = np.flatnonzero(~((data == 32) | ((data >= 9) & (data <= 13))))
            first, last = np.searchsorted(solid, start), np.searchsorted(solid, end)
            points = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])
            some = first < last
            start, end = solid[first[some]], solid[last[some] - 1] + 1
            long_enough = points[end] - points[start] >= MIN_LINE_CHARS
            start, end = start[long_enough], end[long_enough]
            columns = [Fingerprints(data, base).of(start, end).view(np.int64) for base in (BYTE_BASE, WORD_BASE)]
            columns.append(ids[text.first_row + row[some][long_enough]].astype(np.int64))
            columns.append(line_no[some][long_enough])
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["key", "key2", "doc_id", "line_no"])


def _later_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """From sorted rows: lines whose key an earlier document holds (`first_doc` null: settled), every row
    of the key the partition opens with, and one row without a line for the key it ends with."""
    opening, current, first_doc = None, None, None
    for batch in batches:
        if not batch.num_rows:
            continue
        key, key2, doc, line = (batch.column(i).to_numpy() for i in range(4))
        starts = np.flatnonzero(np.concatenate([[True], (key[1:] != key[:-1]) | (key2[1:] != key2[:-1])]))
        firsts = doc[starts]
        if (key[0], key2[0]) == current:
            firsts[0] = first_doc
        opening = opening or (key[0], key2[0])
        owner = np.repeat(firsts, np.diff(np.append(starts, len(key))))
        unsettled = (key == opening[0]) & (key2 == opening[1])
        out = unsettled | (doc != owner)
        current, first_doc = (key[-1], key2[-1]), firsts[-1]
        yield pa.RecordBatch.from_arrays(
            [pa.array(c[out]) for c in (key, key2, doc, line)] + [pa.array(owner[out], mask=~unsettled[out])],
            ["key", "key2", "doc_id", "line_no", "first_doc"],
        )
    if current:
        last = [*current, None, None, first_doc]
        yield pa.RecordBatch.from_arrays(
            [pa.array([v], pa.int64()) for v in last], ["key", "key2", "doc_id", "line_no", "first_doc"]
        )


def _bitmaps(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        maps = []
        for lines in batch.column("dropped"):
            lines = np.array(lines.as_py())
            keep = np.ones(int(lines.max()) // 8 * 8 + 8, np.uint8)
            keep[lines] = 0
            maps.append(zlib.compress(np.packbits(keep).tobytes()))
        dropped = pc.list_value_length(batch.column("dropped")).cast(pa.int64())
        columns = {"doc_id": batch.column("doc_id"), "n_dropped": dropped, "keep": pa.array(maps, pa.binary())}
        yield pa.RecordBatch.from_pydict(columns)


def keep_bitmaps(documents: DataFrame) -> DataFrame:
    """(doc_id, n_dropped, keep) for each document that loses lines; `keep` is a deflated bitmap, one bit a line, 0 to drop;
    lines past its end stay.

    A line is dropped when a document with a smaller id holds the same key. Lines repeated only within
    one document, and documents without an id, lose nothing."""
    keys = documents.where("doc_id is not null").select(F.col("doc_id").cast("long"), "text").mapInArrow(_line_keys, _ROW)
    found = durable(
        keys.repartitionByRange("key", "key2", "doc_id")
        .sortWithinPartitions("key", "key2", "doc_id", "line_no")
        .mapInArrow(_later_lines, f"{_ROW}, first_doc long")
    )
    # Keys that open or end a partition: two for each partition at most.
    edges = found.where("first_doc is not null").groupBy("key", "key2").agg(F.min("first_doc").alias("least"))
    settled = found.where("first_doc is null").select("doc_id", "line_no")
    opened = (
        found.where("first_doc is not null and doc_id is not null")
        .join(F.broadcast(edges), ["key", "key2"])
        .where("doc_id > least")
        .select("doc_id", "line_no")
    )
    dropped = settled.union(opened).groupBy("doc_id").agg(F.collect_set("line_no").alias("dropped"))
    return dropped.mapInArrow(_bitmaps, "doc_id long, n_dropped long, keep binary")


@F.pandas_udf(StringType())
def kept_text(text: pd.Series, keep: pd.Series) -> pd.Series:
    """The lines of each text that its keep bitmap leaves; all of them without a bitmap."""

    def kept(value, bitmap):
        if value is None or bitmap is None:
            return value
        marks = np.unpackbits(np.frombuffer(zlib.decompress(bitmap), np.uint8))
        return "\n".join(line for i, line in enumerate(value.split("\n")) if i >= len(marks) or marks[i])

    return pd.Series([kept(value, bitmap) for value, bitmap in zip(text, keep, strict=True)], dtype=object)


def drop_repeated_lines(documents: DataFrame) -> DataFrame:
    """`documents` without the lines that a document with a smaller id holds. All columns stay, with
    `n_lines` (before) and `n_dropped` added. A null text stays null and counts as one empty line."""
    bitmaps = keep_bitmaps(documents).withColumnsRenamed({"doc_id": "_doc", "n_dropped": "_dropped", "keep": "_keep"})
    joined = documents.join(bitmaps, F.col("doc_id") == F.col("_doc"), "left")
    n_lines = F.coalesce(F.regexp_count("text", F.lit("\n")), F.lit(0)).cast("long") + 1
    counted = joined.withColumns({"n_lines": n_lines, "n_dropped": F.coalesce("_dropped", F.lit(0)).cast("long")})
    return counted.withColumn("text", kept_text("text", "_keep")).drop("_doc", "_dropped", "_keep")


def documents_without_repeated_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per document, how many lines it had and lost, and a digest of the text that stays."""
    kept = drop_repeated_lines(load(spark, base_dir, "documents").select("doc_id", "text"))
    digest = F.sha2(F.coalesce("text", F.lit("")), 256)
    return kept.select("doc_id", "n_lines", "n_dropped", digest.alias("kept_sha256"))


def keep_first_lines(spark: SparkSession, documents: DataFrame, base_dir: str) -> DataFrame:
    """The documents without repeated lines, columns as they came."""
    return unpacked(drop_repeated_lines(packed(documents)), documents.columns)
