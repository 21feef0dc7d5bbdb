"""Compress embeddings to short codes by exact integer product quantisation.

Vectors become integers and are cut into parts; each part is written as the index of the nearest entry of
its codebook. Blocks of vectors are stored once with a dictionary of the distinct integers of every
dimension. A round then squares the differences of those few integers to the codebook entries; the
distances of all parts are gathers and sums over dictionary codes, and so are the new entries. All
arithmetic is on integers, so results do not depend on how rows are dealt to tasks.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from terralayer.llm.tables import stored
from terralayer.sources.tables import load, spread

SCALE = 4096
N_PARTS = 8
N_ENTRIES = 16
ROUNDS = 6
#: Vectors that share a dictionary; their codes fit in 16 bits.
BLOCK_ROWS = 8192

_BLOCKS = "vec_ids array<long>, labels array<int>, sizes array<int>, distinct binary, codes binary"
_SUMS = "part int, entry int, n long, total array<long>"
_CODES = "vec_id long, label int, code string, error long"


def is_usable(vector: Column) -> Column:
    """Whether a vector is present and holds only finite numbers."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf"))))
    return vector.isNotNull() & finite


def _limit(length: int) -> int:
    """The largest absolute integer whose squared distances over a whole vector still fit in 64 bits."""
    return int((2**62 / max(length, 1)) ** 0.5) // 2


def _integers(values: np.ndarray, length: int) -> np.ndarray:
    whole = np.floor(values.astype(np.float64).reshape(-1, length) * SCALE)
    return np.clip(whole, -_limit(length), _limit(length)).astype(np.int64)


def _part_bounds(length: int) -> list[int]:
    return [part * length // N_PARTS for part in range(N_PARTS + 1)]


def _encode_blocks(length: int, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Blocks of vectors: for each dimension its distinct integers, and every vector's index among them."""
    for batch in batches:
        for start in range(0, batch.num_rows, BLOCK_ROWS):
            rows = batch.slice(start, BLOCK_ROWS)
            flat = rows.column("vector").flatten().to_numpy(zero_copy_only=False)
            numbers = _integers(flat, length) if length else np.zeros((rows.num_rows, 0), np.int64)
            found = [np.unique(column, return_inverse=True) for column in numbers.T]
            distinct = np.concatenate([values for values, _ in found]) if found else np.zeros(0, np.int64)
            codes = np.array([codes for _, codes in found], np.uint16)
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array([rows.column("vec_id").to_pylist()], pa.list_(pa.int64())),
                    pa.array([rows.column("label").to_pylist()], pa.list_(pa.int32())),
                    pa.array([[len(values) for values, _ in found]], pa.list_(pa.int32())),
                    pa.array([distinct.tobytes()]),
                    pa.array([codes.tobytes()]),
                ],
                names=["vec_ids", "labels", "sizes", "distinct", "codes"],
            )


def _read_block(batch: pa.RecordBatch, row: int) -> tuple[list[np.ndarray], np.ndarray]:
    """(distinct integers by dimension, codes by dimension and vector)."""
    sizes = batch.column("sizes")[row].as_py()
    distinct = np.frombuffer(batch.column("distinct")[row].as_py(), np.int64)
    codes = np.frombuffer(batch.column("codes")[row].as_py(), np.uint16)
    n_rows = len(batch.column("vec_ids")[row])
    return np.split(distinct, np.cumsum(sizes)[:-1]) if sizes else [], codes.reshape(len(sizes), n_rows)


def _nearest(distinct: list[np.ndarray], codes: np.ndarray, first: int, codebook: np.ndarray):
    """(entry, squared distance) for one part of every vector; ties go to the lower entry."""
    distance = np.zeros((codes.shape[1], len(codebook)), np.int64)
    for at in range(codebook.shape[1]):
        table = (distinct[first + at][:, None] - codebook[None, :, at]) ** 2
        distance += table[codes[first + at]]
    entry = distance.argmin(axis=1)
    return entry, distance[np.arange(len(entry)), entry]


def _sum_parts(codebooks: list[np.ndarray], batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each part and entry, number and componentwise sum of the parts nearest to it in this task."""
    counts = [np.zeros(len(book), np.int64) for book in codebooks]
    totals = [np.zeros(book.shape, np.int64) for book in codebooks]
    for batch in batches:
        for row in range(batch.num_rows):
            distinct, codes = _read_block(batch, row)
            first = 0
            for book, count, total in zip(codebooks, counts, totals, strict=True):
                entry, _ = _nearest(distinct, codes, first, book)
                count += np.bincount(entry, minlength=len(book))
                for at in range(book.shape[1]):
                    values = distinct[first + at]
                    pairs = np.bincount(entry * len(values) + codes[first + at], minlength=len(book) * len(values))
                    total[:, at] += pairs.reshape(len(book), -1) @ values
                first += book.shape[1]
    rows = [
        (part, entry, int(counts[part][entry]), totals[part][entry].tolist())
        for part in range(len(codebooks)) for entry in range(len(codebooks[part])) if counts[part][entry]
    ]
    schema = pa.schema([("part", pa.int32()), ("entry", pa.int32()), ("n", pa.int64()), ("total", pa.list_(pa.int64()))])
    yield pa.RecordBatch.from_pylist([dict(zip(schema.names, row, strict=True)) for row in rows], schema)


def _write_codes(codebooks: list[np.ndarray], batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row in range(batch.num_rows):
            distinct, codes = _read_block(batch, row)
            entries, error, first = [], np.zeros(codes.shape[1], np.int64), 0
            for book in codebooks:
                entry, distance = _nearest(distinct, codes, first, book)
                entries.append(entry)
                error += distance
                first += book.shape[1]
            text = [bytes(code).hex() for code in np.array(entries, np.uint8).T]
            yield pa.RecordBatch.from_arrays(
                [batch.column("vec_ids")[row].values, batch.column("labels")[row].values, pa.array(text), pa.array(error)],
                names=["vec_id", "label", "code", "error"],
            )


def compress_vectors(vectors: DataFrame) -> tuple[DataFrame, list[np.ndarray]]:
    """((vec_id, label, code, error) of every usable row of `vectors` (vec_id, embedding, label), codebooks).

    A code has two hex digits for each part; the error is the squared distance to the coded vector. The
    entries of a codebook start as the parts of the vectors with the smallest ids (null ids last, equal ids
    by vector) and are replaced by the floor of their parts' mean in every round.

    Rows whose vector is null or holds a null, NaN or infinite component are left out. All vectors have as
    many components as the one with the smallest id; one of another length cannot be coded, so it stays with a
    null code and error. Components are held to a range in which squared distances fit in 64 bits (about
    32,000 for 64 components). With fewer vectors than entries, codebooks are shorter; without any vector
    there are none. Other columns are ignored."""
    usable = vectors.select(
        F.col("vec_id").cast("long"), F.col("label").cast("int"), F.col("embedding").alias("vector")
    ).where(is_usable(F.col("vector")))
    by_id = usable.orderBy(F.asc_nulls_last("vec_id"), "vector")
    first = by_id.select(F.size("vector").alias("length")).first()
    if first is None:
        return usable.selectExpr("vec_id", "label", "'' as code", "0L as error"), []
    fits = F.size("vector") == first.length
    seeds = by_id.where(fits).select("vector").limit(N_ENTRIES).collect()
    start = _integers(np.array([row.vector for row in seeds], np.float64), first.length) if first.length else (
        np.zeros((len(seeds), 0), np.int64)
    )
    bounds = _part_bounds(first.length)
    codebooks = [start[:, low:high].copy() for low, high in zip(bounds, bounds[1:])]

    blocks = stored(spread(usable.where(fits)).mapInArrow(partial(_encode_blocks, first.length), _BLOCKS), "vector-blocks")
    for _ in range(ROUNDS):
        sums = blocks.mapInArrow(partial(_sum_parts, codebooks), _SUMS)
        # At most N_PARTS * N_ENTRIES rows, each with the sums of its components.
        places = F.posexplode_outer("total").alias("at", "value")
        added = sums.select("part", "entry", "n", places).groupBy("part", "entry", "at").agg(F.sum("n"), F.sum("value"))
        for part, entry, at, n, total in added.where("at is not null").collect():
            codebooks[part][entry, at] = total // n
    coded = blocks.mapInArrow(partial(_write_codes, codebooks), _CODES)
    others = usable.where(~fits).selectExpr("vec_id", "label", "cast(null as string) as code", "cast(null as long) as error")
    return coded.union(others), codebooks


def vector_codes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per embedding: its code and error, the error of its label's vectors together, and a digest of the
    codebooks."""
    coded, codebooks = compress_vectors(load(spark, base_dir, "embeddings"))
    components = ",".join(str(x) for book in codebooks for x in book.ravel())
    by_label = coded.groupBy(F.col("label").alias("of_label")).agg(F.sum("error").alias("label_error"))
    return coded.join(by_label, F.col("label").eqNullSafe(F.col("of_label"))).select(
        "vec_id", "code", "error", "label_error",
        F.lit(hashlib.sha256(components.encode()).hexdigest()).alias("codebooks_sha256"),
    )
