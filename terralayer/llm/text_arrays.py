"""Whole Arrow columns of text as flat NumPy arrays: bytes, words, lines and their fingerprints.

A batch is cut into slices of about a megabyte, so the arrays stay small however many rows a batch
has; a single longer text is one slice of its own. Null text counts as empty.

Fingerprints are polynomials modulo 2**64 with an odd base. Their prefix sums give the fingerprint of
any stretch of bytes, or of any run of words, in constant time.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 1 << 20
BYTE_BASE = 0x9E3779B97F4A7C15
WORD_BASE = 0xC2B2AE3D27D4EB4F

_powers: dict[int, tuple[np.ndarray, np.ndarray]] = {}


def _power_tables(base: int, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers 0..size of the base and of its inverse, modulo 2**64; kept for the next call."""
    if base not in _powers or len(_powers[base][0]) <= size:
        room = max(size + 1, SLICE_BYTES * 5 // 4)
        pair = []
        for factor in (base, pow(base, -1, 1 << 64)):
            steps = np.full(room, factor, np.uint64)
            steps[0] = 1
            pair.append(np.multiply.accumulate(steps))
        tables = pair[0], pair[1]
        if size > 4 * SLICE_BYTES:
            return tables
        _powers[base] = tables
    return _powers[base]


def mix(value: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly: every input bit reaches every output bit."""
    value = value ^ (value >> np.uint64(30))
    value = value * np.uint64(0xBF58476D1CE4E5B9)
    value = value ^ (value >> np.uint64(27))
    value = value * np.uint64(0x94D049BB133111EB)
    return value ^ (value >> np.uint64(31))


class Fingerprints:
    """Fingerprints of stretches of one array of bytes or 64-bit values."""

    def __init__(self, values: np.ndarray, base: int):
        self._powers, self._inverse = _power_tables(base, len(values))
        self._sums = np.zeros(len(values) + 1, np.uint64)
        terms = (values.astype(np.uint64) + np.uint64(1)) * self._powers[: len(values)]
        np.cumsum(terms, out=self._sums[1:])

    def of(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        """Of the stretches [start, end)."""
        return mix((self._sums[end] - self._sums[start]) * self._inverse[start])

    def of_length(self, length: int) -> np.ndarray:
        """Of every stretch of this length, by its start."""
        count = len(self._sums) - length
        if count <= 0:
            return np.zeros(0, np.uint64)
        return mix((self._sums[length:] - self._sums[:count]) * self._inverse[:count])


@dataclass
class TextSlice:
    """Consecutive rows of a batch. `data` holds their UTF-8 bytes end to end, row i in
    [offsets[i], offsets[i + 1])."""

    first_row: int
    data: np.ndarray
    offsets: np.ndarray

    @property
    def n_rows(self) -> int:
        return len(self.offsets) - 1

    @cached_property
    def words(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(row, start, end) of every word: a longest run of bytes other than space and \\t..\\r."""
        data = self.data
        inside = ~((data == 32) | ((data >= 9) & (data <= 13)))
        begins, ends = inside.copy(), inside.copy()
        begins[1:] &= ~inside[:-1]
        ends[:-1] &= ~inside[1:]
        edges = self.offsets[:-1][np.diff(self.offsets) > 0]
        begins[edges] = inside[edges]
        ends[edges[1:] - 1] = inside[edges[1:] - 1]
        start = np.flatnonzero(begins)
        return self.rows_of(start), start, np.flatnonzero(ends) + 1

    @cached_property
    def byte_prints(self) -> Fingerprints:
        return Fingerprints(self.data, BYTE_BASE)

    @cached_property
    def word_prints(self) -> np.ndarray:
        """One fingerprint per word."""
        _, start, end = self.words
        return self.byte_prints.of(start, end)

    @cached_property
    def lines(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(row, start, end) of every line; \\n separates lines, and an empty text is one empty line."""
        breaks = np.flatnonzero(self.data == 10)
        n_lines = np.bincount(self.rows_of(breaks), minlength=self.n_rows) + 1
        last = np.cumsum(n_lines) - 1
        row = np.repeat(np.arange(self.n_rows), n_lines)
        start, end = np.empty(len(row), np.int64), np.empty(len(row), np.int64)
        opens, closes = np.zeros(len(row), bool), np.zeros(len(row), bool)
        opens[last - n_lines + 1] = True
        closes[last] = True
        start[opens], start[~opens] = self.offsets[:-1], breaks + 1
        end[closes], end[~closes] = self.offsets[1:], breaks
        return row, start, end

    def per_row(self, mask: np.ndarray) -> np.ndarray:
        """Number of marked bytes in each row."""
        total = np.concatenate([[0], np.cumsum(mask)])
        return total[self.offsets[1:]] - total[self.offsets[:-1]]

    def rows_of(self, position: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.offsets, position, side="right") - 1

    def word_windows(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """(index of the first word, fingerprint) of each run of `size` words within one row."""
        row = self.words[0]
        prints = Fingerprints(self.word_prints, WORD_BASE).of_length(size)
        first = np.flatnonzero(row[: len(prints)] == row[size - 1 :][: len(prints)])
        return first, prints[first]

    def count(self, row: np.ndarray, weights: np.ndarray | None = None) -> np.ndarray:
        """Items, or the sum of their weights, per row."""
        total = np.bincount(row, weights, minlength=self.n_rows)
        return total if weights is None else total.astype(np.int64)


def slices(column: pa.Array) -> Iterator[TextSlice]:
    """A text column in slices, in row order."""
    column = pc.fill_null(column, "").cast(pa.large_string())
    _, offset_buffer, data_buffer = column.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(data_buffer or b"", np.uint8)
    first = 0
    while first < len(column):
        last = int(np.searchsorted(offsets, offsets[first] + SLICE_BYTES, side="right")) - 1
        last = min(max(last, first + 1), len(column))
        yield TextSlice(first, data[offsets[first] : offsets[last]], offsets[first : last + 1] - offsets[first])
        first = last


def seen_before(row: np.ndarray, prints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Two masks over items in text order: equal to an earlier item of its row; equal to any other."""
    key = mix(prints + row.astype(np.uint64) * np.uint64(WORD_BASE))
    order = np.argsort(key, kind="stable")
    same = key[order][1:] == key[order][:-1]
    later, shared = np.zeros(len(key), bool), np.zeros(len(key), bool)
    later[order[1:]] = same
    shared[order[1:]] = same
    shared[order[:-1]] |= same
    return later, shared


def covered(size: int, start: np.ndarray, length: np.ndarray | int) -> np.ndarray:
    """Mask over `size` items: those within any of the stretches [start, start + length)."""
    steps = np.zeros(size + 1, np.int64)
    np.add.at(steps, start, 1)
    np.add.at(steps, start + length, -1)
    return np.cumsum(steps[:-1]) > 0
