"""Row functions over Arrow batches whose rows may be large."""

from __future__ import annotations

from collections.abc import Callable

import pyarrow as pa

#: Rows that are Python objects at one time.
SLICE_ROWS = 64


def map_rows(function: Callable, kind: pa.DataType, *columns: pa.Array) -> pa.Array:
    """`function` of each row of `columns`, as an array of type `kind`.

    A point takes many times more memory as a Python object than in Arrow, so a batch is worked off in slices: memory
    follows the size of a slice, however many rows Spark puts in a batch."""
    found = []
    for start in range(0, len(columns[0]), SLICE_ROWS):
        rows = zip(*[column.slice(start, SLICE_ROWS).to_pylist() for column in columns], strict=True)
        found.append(pa.array([function(*row) for row in rows], kind))
    return pa.concat_arrays(found) if found else pa.array([], kind)
