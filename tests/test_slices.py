"""Memory of row functions over Arrow batches."""

from __future__ import annotations

import tracemalloc

import pyarrow as pa

from terralayer.functions.nearest import _closest_batch


def test_batches_become_python_objects_in_slices():
    line = [{"ax": float(i), "ay": 0.0, "bx": i + 1.0, "by": 0.0} for i in range(60)]
    above = [{"ax": 5.0, "ay": 3.0, "bx": 5.0, "by": 4.0}]
    lines, others = pa.array([line] * 2000), pa.array([above] * 2000)
    tracemalloc.start()
    found = _closest_batch(lines, others)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert found.to_pylist() == [{"d": 3.0, "ax": 5.0, "ay": 0.0, "bx": 5.0, "by": 3.0}] * 2000
    assert peak < 8e6
