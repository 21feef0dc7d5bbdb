"""Rings that are plainly fine: no corner comes near another edge and no edges cross.

Most outlines are of this kind. Telling them apart row by row spares them the joins that settle doubtful ones.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: Longer rings are left to joins over edges, as all pairs of edges are compared here.
MAX_POINTS = 65
#: Pairs of edges in memory at one time.
SLICE_PAIRS = 2**18
#: A corner is near an edge within this share of the largest coordinate, ten times the step that overlays round to.
MARGIN = 1e-11


def _plain(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Which of the closed rings (one a row, all of the same length) are plain."""
    margin = MARGIN * np.maximum(np.abs(x).max(1), np.abs(y).max(1))
    x, y = x - x[:, :1], y - y[:, :1]
    n = x.shape[1] - 1
    ax, ay = x[:, :n, None], y[:, :n, None]
    dx, dy = x[:, 1:, None] - ax, y[:, 1:, None] - ay
    # Corner k as seen from edge i.
    px, py = x[:, None, :n] - ax, y[:, None, :n] - ay
    length2 = dx * dx + dy * dy
    along = np.clip((px * dx + py * dy) / np.where(length2 > 0, length2, 1.0), 0.0, 1.0)
    edge, corner = np.arange(n)[:, None], np.arange(n)[None, :]
    own = (corner == edge) | (corner == (edge + 1) % n)
    apart = (np.hypot(px - along * dx, py - along * dy) > margin[:, None, None]) | own
    side = np.sign(dx * py - dy * px)
    parted = side * np.roll(side, -1, axis=2) < 0
    crossing = parted & parted.transpose(0, 2, 1) & ~own & ~own.T
    return apart.all((1, 2)) & ~crossing.any((1, 2)) & np.isfinite(x).all(1) & np.isfinite(y).all(1)


def plain_rings(rings: pa.Array) -> pa.Array:
    sizes = rings.value_lengths().fill_null(0).to_numpy(zero_copy_only=False)
    starts = np.cumsum(sizes) - sizes
    points = rings.flatten()
    x, y = (points.field(c).to_numpy(zero_copy_only=False) for c in "xy")
    found = np.zeros(len(rings), dtype=bool)
    for size in np.unique(sizes[(sizes > 3) & (sizes <= MAX_POINTS)]):
        same = np.flatnonzero(sizes == size)
        for rows in np.array_split(same, 1 + len(same) * size * size // SLICE_PAIRS):
            at = starts[rows][:, None] + np.arange(size)
            found[rows] = _plain(x[at], y[at])
    return pa.array(found)


@F.arrow_udf(T.BooleanType())
def is_plain_ring(ring: pa.Array) -> pa.Array:
    """Whether a closed ring (array of points x, y) surely is the border of a single area; false where that takes a closer look."""
    return plain_rings(ring)
