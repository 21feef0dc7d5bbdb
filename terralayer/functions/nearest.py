"""Closest points between two sets of segments, as one vectorized Arrow UDF.

Each row holds two arrays of segments struct(ax, ay, bx, by) (a point is a zero-length segment).
The result is struct(d, ax, ay, bx, by): a shortest connector from the first set to the second.
Segment pairs that cross or touch (with non-parallel directions) contribute their shared point;
the others contribute the four endpoint-to-segment projections. Among equal distances the
lexicographically smallest (ax, ay, bx, by) wins, so the result does not depend on input order.

The first set is sorted by x and taken in chunks; segments of the second set whose bounding box is
farther from a chunk's box than the best distance so far are skipped, so shapes far apart or long
lines that approach each other in one place cost far less than every segment pair.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F
from pyspark.sql import types as T

from terralayer.functions.slices import map_rows

CONNECTOR_T = T.StructType([T.StructField(n, T.DoubleType()) for n in ("d", "ax", "ay", "bx", "by")])
CHUNK_PAIRS = 1 << 16  # segment pairs evaluated at once


def _seg_array(segs) -> np.ndarray:
    return np.array([[s["ax"], s["ay"], s["bx"], s["by"]] for s in segs], dtype=float).reshape(-1, 4)


def _project(px, py, seg):
    """Distance from points (px, py) (shape (c, 1)) to segments ``seg`` (shape (m, 4)) and the
    nearest points on them, broadcast to (c, m)."""
    ax, ay, bx, by = seg[:, 0], seg[:, 1], seg[:, 2], seg[:, 3]
    dx, dy = bx - ax, by - ay
    l2 = dx * dx + dy * dy
    with np.errstate(divide="ignore", invalid="ignore"):
        t = np.where(l2 == 0, 0.0, np.clip(((px - ax) * dx + (py - ay) * dy) / l2, 0.0, 1.0))
    qx, qy = ax + t * dx, ay + t * dy
    return np.hypot(px - qx, py - qy), qx, qy


def _best_of_chunk(s, t):
    """Candidates of every (s, t) segment pair as flat arrays (d, ax, ay, bx, by)."""
    sax, say, sbx, sby = (s[:, k:k + 1] for k in range(4))
    tax, tay, tbx, tby = t[:, 0], t[:, 1], t[:, 2], t[:, 3]
    c, m = len(s), len(t)
    out = []
    # Endpoints of s to t: the connector starts at the endpoint of s.
    for px, py in ((sax, say), (sbx, sby)):
        d, qx, qy = _project(px, py, t)
        out.append((d, np.broadcast_to(px, (c, m)), np.broadcast_to(py, (c, m)), qx, qy))
    # Endpoints of t to s: the connector ends at the endpoint of t.
    for px, py in ((tax, tay), (tbx, tby)):
        d, qx, qy = _project(px[:, None], py[:, None], s)
        out.append((d.T, qx.T, qy.T, np.broadcast_to(px, (c, m)), np.broadcast_to(py, (c, m))))
    o1 = np.sign((sbx - sax) * (tay - say) - (sby - say) * (tax - sax))
    o2 = np.sign((sbx - sax) * (tby - say) - (sby - say) * (tbx - sax))
    o3 = np.sign((tbx - tax) * (say - tay) - (tby - tay) * (sax - tax))
    o4 = np.sign((tbx - tax) * (sby - tay) - (tby - tay) * (sbx - tax))
    den = (sbx - sax) * (tby - tay) - (sby - say) * (tbx - tax)
    collinear = (o1 == 0) & (o2 == 0) & (o3 == 0) & (o4 == 0)
    hit = ~collinear & (o1 * o2 <= 0) & (o3 * o4 <= 0) & (den != 0)
    with np.errstate(divide="ignore", invalid="ignore"):
        u = ((tax - sax) * (tby - tay) - (tay - say) * (tbx - tax)) / den
        x, y = sax + u * (sbx - sax), say + u * (sby - say)
    inf = np.full((c, m), np.inf)
    cands = [(np.where(hit, inf, d), ax, ay, bx, by) for d, ax, ay, bx, by in out]
    cands.append((np.where(hit, 0.0, inf), x, y, x, y))
    return [np.concatenate([np.broadcast_to(cd[k], (c, m)).ravel() for cd in cands]) for k in range(5)]


def closest_pair(a_segs, b_segs):
    """Shortest connector (d, ax, ay, bx, by) from segments ``a_segs`` to ``b_segs``; None when
    either set is empty."""
    s, t = _seg_array(a_segs), _seg_array(b_segs)
    if len(s) == 0 or len(t) == 0:
        return None
    s = s[np.argsort(np.minimum(s[:, 0], s[:, 2]), kind="stable")]
    t_lo = np.minimum(t[:, :2], t[:, 2:])
    t_hi = np.maximum(t[:, :2], t[:, 2:])
    step = max(1, CHUNK_PAIRS // len(t))
    best = None
    for i in range(0, len(s), step):
        ch = s[i:i + step]
        c_lo = np.minimum(ch[:, :2], ch[:, 2:]).min(axis=0)
        c_hi = np.maximum(ch[:, :2], ch[:, 2:]).max(axis=0)
        gap = np.maximum(0.0, np.maximum(t_lo - c_hi, c_lo - t_hi))
        near = t if best is None else t[np.hypot(gap[:, 0], gap[:, 1]) <= best[0]]
        if len(near) == 0:
            continue
        d, ax, ay, bx, by = _best_of_chunk(ch, near)
        k = np.flatnonzero(d == d.min())
        j = k[np.lexsort((by[k], bx[k], ay[k], ax[k]))[0]]
        cand = (float(d[j]), float(ax[j]), float(ay[j]), float(bx[j]), float(by[j]))
        if best is None or cand < best:
            best = cand
    return dict(zip(("d", "ax", "ay", "bx", "by"), best))


def _closest_batch(a: pa.Array, b: pa.Array) -> pa.Array:
    kind = pa.struct([(n, pa.float64()) for n in ("d", "ax", "ay", "bx", "by")])
    return map_rows(lambda x, y: None if x is None or y is None else closest_pair(x, y), kind, a, b)


# struct(d, ax, ay, bx, by): a shortest connector between two arrays of segments. Marked
# nondeterministic only so that Catalyst keeps it in its own projection instead of inlining it
# into the arguments of a following Python UDF (which it cannot evaluate there).
closest_segments = F.arrow_udf(_closest_batch, CONNECTOR_T).asNondeterministic()
