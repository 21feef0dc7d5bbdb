"""Shortest distances in a network of any size from the nearest of many starts.

The network is cut into blocks of neighbouring nodes. In a round, every block that was reached anew settles all its
nodes at once, then hands distances on to the blocks beyond its border. So the number of rounds follows the
number of blocks on a path, not the number of its links.
"""

from __future__ import annotations

import heapq

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from terralayer.session import stage

#: Nodes that a block has on average, and at most about ten times as many.
BLOCK_NODES = 5_000

_FOUND = "node long, block long, distance double, fresh boolean"


def node_blocks(places: DataFrame) -> DataFrame:
    """(node, block) for `places` (node, x, y): nodes of one grid cell, crowded cells split."""
    size = places.agg(F.count("*").alias("n"), *[(F.max(c) - F.min(c)).alias(c) for c in "xy"]).first()
    cell = max(size.x or 0.0, size.y or 0.0, 1e-9) / max(size.n / BLOCK_NODES, 1.0) ** 0.5 * 1.001
    placed = places.select("node", *[F.floor(F.col(c) / cell).alias(f"c{c}") for c in "xy"])
    crowds = placed.groupBy("cx", "cy").agg(F.ceil(F.count("*") / (10 * BLOCK_NODES)).alias("parts"))
    part = F.pmod(F.xxhash64("node"), F.col("parts"))
    return placed.join(crowds, ["cx", "cy"]).select("node", F.xxhash64("cx", "cy", part).alias("block"))


def _settle_block(links: pd.DataFrame, reached: pd.DataFrame) -> pd.DataFrame:
    """Carry the fresh distances of a block's nodes over all its links."""
    onward: dict[int, list[tuple[int, int, float]]] = {}
    for a, b, beyond, length in zip(links["a"], links["b"], links["block_b"], links["length"], strict=True):
        onward.setdefault(a, []).append((b, beyond, length))
    best = dict(zip(reached["node"], reached["distance"], strict=True))
    block = int(reached["block"].iloc[0]) if len(reached) else 0
    queue = [(best[node], node) for node in reached.loc[reached["fresh"], "node"]]
    heapq.heapify(queue)
    found = {}
    while queue:
        distance, node = heapq.heappop(queue)
        if distance > best[node]:
            continue
        for b, beyond, length in onward.get(node, ()):
            if distance + length < best.get(b, float("inf")):
                best[b] = distance + length
                found[b] = beyond
                if beyond == block:
                    heapq.heappush(queue, (best[b], b))
    rows = [(node, beyond, best[node], beyond != block) for node, beyond in found.items()]
    return pd.DataFrame(rows, columns=["node", "block", "distance", "fresh"])


def shortest_distances(links: DataFrame, places: DataFrame, starts: DataFrame, name: str = "paths") -> DataFrame:
    """(node, distance) for every node that links (a, b, length), driven from a to b, lead to from any of `starts`
    (node), over any number of them; 0 at a start. Lengths must not be negative. `places` (node, x, y) has one row for
    every node; it only decides which nodes share a block."""
    blocks = stage(node_blocks(places), f"{name}-blocks")
    ends = links.groupBy("a", "b").agg(F.min("length").alias("length"))
    placed = ends.join(blocks.withColumnRenamed("node", "a"), "a").join(blocks.select(F.col("node").alias("b"), F.col("block").alias("block_b")), "b")
    placed = stage(placed.select("block", "a", "b", "block_b", "length"), f"{name}-links")
    first = starts.select("node").distinct().join(blocks, "node")
    state = stage(first.select("node", "block", F.lit(0.0).alias("distance"), F.lit(True).alias("fresh")), f"{name}-state")
    while not (awake := state.where("fresh").select("block").distinct()).isEmpty():
        there = placed.join(awake, "block", "left_semi").groupBy("block")
        found = there.cogroup(state.join(awake, "block", "left_semi").groupBy("block")).applyInPandas(_settle_block, _FOUND)
        known = state.withColumn("fresh", F.lit(False)).union(found)
        # Of equal distances the known one counts, which is not handed on again.
        least = known.groupBy("node", "block").agg(F.min(F.struct("distance", "fresh")).alias("best"))
        state = stage(least.select("node", "block", "best.*"), f"{name}-state")
    return state.select("node", "distance")
