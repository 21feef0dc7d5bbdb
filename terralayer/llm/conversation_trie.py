"""Prefix trie of conversations: which openings they share, and what a cache of shared openings would save.

A conversation is a path of turn fingerprints. Paths are range-partitioned and sorted, so all members of a
node lie side by side. Only a prefix of a splitter, the path where a shard begins, can have members in more
than one shard. These few nodes are the skeleton: it is broadcast, every shard finishes all its other nodes
alone in one pass, and the parts of a skeleton node are added up over the shards.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import partial
from itertools import chain, groupby

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from terralayer.llm.tables import durable

#: A shard holds about this many turns, which bounds what a task keeps in memory.
SHARD_TURNS = 200_000
#: Bytes of a turn in a path: 16 of its digest and 4 with the length of its text.
STEP = 20
ROWS_IN_BATCH = 10_000

_COUNTS = ["n_convs", "n_children", "n_leaves", "saved_bytes"]
_NODE = pa.schema(
    [(name, pa.int64()) for name in ["node_id", "parent_id", "depth", "conv_id", "parent_conv_id", *_COUNTS, "text_bytes", "shard"]]
    + [("in_skeleton", pa.bool_()), ("ends", pa.list_(pa.int64()))]
)
_NODE_DDL = ", ".join(f"{name} long" for name in _NODE.names[:-2]) + ", in_skeleton boolean, ends array<long>"


@dataclass
class Skeleton:
    """`borders[i]` lists the nodes, root first, that have members on both sides of the i-th border between
    shards; the first and last border are the ends of the table. `parents` has each node's parent, which
    always comes before it."""

    borders: list[list[int]]
    parents: list[int | None]


@dataclass
class Node:
    depth: int
    parent: int | None
    text_bytes: int
    conv_id: int
    ends: list[int] = field(default_factory=list)
    n_convs: int = 0
    n_children: int = 0
    n_leaves: int = 0
    saved_bytes: int = 0


def conversation_paths(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """(conv_id, path, n_turns) of each conversation."""
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    digest = F.md5(F.concat(F.length(role).cast("string"), F.lit(" "), role, text))
    step = F.concat(digest, F.lpad(F.hex(F.octet_length(text)), 8, "0"))
    steps = turns.select("conv_id", F.struct(F.col("turn").cast("long").alias("turn"), step.alias("step")).alias("step"))
    if conversations is not None:
        steps = steps.union(conversations.selectExpr("conv_id", "cast(null as struct<turn:long,step:string>)"))
    in_order = F.transform(F.array_sort(F.collect_list("step")), lambda s: s["step"])
    return steps.where("conv_id is not null").groupBy(F.col("conv_id").cast("long").alias("conv_id")).agg(
        F.unhex(F.array_join(in_order, "")).alias("path"), F.count("step").alias("n_turns")
    )


def shared_steps(a: bytes, b: bytes) -> int:
    """Number of turns that two paths have in common at their start."""
    low, high = 0, min(len(a), len(b)) // STEP
    while low < high:
        middle = (low + high + 1) // 2
        if a[: middle * STEP] == b[: middle * STEP]:
            low = middle
        else:
            high = middle - 1
    return low


def skeleton_of(edges: list[tuple[bytes, bytes]]) -> Skeleton:
    """From the (first, last) path of every shard in order."""
    borders: list[list[int]] = [[]]
    parents: list[int | None] = []
    for (begin, last), (first, _) in zip(edges, edges[1:]):
        shared = shared_steps(last, first)
        # A node of the border before is the same one if the whole shard between lies below it.
        path = borders[-1][: min(shared_steps(begin, first), shared) + 1]
        while len(path) <= shared:
            parents.append(path[-1] if path else None)
            path = [*path, len(parents) - 1]
        borders.append(path)
    return Skeleton([*borders, []], parents)


def _walk_shard(skeleton: Skeleton, order: dict[int, int], batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The nodes of a sorted shard; of nodes in the skeleton, this shard's part."""
    nodes: list[Node] = []
    open_nodes: list[int] = []
    first_path: list[int] = []
    before, shard = b"", 0
    for batch in batches:
        for shard, conv_id, path in zip(*(batch.column(c).to_pylist() for c in ("shard", "conv_id", "path")), strict=True):
            del open_nodes[shared_steps(before, path) + 1 :]
            for depth in range(len(open_nodes), len(path) // STEP + 1):
                size = int.from_bytes(path[depth * STEP - 4 : depth * STEP], "big") if depth else 0
                nodes.append(Node(depth, open_nodes[-1] if depth else None, size, conv_id))
                open_nodes.append(len(nodes) - 1)
            first_path = first_path or open_nodes.copy()
            nodes[open_nodes[-1]].ends.append(conv_id)
            before = path
    if not nodes:
        return
    at = order[shard]
    in_skeleton = dict(zip(first_path, skeleton.borders[at])) | dict(zip(open_nodes, skeleton.borders[at + 1]))
    for i in reversed(range(len(nodes))):
        node = nodes[i]
        node.conv_id = min([node.conv_id, *node.ends[:1]])
        node.n_convs += len(node.ends)
        if i not in in_skeleton:
            node.n_leaves = node.n_leaves or 1
            node.saved_bytes += (node.n_convs - 1) * node.text_bytes
        if node.parent is not None:
            parent = nodes[node.parent]
            parent.conv_id = min(parent.conv_id, node.conv_id)
            parent.n_convs += node.n_convs
            if i not in in_skeleton:
                parent.n_children += 1
                parent.n_leaves += node.n_leaves
                parent.saved_bytes += node.saved_bytes
    # Nodes of the skeleton are numbered from 0, those of a shard from a number of its own.
    def number(i: int | None) -> int | None:
        return None if i is None else in_skeleton.get(i, (at + 1 << 32) + i)

    for start in range(0, len(nodes), ROWS_IN_BATCH):
        rows = [
            (
                number(i), number(node.parent), node.depth, node.conv_id,
                None if node.parent is None or node.parent in in_skeleton else nodes[node.parent].conv_id,
                node.n_convs, node.n_children, node.n_leaves, node.saved_bytes, node.text_bytes, at, i in in_skeleton, node.ends,
            )
            for i, node in enumerate(nodes[start : start + ROWS_IN_BATCH], start)
        ]
        yield pa.RecordBatch.from_arrays(
            [pa.array(column, kind) for column, kind in zip(zip(*rows, strict=True), _NODE.types, strict=True)], schema=_NODE
        )


def _join_parts(skeleton: Skeleton, parts: DataFrame) -> list[tuple]:
    """The finished nodes of the skeleton, from their sums over all shards."""
    sums = parts.groupBy("node_id").agg(
        F.first("depth").alias("depth"), F.min("conv_id").alias("conv_id"), F.first("text_bytes").alias("text_bytes"),
        *[F.sum(name).alias(name) for name in _COUNTS],
    )
    # One row for each node of the skeleton, which is on the driver already.
    found = {row.node_id: row.asDict() for row in sums.collect()}
    for i in reversed(range(len(skeleton.parents))):
        node, parent = found[i], found.get(skeleton.parents[i])
        node["n_leaves"] = node["n_leaves"] or 1
        node["saved_bytes"] += (node["n_convs"] - 1) * node["text_bytes"]
        if parent:
            parent["n_children"] += 1
            parent["n_leaves"] += node["n_leaves"]
            parent["saved_bytes"] += node["saved_bytes"]
    return [
        (i, parent, node["depth"], node["conv_id"], None if parent is None else found[parent]["conv_id"], *[node[c] for c in _COUNTS])
        for i, parent in enumerate(skeleton.parents) for node in [found[i]]
    ]


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """The trie of `turns` (conv_id, turn, role, text) as (nodes, ends).

    `nodes` has a row for every distinct sequence of first turns, from the empty one at depth 0: node_id,
    parent_id, depth, conv_id (the smallest conversation that starts so), parent_conv_id, n_convs, n_children,
    n_leaves (of its subtree) and saved_bytes: the text that need not be processed again, over its subtree,
    if every opening is processed once. `ends` lists the conversations that stop at a node: node_id, part and
    conv_ids, ascending within and over parts; a node that ends very many conversations has several parts.

    Null roles and texts count as empty. Turns are ordered by number, null first; equal numbers have a fixed
    but arbitrary order, and repeated rows count as turns. Turns without a conv_id are ignored. `conversations`
    may name conversations (conv_id) that have no turns; they end at the root. Without any conversation there
    is no node. Other columns are ignored. A conversation takes 20 bytes a turn in one row."""
    spark = turns.sparkSession
    paths = durable(conversation_paths(turns, conversations))
    size = paths.agg(F.sum(F.col("n_turns") + 1)).first()[0] or 0
    n_shards = max(spark.sparkContext.defaultParallelism, -(-size // SHARD_TURNS))
    # Copies of one conversation differ in conv_id, so they spread over shards too.
    shards = durable(
        paths.select("path", "conv_id").repartitionByRange(n_shards, "path", "conv_id")
        .sortWithinPartitions("path", "conv_id").withColumn("shard", F.spark_partition_id())
    )
    edges = shards.groupBy("shard").agg(F.min("path"), F.max("path")).orderBy("shard").collect()
    skeleton = skeleton_of([(bytes(first), bytes(last)) for _, first, last in edges])
    order = {row.shard: i for i, row in enumerate(edges)}
    walked = durable(shards.mapInArrow(partial(_walk_shard, skeleton, order), _NODE_DDL))

    columns = _NODE.names[: _NODE.names.index("text_bytes")]
    shared = spark.createDataFrame(
        _join_parts(skeleton, walked.where("in_skeleton")), ", ".join(f"{name} long" for name in columns)
    )
    # The skeleton has at most one path for each shard.
    above = F.broadcast(shared.selectExpr("node_id as parent_id", "conv_id as above"))
    own = walked.where("not in_skeleton").join(above, "parent_id", "left")
    nodes = own.withColumn("parent_conv_id", F.coalesce("parent_conv_id", "above")).select(columns).union(shared)
    return nodes, walked.where("size(ends) > 0").selectExpr("node_id", "shard as part", "ends as conv_ids")


def _digest_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    rows = chain.from_iterable(
        zip(batch.column("node_id").to_pylist(), batch.column("conv_ids"), strict=True) for batch in batches
    )
    for node_id, parts in groupby(rows, key=lambda row: row[0]):
        digest, comma = hashlib.sha256(), ""
        for _, conv_ids in parts:
            digest.update((comma + ",".join(map(str, conv_ids.as_py()))).encode())
            comma = ","
        yield pa.RecordBatch.from_pydict({"node_id": [node_id], "ends_sha256": [digest.hexdigest()]})


def digest_ends(ends: DataFrame) -> DataFrame:
    """(node_id, ends_sha256): a digest of the ids, joined by commas, of the conversations that stop at a node.
    Ids stream through it, so a node may end any number of them."""
    in_order = ends.repartition("node_id").sortWithinPartitions("node_id", "part")
    return in_order.mapInArrow(_digest_ids, "node_id long, ends_sha256 string")


def trie_report(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One flat row for each node of the trie, with a digest of the conversations that stop there."""
    nodes, ends = prefix_trie(turns, conversations)
    return nodes.join(digest_ends(ends), "node_id", "left").select(
        "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", F.col("saved_bytes").alias("saved_tokens"),
        F.coalesce("ends_sha256", F.lit(hashlib.sha256().hexdigest())).alias("ends_sha256"),
    )
