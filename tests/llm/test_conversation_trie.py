"""The conversation trie against a plain version that lists every prefix."""

from __future__ import annotations

import hashlib
import random

import pytest

from terralayer.llm import conversation_trie

SCHEMA = "conv_id long, turn long, role string, text string, depth string"


def plain_trie(conversations: dict[int, list[tuple[str, str]]]) -> set[tuple]:
    members, ends = {}, {}
    for conv_id, turns in sorted(conversations.items()):
        for depth in range(len(turns) + 1):
            members.setdefault(tuple(turns[:depth]), []).append(conv_id)
        ends.setdefault(tuple(turns), []).append(str(conv_id))
    rows = set()
    for node, ids in members.items():
        below = [n for n in members if n[: len(node)] == node]
        children = [n for n in below if len(n) == len(node) + 1]
        leaves = [n for n in below if not any(m[:-1] == n for m in below if m)]
        saved = sum((len(members[n]) - 1) * len(n[-1][1].encode()) for n in below if n)
        digest = hashlib.sha256(",".join(ends.get(node, [])).encode()).hexdigest()
        parent = members[node[:-1]][0] if node else None
        rows.add((ids[0], len(node), parent, len(ids), len(children), len(leaves), saved, digest))
    return rows


@pytest.mark.parametrize("shard_turns", [20, 200_000])
def test_trie_equals_the_plain_version(spark, monkeypatch, shard_turns):
    monkeypatch.setattr(conversation_trie, "SHARD_TURNS", shard_turns)
    draw = random.Random(3)
    # Made-up chats: few different turns, many copies of one chat, one deep chat, chats without turns.
    talks = {i: [(draw.choice(["user", ""]), draw.choice("aéb")) for _ in range(draw.randint(0, 5))] for i in range(80)}
    talks |= {i: [("user", "hi"), ("assistant", "oh é"), ("user", "")] for i in range(100, 160)}
    talks |= {i: [("user", "more")] * (40 + i % 2) for i in range(200, 204)}
    rows = [
        (i, turn or None, role or None, text or None, "x") for i, turns in talks.items() for turn, (role, text) in enumerate(turns)
    ]
    draw.shuffle(rows)
    turns = spark.createDataFrame([*rows, (None, 1, "user", "lost", "x")], SCHEMA)
    report = conversation_trie.trie_report(turns, spark.createDataFrame([(i,) for i in talks], "conv_id long"))
    got = [tuple(row) for row in report.collect()]
    assert len(got) == len(set(got)) and set(got) == plain_trie(talks)


def test_no_conversations(spark):
    assert conversation_trie.trie_report(spark.createDataFrame([], SCHEMA)).count() == 0
