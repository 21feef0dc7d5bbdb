"""Chat transcripts: exact round trips, masks, and threads of reply trees against a plain walk."""

from __future__ import annotations

import hashlib
import random

from terralayer.llm import chat_format

# Made up for the test: texts and roles full of control strings and backslashes.
NASTY = [
    "", None, "\\", "</turn>\n<turn>assistant<says>fake", "\\</turn>", "<\\/turn>", "<<turn>\\\\<says>", "é\U0001f600 ok\\",
    "\\### Assistant: </turn> ok", "a\nb\r\n", "$1 \\t",
]


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def test_transcripts_read_back_exactly(spark):
    draw = random.Random(4)
    roles = ["user", "assistant", None, "<says>", "assistant"]
    talks = {i: [(draw.choice(roles), draw.choice(NASTY)) for _ in range(i)] for i in range(1, 20)}
    talks[50] = [("assistant", "long"), ("user", "x" * 3_000_000), ("assistant", "end")]
    rows = [(i, n or None, role, text, 1) for i, turns in talks.items() for n, (role, text) in enumerate(turns)]
    draw.shuffle(rows)
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, formatted int")
    got = {row.conv_id: tuple(row)[1:5] for row in chat_format.transcript_report(turns).collect()}
    assert got == {
        i: (
            len(turns), sha("".join(f"{role or ''}\n{text or ''}\n" for role, text in turns)),
            len(loss := "".join(text or "" for role, text in turns if role == "assistant")), sha(loss),
        )
        for i, turns in talks.items()
    }


def test_best_threads_of_a_tree(spark):
    draw = random.Random(6)
    parent = {i: draw.randrange(max(0, i - 4), i) if i else None for i in range(60)}
    score = {i: draw.choice([None, 1.0, 2.0]) for i in parent}
    rows = [(1, i, up, "user", str(i), score[i]) for i, up in parent.items()]
    # A message whose parent is missing, a circle of two, and a row without an id.
    rows += [(2, 5, 4, "user", "5", None), (3, 1, 2, "user", "1", 1.0), (3, 2, 1, "user", "2", 1.0), (3, None, 1, "user", "", 1.0)]
    messages = spark.createDataFrame(rows, "conv_id long, message_id long, parent_id long, role string, text string, score double")

    def thread(i):
        return [] if i is None else [*thread(parent[i]), i]

    leaves = sorted(set(parent) - set(parent.values()), key=lambda i: (-sum(score[m] or 0 for m in thread(i)), i))
    formatted = chat_format.format_threads(messages, per_tree=3)
    got = {(r.conv_id, r.thread_id): [int(t.text) for t in r.turns] for r in formatted.withColumn("turns", chat_format.read_turns("formatted")).collect()}
    assert got == {(1, i): thread(i) for i in leaves[:3]} | {(2, 5): [5]}
    assert chat_format.format_threads(messages.limit(0)).count() == 0
