"""Format reply trees as chat transcripts for training, with a mask for the text to learn.

Replies form trees. Repeated self-joins double how far each message sees up its tree, so a thread of n
messages takes log n joins. The threads of a tree are ranked by their scores, and each chosen thread becomes
one transcript:

    <turn>user<says>Hello</turn>
    <turn>assistant<says>Hi</turn>

Control strings inside a text are marked with a backslash, so any transcript can be read back exactly. All of
it is DataFrame work.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from terralayer.llm.tables import durable, stored

TURN, SAYS, END = "<turn>", "<says>", "</turn>"
LEARNT_ROLE = "assistant"


def escape(text: Column) -> Column:
    """`text` without control strings: a backslash stands behind their `<`, and before each backslash."""
    text = F.replace(text, F.lit("\\"), F.lit("\\\\"))
    for control in (TURN, SAYS, END):
        text = F.replace(text, F.lit(control), F.lit("<\\" + control[1:]))
    return text


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"\\(.)", "$1")


def replies_in_order(turns: DataFrame) -> DataFrame:
    """Turns (conv_id, turn, role, text) as messages that each reply to the turn before.

    Null turns come first; equal turns have a fixed but arbitrary order."""
    by_turn = Window.partitionBy("conv_id").orderBy(F.asc_nulls_first("turn"), F.asc_nulls_first("role"), "tie")
    number = F.row_number().over(by_turn).cast("long")
    numbered = turns.select("conv_id", "turn", "role", "text", F.xxhash64("text").alias("tie")).withColumn("message_id", number)
    parent = F.when(F.col("message_id") > 1, F.col("message_id") - 1)
    return numbered.select("conv_id", "message_id", parent.alias("parent_id"), "role", "text", F.lit(0.0).alias("score"))


def _climb(messages: DataFrame) -> tuple[list[DataFrame], DataFrame]:
    """(jumps, scores). The k-th of `jumps` has (conv_id, message_id, up) for every message that is at least
    2**k replies below its root, `up` being the message that far above it. `scores` has (conv_id, message_id,
    score) with the sum over each message's way to the root."""
    score = F.coalesce("score", F.lit(0.0)).cast("double").alias("score")
    tree = durable(messages.select("conv_id", "message_id", "parent_id", score))
    known = tree.select("conv_id", F.col("message_id").alias("up"), F.lit(True).alias("known"))
    found = tree.withColumnRenamed("parent_id", "up").join(known, ["conv_id", "up"], "left")
    state = durable(found.select("conv_id", "message_id", F.when(F.col("known"), F.col("up")).alias("up"), "score"))
    jumps = []
    n_messages = tree.count()
    while 2 ** len(jumps) <= n_messages and not (below := state.where("up is not null")).isEmpty():
        jumps.append(below.select("conv_id", "message_id", "up"))
        above = state.selectExpr("conv_id", "message_id as up", "up as next", "score as more")
        moved = below.join(above, ["conv_id", "up"]).selectExpr("conv_id", "message_id", "next as up", "score + more as score")
        state = durable(state.where("up is null").union(moved))
    return jumps, state.where("up is null").select("conv_id", "message_id", "score")


def best_threads(messages: DataFrame, per_tree: int) -> DataFrame:
    """(conv_id, thread_id, message_id, above): the messages of the chosen threads of each conversation.

    A thread runs from a root to a message without replies, which names it; `above` counts the replies from
    the message down to there."""
    jumps, scores = _climb(messages)
    leaves = scores
    if jumps:
        leaves = scores.join(jumps[0].selectExpr("conv_id", "up as message_id"), ["conv_id", "message_id"], "left_anti")
    by_score = Window.partitionBy("conv_id").orderBy(F.desc("score"), "message_id")
    threads = leaves.withColumn("place", F.row_number().over(by_score)).where(F.col("place") <= per_tree).select(
        "conv_id", F.col("message_id").alias("thread_id"), "message_id", F.lit(0).cast("long").alias("above")
    )
    # Every distance is one sum of powers of two, so each message of a thread comes up once.
    for k, jump in reversed(list(enumerate(jumps))):
        here = F.struct("message_id", "above")
        there = F.struct(F.col("up").alias("message_id"), (F.col("above") + 2**k).alias("above"))
        both = F.when(F.col("up").isNull(), F.array(here)).otherwise(F.array(here, there))
        threads = threads.join(jump, ["conv_id", "message_id"], "left").select("conv_id", "thread_id", F.inline(both))
    return threads


def format_threads(messages: DataFrame, per_tree: int = 1) -> DataFrame:
    """(conv_id, thread_id, formatted, learnt) of the `per_tree` best threads of each conversation.

    `messages` has conv_id, message_id (unique within a conversation), parent_id, role, text and score. A
    thread's score is the sum over its messages, null counting 0; of equal ones the smaller message_id wins.
    `learnt` lists where the assistant's texts stand in `formatted`, as (start, size) in UTF-8 bytes.

    Null roles and texts count as empty. A message whose parent is null or missing begins a tree; a
    conversation may have several. Messages that reply to each other in a circle are in no thread. Rows
    without conv_id or message_id are ignored, and so are other columns. A transcript must fit in one row."""
    messages = messages.where("conv_id is not null and message_id is not null")
    # Parquet has a known size, so a small table is broadcast and texts stay where they are.
    threads = stored(best_threads(messages, per_tree), "threads")
    head = F.concat(F.lit(TURN), escape(F.coalesce("role", F.lit(""))), F.lit(SAYS))
    pieces = messages.select(
        "conv_id", "message_id", head.alias("head"), escape(F.coalesce("text", F.lit(""))).alias("body"),
        F.coalesce(F.col("role") == LEARNT_ROLE, F.lit(False)).alias("learn"),
    )
    size = F.octet_length("head") + F.octet_length("body") + len(END) + 1
    before = Window.partitionBy("conv_id", "thread_id").orderBy(F.desc("above")).rowsBetween(Window.unboundedPreceding, -1)
    placed = pieces.join(threads, ["conv_id", "message_id"]).withColumn(
        "start", (F.coalesce(F.sum(size).over(before), F.lit(0)) + F.octet_length("head")).cast("int")
    )
    said = F.concat("head", "body", F.lit(END + "\n"))
    turn = F.struct("start", F.octet_length("body").alias("size"), "learn", said.alias("said"))
    gathered = placed.groupBy("conv_id", "thread_id").agg(F.array_sort(F.collect_list(turn)).alias("turns"))
    learnt = F.transform(F.filter("turns", lambda t: t["learn"]), lambda t: F.struct(t["start"], t["size"]))
    return gathered.select("conv_id", "thread_id", F.array_join("turns.said", "").alias("formatted"), learnt.alias("learnt"))


def read_turns(formatted: str) -> Column:
    """The turns (role, text) of a transcript."""
    turns = F.split(formatted, f"{END}\n")
    parts = F.transform(F.slice(turns, 1, F.size(turns) - 1), lambda turn: F.split(F.substr(turn, F.lit(len(TURN) + 1)), SAYS))
    return F.transform(parts, lambda part: F.struct(unescape(part[0]).alias("role"), unescape(part[1]).alias("text")))


def read_learnt(formatted: str, learnt: str) -> Column:
    """All text under the mask, joined."""
    # The array holds the bytes once for all spans.
    texts = F.transform(
        F.array(F.encode(formatted, "UTF-8")),
        lambda data: F.transform(learnt, lambda span: F.decode(F.substring(data, span["start"] + 1, span["size"]), "UTF-8")),
    )
    return unescape(F.array_join(texts[0], ""))


def transcript_report(turns: DataFrame) -> DataFrame:
    """Per conversation, figures read back from its transcript: turns, text under the mask, and digests."""
    read = format_threads(replies_in_order(turns)).select(
        "conv_id", F.char_length("formatted").cast("long").alias("formatted_chars"),
        read_turns("formatted").alias("turns"), read_learnt("formatted", "learnt").alias("loss"),
    )
    flat = F.transform("turns", lambda turn: F.concat(turn["role"], F.lit("\n"), turn["text"], F.lit("\n")))
    return read.select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(F.array_join(flat, ""), 256).alias("turns_sha256"),
        F.char_length("loss").cast("long").alias("loss_chars"), F.sha2("loss", 256).alias("loss_sha256"), "formatted_chars",
    )
