"""Conversations from reply trees, formatted for chat training.

Messages point to the message they answer.  Every path from a root to a leaf is
one way the conversation went.  Iterative self-joins find each message's root,
depth and path score, doubling the distance covered each time; the best leaves
of each tree are chosen by score, and the same jumps lead back to the messages
on their paths.

In the formatted text control strings mark the turns.  A control string inside a
message gets a backslash after its first character, and one more if it has some
there already, which takes it out of force and can be undone exactly.
"""

from __future__ import annotations

import re
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.session import shared_dir

START, MIDDLE, END = "<|im_start|>", "<|im_sep|>", "<|im_end|>"
# What common chat formats use as control strings: <|...|>, <s>, </s>, <<SYS>>, [INST].
INSIDE = r"(?=\||/?s>|</?SYS>>)"
CONTROL = rf"(<\\*){INSIDE}|(\[\\*)(?=/?INST\])"


def escape(text: Column) -> Column:
    return F.regexp_replace(text, CONTROL, r"$1$2\\")


def unescape(text: str) -> str:
    return re.sub(rf"(<\\*)\\{INSIDE}|(\[\\*)\\(?=/?INST\])",
                  lambda m: m[1] or m[2], text)


def reply_paths(messages: DataFrame, paths_per_tree: int = 1) -> DataFrame:
    """``(tree, leaf, id, depth)``: the messages on the best paths of each tree.

    ``messages`` has ``tree``, ``id`` (unique in its tree), ``parent`` (null at a
    root) and ``score``.  Paths rank by the sum of their messages' scores, then
    by length, then by smaller leaf id.  An answer to a message that isn't there
    is a root.  Messages that answer each other in a circle have no root and are
    on no path, nor are messages whose ``tree`` or ``id`` is null.  An empty table gives no rows.
    """
    shared_dir(messages.sparkSession)
    base = messages.select("tree", "id", "parent", F.coalesce("score", F.lit(0.0)).cast("double").alias("score"))
    known = base.select("tree", F.col("id").alias("parent"), F.lit(True).alias("known"))
    reach = (base.join(known, ["tree", "parent"], "left")
             .select("tree", "id", F.when(F.col("known"), F.col("parent")).alias("up"), "score",
                     F.lit(1).alias("depth"))).checkpoint()
    leaves = reach.join(reach.select("tree", F.col("up").alias("id")), ["tree", "id"], "left_anti")
    arrived, climbing, jumps = [reach.where("up IS NULL")], reach.where("up IS NOT NULL"), []
    still_open, open_before = climbing.count(), None
    # some message arrives in each round; those that never do go round in circles
    while still_open and still_open != open_before:
        jumps.append(climbing.select("tree", "id", "up"))
        a, b = climbing.alias("a"), reduce(DataFrame.unionByName, arrived, climbing).alias("b")
        moved = (a.join(b, (F.col("a.tree") == F.col("b.tree")) & (F.col("a.up") == F.col("b.id")))
                 .select("a.tree", "a.id", "b.up", (F.col("a.score") + F.col("b.score")).alias("score"),
                         (F.col("a.depth") + F.col("b.depth")).alias("depth"))).checkpoint()
        arrived.append(moved.where("up IS NULL"))
        climbing = moved.where("up IS NOT NULL")
        still_open, open_before = climbing.count(), still_open
    placed = reduce(DataFrame.unionByName, arrived)
    best = Window.partitionBy("tree").orderBy(F.desc("score"), F.desc("depth"), "id")
    ends = (placed.join(leaves.select("tree", "id"), ["tree", "id"])
            .withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= paths_per_tree)
            .select("tree", F.col("id").alias("leaf"), "id"))
    found = [ends.checkpoint()]
    for jump in reversed(jumps):
        found.append(reduce(DataFrame.unionByName, found).join(jump, ["tree", "id"])
                     .select("tree", "leaf", F.col("up").alias("id")).checkpoint())
    return (reduce(DataFrame.unionByName, found).join(placed, ["tree", "id"])
            .select("tree", "leaf", "id", "depth"))


def format_conversations(turns: DataFrame) -> DataFrame:
    """``(tree, leaf, formatted, loss_spans)`` from ``(tree, leaf, depth, role,
    text)``, one row per path.

    ``loss_spans`` lists start and end, in code points of ``formatted``, of the
    assistant's texts.  A null role or text is empty.
    """
    turn = turns.select(
        "tree", "leaf", "depth", (F.col("role") == "assistant").alias("learn"),
        F.concat(F.lit(START), escape(F.coalesce("role", F.lit(""))), F.lit(MIDDLE)).alias("head"),
        escape(F.coalesce("text", F.lit(""))).alias("body"))
    path = Window.partitionBy("tree", "leaf").orderBy("depth")
    length = F.length("head") + F.length("body") + len(END)
    start = F.sum(length).over(path.rowsBetween(Window.unboundedPreceding, 0)) - length + F.length("head")
    placed = turn.withColumn("start", start.cast("long"))
    part = F.struct("depth", F.concat("head", "body", F.lit(END)).alias("text"),
                    F.when(F.col("learn"), F.struct("start", (F.col("start") + F.length("body")).alias("end")))
                    .alias("span"))
    return (placed.groupBy("tree", "leaf").agg(F.array_sort(F.collect_list(part)).alias("parts"))
            .select("tree", "leaf", F.array_join(F.transform("parts", lambda p: p["text"]), "").alias("formatted"),
                    F.filter(F.transform("parts", lambda p: p["span"]), lambda s: s.isNotNull())
                    .alias("loss_spans")))


def best_conversations(messages: DataFrame, paths_per_tree: int = 1) -> DataFrame:
    """Format the best paths of each reply tree; see ``reply_paths`` for the
    columns of ``messages``, which also has ``role`` and ``text``."""
    words = messages.select("tree", "id", F.col("role").cast("string"), F.col("text").cast("string"))
    return format_conversations(reply_paths(messages, paths_per_tree).join(words, ["tree", "id"]))


def read_turns(formatted: str) -> list[tuple[str, str]]:
    """The (role, text) pairs of a formatted conversation, as they were."""
    turns = [turn[len(START):].split(MIDDLE, 1) for turn in formatted.split(END)[:-1]]
    return [(unescape(role), unescape(text)) for role, text in turns]


def chain_of_turns(turns: DataFrame) -> DataFrame:
    """Messages of linear conversations, ``(conv_id, turn, role, text)``, as reply
    trees: each row answers the one before it.  Rows with the same turn follow
    each other by role and text, null turns come first."""
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    number = F.row_number().over(order)
    return (turns.select(F.col("conv_id").alias("tree"), number.alias("id"), "role", "text")
            .withColumn("parent", F.when(F.col("id") > 1, F.col("id") - 1))
            .withColumn("score", F.lit(1.0)))
