"""Format reply trees as training conversations, and read formatted conversations back.

Messages form trees: each replies to a parent.  Self-joins that double the steps towards the
root follow all root-to-leaf paths in a number of rounds that grows with the logarithm of
the depth.  Branches are ranked by their mean score; only the chosen paths are then walked
and become one text each, with marked turns and a loss mask over what the assistant says.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from doseflow.session import ensure_checkpoint_dir

TURN, TEXT, END = "<|turn|>", "<|text|>", "<|end|>"
#: Control strings of this template and of common chat models, after their first character.
CONTROL = r"(\|[A-Za-z_]+\|>|/?s>|/?INST\]|<?/?SYS>>)"
TRAINED_ROLE = "assistant"


def escape(text: Column) -> Column:
    """Put a backslash after the first character of every control string.

    A control string that already holds backslashes there gets one more, so
    :func:`unescape` restores every text exactly.
    """
    return F.regexp_replace(text, r"([<\[])(\\*)" + CONTROL, r"$1\\$2$3")


def unescape(text: Column) -> Column:
    """Undo :func:`escape`."""
    return F.regexp_replace(text, r"([<\[])\\(\\*)" + CONTROL, r"$1$2$3")


def replies_of_conversations(conversations: DataFrame) -> DataFrame:
    """Messages of plain conversations (conv_id, turn, role, text): each replies to the one before.

    Rows without a turn come first; rows of one turn are ordered by role and text.
    """
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    numbered = conversations.select(F.col("conv_id").alias("tree"), "role", "text",
                                    F.row_number().over(order).cast("long").alias("message"))
    return numbered.select("tree", "message", F.when(F.col("message") > 1, F.col("message") - 1).alias("parent"),
                           "role", "text", F.lit(0.0).alias("score"))


def _on(tree: str, message: str) -> Column:
    """Join condition with the columns ``t`` and ``m`` of another table."""
    return F.col("t").eqNullSafe(F.col(tree)) & (F.col("m") == F.col(message))


def climb(messages: DataFrame) -> tuple[DataFrame, list[DataFrame]]:
    """Scores of all paths, and jumps by which any path can be walked.

    ``messages`` has one row per (tree, message), with parent and score.  A message whose
    parent is null or missing starts a path; a null score counts as zero.  Replies that form
    a cycle raise a ValueError.

    Returns (tree, leaf, score) with the mean score of each root-to-leaf path, and for every
    power of two the table (tree, message, above) of messages that have an ancestor so many
    steps up.  Each self-join doubles the steps; no row ever holds a path.
    """
    ensure_checkpoint_dir(messages.sparkSession)
    nodes = messages.select("tree", "message", F.col("parent").alias("above"), F.coalesce("score", F.lit(0.0)).alias("total"),
                            F.lit(1).alias("steps")).checkpoint()
    complete, waiting = nodes.where("above IS NULL"), nodes.where("above IS NOT NULL")
    jumps: list[DataFrame] = []
    number = nodes.count()
    while not waiting.isEmpty():
        if 1 << len(jumps) > number:  # more steps up than there are messages
            raise ValueError("Replies form a cycle")
        jumps.append(waiting.select("tree", "message", "above"))
        upper = complete.unionByName(waiting).select(
            F.col("tree").alias("t"), F.col("message").alias("m"), F.col("above").alias("next"),
            F.col("total").alias("more"), F.col("steps").alias("further"))
        longer = waiting.join(upper, _on("tree", "above"), "left").select(
            "tree", "message", F.col("next").alias("above"), (F.col("total") + F.coalesce("more", F.lit(0.0))).alias("total"),
            (F.col("steps") + F.coalesce("further", F.lit(0))).alias("steps")).checkpoint()
        complete = complete.unionByName(longer.where("above IS NULL"))
        waiting = longer.where("above IS NOT NULL")
    parents = nodes.select(F.col("tree").alias("t"), F.col("above").alias("m")).where("m IS NOT NULL").distinct()
    leaves = complete.join(parents, _on("tree", "message"), "left_anti")
    return leaves.select("tree", F.col("message").alias("leaf"), (F.col("total") / F.col("steps")).alias("score")), jumps


def walk(leaves: DataFrame, jumps: list[DataFrame]) -> DataFrame:
    """(tree, leaf, score, message, up) for every message of the given leaves' paths, ``up`` steps above the leaf.

    The longest jumps come first, and each doubles the known messages at most.
    """
    known = leaves.select("*", F.col("leaf").alias("message"), F.lit(0).alias("up"))
    for power, jump in reversed(list(enumerate(jumps))):
        above = known.join(jump.select(F.col("tree").alias("t"), F.col("message").alias("m"), "above"), _on("tree", "message"))
        known = known.unionByName(above.select("tree", "leaf", "score", F.col("above").alias("message"),
                                               (F.col("up") + (1 << power)).alias("up"))).checkpoint()
    return known


def format_replies(messages: DataFrame, branches: int = 1) -> DataFrame:
    """Format the best ``branches`` paths of every tree, one conversation per row.

    Columns: tree, leaf, score, formatted, loss_mask (start and end of each trained text, in
    characters of ``formatted``).  Null roles and texts count as empty.  Ties between
    branches go to the smaller leaf.
    """
    best = Window.partitionBy("tree").orderBy(F.desc("score"), "leaf")
    leaves, jumps = climb(messages)
    chosen = leaves.withColumn("_rank", F.row_number().over(best)).where(F.col("_rank") <= branches).drop("_rank")
    said = messages.select(F.col("tree").alias("t"), F.col("message").alias("m"),
                           escape(F.coalesce("role", F.lit(""))).alias("role"),
                           escape(F.coalesce("text", F.lit(""))).alias("text"))
    turns = walk(chosen, jumps).join(said, _on("tree", "message"))
    grouped = turns.groupBy("tree", "leaf", "score").agg(
        F.array_sort(F.collect_list(F.struct((-F.col("up")).alias("at"), "role", "text"))).alias("turns"))
    mask = F.aggregate(
        "turns", F.expr("named_struct('at', 0, 'spans', cast(array() AS array<struct<start:int,end:int>>))"),
        _next_span, lambda state: state["spans"])
    text = F.array_join(F.transform("turns", lambda t: F.concat(
        F.lit(TURN), t["role"], F.lit(TEXT), t["text"], F.lit(END))), "")
    return grouped.select("tree", "leaf", "score", text.alias("formatted"), mask.alias("loss_mask"))


def _next_span(state: Column, turn: Column) -> Column:
    start = state["at"] + len(TURN + TEXT) + F.length(turn["role"])
    end = start + F.length(turn["text"])
    span = F.array(F.struct(start.alias("start"), end.alias("end")))
    return F.struct((end + len(END)).alias("at"), F.when(
        turn["role"] == TRAINED_ROLE, F.concat(state["spans"], span)).otherwise(state["spans"]).alias("spans"))


def read_turns(formatted: Column) -> Column:
    """Turns of a formatted conversation, as ``array<struct<role, text>>``."""
    pieces = F.filter(F.split(formatted, re.escape(TURN)), lambda piece: piece != "")
    parts = F.transform(pieces, lambda piece: F.split(piece, f"{re.escape(TEXT)}|{re.escape(END)}"))
    return F.transform(parts, lambda p: F.struct(unescape(p[0]).alias("role"), unescape(p[1]).alias("text")))


def trained_text(formatted: Column, loss_mask: Column) -> Column:
    """All text under the loss mask, as it was before formatting."""
    return F.array_join(F.transform(loss_mask, lambda s: unescape(
        F.substring(formatted, s["start"] + 1, s["end"] - s["start"]))), "")
