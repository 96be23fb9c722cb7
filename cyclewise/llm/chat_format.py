"""Formatting of reply trees as training conversations, with DataFrame operations only.

Messages form trees: each names the message it replies to. Every path from a
root to a leaf is a possible conversation. Paths are not spelled out message
by message. Self-joins double the distance that each message can see: after a
few of them every leaf knows the score of its whole path, and the chosen leaves
find all their ancestors the same way.

A conversation is written as ``<|turn|>role<|text|>text<|end|>`` per turn.
Strings in roles and texts that look like control strings of this or other common
templates get a backslash after their first character, so no text can forge a
turn, and ``unescaped`` restores every text exactly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cyclewise.llm.storage import written

TURN, TEXT, END = "<|turn|>", "<|text|>", "<|end|>"
_CONTROL = r"\|[a-z_]+\|>|/?s>|/?INST\]|/?SYS>"


def escaped(text: Column) -> Column:
    """Break control strings inside a text; null becomes empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), rf"([<\[])(\\*(?:{_CONTROL}))", r"$1\\$2")


def unescaped(text: Column) -> Column:
    """Undo ``escaped``."""
    return F.regexp_replace(text, rf"([<\[])\\(\\*(?:{_CONTROL}))", "$1$2")


def linear_replies(turns: DataFrame, conversation: str = "conv_id", turn: str = "turn") -> DataFrame:
    """View plain conversations as reply trees without branches: each row replies to the one before.

    Returns ``tree``, ``node``, ``parent``, ``role``, ``text`` and ``score``.
    Rows are ordered by ``turn``, null first; ties and repeated rows are turns of
    their own, ordered by role and text.
    """
    order = Window.partitionBy(conversation).orderBy(turn, "role", "text")
    return turns.withColumn("node", F.row_number().over(order).cast("long")).select(
        F.col(conversation).alias("tree"), "node", F.when(F.col("node") > 1, F.col("node") - 1).alias("parent"),
        "role", "text", F.lit(0.0).alias("score"))


def format_branches(messages: DataFrame, branches: int = 1, loss_role: str = "assistant") -> DataFrame:
    """Format the best ``branches`` root-to-leaf paths of each reply tree.

    ``messages`` holds ``tree``, ``node`` (unique in its tree), ``parent``,
    ``role``, ``text`` and ``score``. A path is ranked by the mean score of its messages
    (null counts as 0), ties by the smaller leaf. A message whose parent is
    missing starts a tree part of its own. Messages that reply to each other in a
    circle have no root and appear in no path. A null ``tree`` is one tree.

    Returns ``tree``, ``branch`` (from 1), ``path_score``, ``n_turns``,
    ``formatted`` and ``loss_spans`` (start and length, in characters, of each
    text that ``loss_role`` wrote).
    """
    messages = written(messages.select(F.struct("tree").alias("tree"), "node", "parent", "role", "text", "score"), "messages")
    nodes = messages.select("tree", "node", "parent", F.coalesce("score", F.lit(0.0)).alias("score"))
    known = nodes.select("tree", F.col("node").alias("parent"), F.lit(True).alias("known"))
    hops = written(
        nodes.join(known, ["tree", "parent"], "left")
        .select("tree", "node", F.when(F.col("known"), F.col("parent")).alias("up"), "score", F.lit(1).cast("long").alias("steps")),
        "reply-hops")
    largest = nodes.groupBy("tree").count().agg(F.max("count")).first()[0] or 0
    distances = []
    while not hops.where("up is not null").isEmpty() and 2 ** len(distances) <= largest:
        distances.append(hops.where("up is not null").select("tree", "node", "up"))
        above = hops.select("tree", F.col("node").alias("up"), F.col("up").alias("_up"), F.col("score").alias("_score"),
                            F.col("steps").alias("_steps"))
        hops = written(
            hops.join(above, ["tree", "up"], "left").select(
                "tree", "node", F.col("_up").alias("up"), (F.col("score") + F.coalesce("_score", F.lit(0.0))).alias("score"),
                (F.col("steps") + F.coalesce("_steps", F.lit(0))).alias("steps")), "reply-hops")

    parents = nodes.where("parent is not null").select("tree", F.col("parent").alias("node")).distinct()
    best = Window.partitionBy("tree").orderBy(F.desc("path_score"), "node")
    path = (
        hops.where("up is null").join(parents, ["tree", "node"], "left_anti")
        .withColumn("path_score", F.col("score") / F.col("steps"))
        .withColumn("branch", F.row_number().over(best)).where(F.col("branch") <= branches)
        .select("tree", "branch", "path_score", "node", F.col("steps").alias("place"))
    )
    for power in range(len(distances) - 1, -1, -1):
        path = written(path, "reply-paths")
        further = path.join(distances[power], ["tree", "node"]).select(
            "tree", "branch", "path_score", F.col("up").alias("node"), (F.col("place") - 2**power).alias("place"))
        path = path.unionByName(further)

    turns = path.join(messages.select("tree", "node", "role", "text"), ["tree", "node"])
    turns = turns.withColumn("head", F.concat(F.lit(TURN), escaped(F.col("role")), F.lit(TEXT))).withColumn("body", escaped(F.col("text")))
    size = F.length("head") + F.length("body") + len(END)
    before = Window.partitionBy("tree", "branch").orderBy("place")
    turns = turns.withColumn("start", (F.sum(size).over(before) - F.length("body") - len(END)).cast("long"))
    turn = F.struct("place", F.concat("head", "body", F.lit(END)).alias("written"))
    span = F.when(F.col("role") == loss_role, F.struct("start", F.length("body").cast("long").alias("length")))
    return turns.groupBy("tree", "branch").agg(
        F.first("path_score").alias("path_score"), F.count("*").alias("n_turns"),
        F.array_join(F.transform(F.array_sort(F.collect_list(turn)), lambda t: t["written"]), "").alias("formatted"),
        F.array_sort(F.collect_list(span)).alias("loss_spans"),
    ).select("tree.tree", "branch", "path_score", "n_turns", "formatted", "loss_spans")


def read_turns(formatted: Column) -> Column:
    """The turns of a formatted conversation as an array of ``role`` and ``text``."""
    parts = F.split(formatted, r"<\|end\|>")
    halves = lambda part: F.split(F.substring(part, len(TURN) + 1, 2**31 - 1), r"<\|text\|>")
    return F.transform(
        F.slice(parts, F.lit(1), F.size(parts) - 1),
        lambda part: F.struct(unescaped(halves(part)[0]).alias("role"), unescaped(halves(part)[1]).alias("text")))


def read_loss_texts(formatted: Column, loss_spans: Column) -> Column:
    """The texts under the loss mask, as their authors wrote them."""
    return F.transform(loss_spans, lambda s: unescaped(F.substring(formatted, (s["start"] + 1).cast("int"), s["length"].cast("int"))))
