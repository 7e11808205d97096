"""Reply trees to conversations: paths, a choice among them, and their format.

A turn is written as ``[INST]role[/INST]text</s>``. Inside roles and texts the
control strings are broken up with a backslash, and backslashes are doubled,
so the format can be read back exactly. Only built-in SQL functions are used.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tabflow.session import materialize

CONTROL_STRINGS = ("<s>", "</s>", "[INST]", "[/INST]")
TURN, TEXT, END = "[INST]", "[/INST]", "</s>"


def escape(text: Column) -> Column:
    """The text with no control string left in it; NULL becomes empty."""
    text = F.replace(F.coalesce(text, F.lit("")), F.lit("\\"), F.lit("\\\\"))
    for control in CONTROL_STRINGS:
        text = F.replace(text, F.lit(control), F.lit(control[0] + "\\" + control[1:]))
    return text


def unescape(text: Column) -> Column:
    """Undoes ``escape``: one backslash less before every character."""
    return F.regexp_replace(text, r"(?s)\\(.)", "$1")


def root_to_leaf_paths(messages: DataFrame, per_tree: int | None = None) -> DataFrame:
    """Every path from a root to a leaf of every reply tree, or only the
    ``per_tree`` best of each tree.

    ``messages`` has ``tree``, ``id``, ``parent``, ``role``, ``text`` and
    ``score``. A message with no parent, or one that is not in its tree, is a
    root. Returns ``tree``, ``leaf``, the summed ``score``, ``length`` and
    ``turns``, an array of role and text. NULL trees are one tree; messages in
    a circle have no root and give no path; an id that repeats in its tree
    counts once, with the first role and text.

    Each self-join doubles how far up a message can see, so a thread of a
    thousand turns takes ten joins. They carry ids and scores only: texts are
    fetched once, for the paths that were chosen.
    """
    messages = materialize(messages.select("tree", "id", "parent", F.coalesce("score", F.lit(0.0)).cast("double").alias("score"), "role", "text"))
    same = lambda one, other: F.col("tree").eqNullSafe(F.col("t")) & (F.col(one) == F.col(other))
    reach = materialize(messages.groupBy("tree", "id").agg(F.min("parent").alias("up"), F.max("score").alias("score"), F.lit(1).cast("long").alias("length")))
    jumps, before = [], 0
    # Where no thread ended since the last join, the rest runs in circles.
    while (unfinished := reach.where("up is not null").count()) not in (0, before):
        jumps.append(reach.where("up is not null").select(F.col("tree").alias("t"), F.col("id").alias("below"), "up"))
        before = unfinished
        above = reach.select(F.col("tree").alias("t"), F.col("id").alias("known"), F.col("up").alias("next"), F.col("score").alias("more"), F.col("length").alias("longer"))
        reach = materialize(reach.join(above, same("up", "known"), "left").select(
            "tree", "id", F.col("next").alias("up"), (F.col("score") + F.coalesce("more", F.lit(0.0))).alias("score"), (F.col("length") + F.coalesce("longer", F.lit(0))).alias("length")))

    parents = messages.where("parent is not null").select(F.col("tree").alias("t"), F.col("parent").alias("answered")).distinct()
    leaves = reach.where("up is null").join(parents, same("id", "answered"), "left_anti").select("tree", F.col("id").alias("leaf"), "score", "length")
    if per_tree is not None:
        leaves = best_paths(leaves, per_tree)

    # Every distance is one sum of powers of two, so each message above a leaf is met once.
    path = ["tree", "leaf", "score", "length"]
    steps = leaves.select(*path, F.col("leaf").alias("node"), F.lit(0).cast("long").alias("place"))
    for nth, jump in reversed(list(enumerate(jumps))):
        higher = F.when(F.col("up").isNotNull(), F.struct(F.col("up").alias("node"), (F.col("place") - (1 << nth)).alias("place")))
        steps = steps.join(jump, same("node", "below"), "left").select(*path, F.inline(F.array_compact(F.array(F.struct("node", "place"), higher))))
    spoken = messages.select(F.col("tree").alias("t"), F.col("id").alias("said"), "role", "text")
    placed = steps.join(spoken, same("node", "said")).groupBy(*path).agg(F.sort_array(F.collect_list(F.struct("place", "role", "text"))).alias("placed"))
    first = F.filter("placed", lambda turn, i: ~turn["place"].eqNullSafe(F.get("placed", i - 1)["place"]))
    return placed.select(*path, F.transform(first, lambda turn: F.struct(turn["role"].alias("role"), turn["text"].alias("text"))).alias("turns"))


def best_paths(paths: DataFrame, per_tree: int = 1) -> DataFrame:
    """The ``per_tree`` paths of each tree with the highest score; ties go to
    the longer path, then to the one whose leaf comes first."""
    order = Window.partitionBy("tree").orderBy(F.desc("score"), F.desc("length"), "leaf")
    return paths.withColumn("branch", F.row_number().over(order)).where(F.col("branch") <= per_tree)


def format_paths(paths: DataFrame, learn_from: str = "assistant") -> DataFrame:
    """Adds ``formatted`` and ``loss_spans``: start (from 1) and length, in
    characters, of the escaped texts of the role to learn from."""
    written = F.transform("turns", lambda t: F.struct(
        F.concat(F.lit(TURN), escape(t["role"]), F.lit(TEXT)).alias("head"), escape(t["text"]).alias("body"), F.coalesce(t["role"] == learn_from, F.lit(False)).alias("learn")))
    step = lambda at, t: F.struct(
        (at["next"] + F.length(t["head"]) + F.length(t["body"]) + len(END)).alias("next"),
        F.when(t["learn"], F.concat(at["spans"], F.array(F.struct((at["next"] + F.length(t["head"])).alias("start"), F.length(t["body"]).alias("length"))))).otherwise(at["spans"]).alias("spans"))
    start = F.struct(F.lit(1).alias("next"), F.from_json(F.lit("[]"), "array<struct<start:int,length:int>>").alias("spans"))
    return (paths.withColumn("__written", written)
            .withColumn("formatted", F.array_join(F.transform("__written", lambda t: F.concat(t["head"], t["body"], F.lit(END))), ""))
            .withColumn("loss_spans", F.aggregate("__written", start, step)["spans"]).drop("__written"))


def read_turns(formatted: str | Column) -> Column:
    """The roles and texts that a formatted conversation was made from."""
    formatted = F.col(formatted) if isinstance(formatted, str) else formatted
    turns = F.split(formatted, END)
    return F.transform(F.slice(turns, 1, F.size(turns) - 1), lambda t: F.struct(
        unescape(F.substr(F.substring_index(t, TEXT, 1), F.lit(len(TURN) + 1))).alias("role"), unescape(F.substring_index(t, TEXT, -1)).alias("text")))


def read_spans(formatted: str, spans: str) -> Column:
    """All text under the spans, unescaped, with nothing between."""
    return F.array_join(F.transform(spans, lambda s: unescape(F.substr(F.col(formatted), s["start"], s["length"]))), "")


def conversation_trees(turns: DataFrame) -> DataFrame:
    """Messages for ``root_to_leaf_paths`` from rows of ``conv_id``, ``turn``,
    ``role`` and ``text``: each turn replies to the one before it. Rows with
    the same turn follow each other by role and text."""
    place = F.row_number().over(Window.partitionBy("conv_id").orderBy("turn", "role", "text"))
    return turns.withColumn("id", place).select(
        F.col("conv_id").alias("tree"), "id", (F.col("id") - 1).alias("parent"), F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"), F.lit(0.0).alias("score"))


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Formats every conversation and reads the result back: number of turns,
    digests of all turns and of the text to learn from, and lengths."""
    chosen = root_to_leaf_paths(conversation_trees(turns), per_tree=1)
    back = format_paths(chosen).select("tree", "formatted", read_turns("formatted").alias("turns"), read_spans("formatted", "loss_spans").alias("loss"))
    every = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return back.select(
        F.col("tree").alias("conv_id"), F.size("turns").cast("long").alias("n_turns"), F.sha2(every, 256).alias("turns_sha256"),
        F.length("loss").cast("long").alias("loss_chars"), F.sha2("loss", 256).alias("loss_sha256"), F.length("formatted").cast("long").alias("formatted_chars"))
