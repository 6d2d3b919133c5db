"""Reply trees as training conversations, one for each chosen path from the first message to a last one.

1. **Depths.**  Each message points at the one it replies to.  Joining the messages with themselves along these
   pointers doubles their reach each time and adds up depths and scores, until all reach a first message.
2. **Ranks.**  The messages without replies end the branches of a tree; branches rank by the sum of their scores.
3. **Paths.**  Messages at a depth divisible by 2, 4, 8 ... keep the ids of as many messages up to there, each level
   joined from the one before.  A branch of depth 13 joins one message of the levels 1, 4 and 8.
4. **Texts** meet their paths in one join by tree, and are put together in the template.

The template writes ``<|im_start|>role``, a new line, the text, ``<|im_end|>`` and a new line.  Inside roles and texts a backslash
after the ``<`` of each ``<|`` keeps them from being read as marks; :func:`turns_of` takes it out again.

Null roles and texts are empty ones.  A reply to a message that is missing begins a tree of its own; messages whose
replies lead back to themselves, and rows without tree_id or message_id, belong to no path.  Of rows with one
tree_id and message_id the smallest is kept.  Empty tables give no rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from paidtrail.llm.storage import stored

START, END, NEW_LINE = "<|im_start|>", "<|im_end|>\n", "<|newline|>"


def escaped(text: Column) -> Column:
    """``text`` without ``<|``: a backslash is added between the two."""
    return F.regexp_replace(text, r"<(\\*)\|", r"<$1\\|")


def unescaped(text: Column) -> Column:
    return F.regexp_replace(text, r"<(\\*)\\\|", "<$1|")


def turns_of(formatted: Column) -> Column:
    """Roles and texts read back from a formatted conversation."""
    def turn(piece: Column) -> Column:
        role = F.substring_index(piece, "\n", 1)
        text = F.substr(piece, F.char_length(role) + 2)
        role = F.substr(role, F.lit(len(START) + 1))
        return F.struct(unescaped(F.replace(role, F.lit(NEW_LINE), F.lit("\n"))).alias("role"), unescaped(text).alias("text"))
    pieces = F.split(formatted, r"<\|im_end\|>\n", -1)
    return F.transform(F.slice(pieces, F.lit(1), F.size(pieces) - 1), turn)


def trained_texts(formatted: Column, trained: Column) -> Column:
    """The texts that the ranges in ``trained`` cut out of a formatted conversation."""
    return F.transform(trained, lambda r: unescaped(F.substr(formatted, r["start"] + 1, r["length"])))


def _with_depths(replies: DataFrame) -> DataFrame:
    """Add depth, counted from 1, and total, the sum of scores from the first message."""
    reached = replies.withColumns({"up": F.col("parent_id"), "depth": F.lit(1), "total": F.coalesce("score", F.lit(0.0))}).drop("score")
    before = None
    while True:
        reached = stored(reached)
        waiting = reached.where("up is not null").count()
        if waiting in (0, before):
            # No fewer than before: the rest go round in circles.
            return reached.where("up is null").drop("up")
        before = waiting
        ahead = reached.select("tree_id", F.col("message_id").alias("up"), F.col("up").alias("next"),
                               F.col("depth").alias("more"), F.col("total").alias("further"))
        reached = reached.where("up is null").unionByName(
            reached.where("up is not null").join(ahead, ["tree_id", "up"], "left").select(
                "tree_id", "message_id", "parent_id", F.col("next").alias("up"),
                (F.col("depth") + F.coalesce("more", F.lit(0))).alias("depth"),
                (F.col("total") + F.coalesce("further", F.lit(0.0))).alias("total")))


def best_paths(replies: DataFrame, keep: int | None = None) -> DataFrame:
    """The ``keep`` best branches of each tree, or all: tree_id, leaf_id, rank, score and path, the ids from the top.

    ``replies`` has tree_id, message_id, parent_id (null for a first message) and score (null counts as 0).
    Of branches with equal scores the longer one ranks first, then the one with the smaller leaf_id.
    """
    once = replies.where("tree_id is not null and message_id is not null").groupBy("tree_id", "message_id") \
        .agg(F.min(F.struct("parent_id", F.col("score").cast("double").alias("score"))).alias("x")).select("tree_id", "message_id", "x.*")
    messages = _with_depths(once)
    answered = messages.select("tree_id", F.col("parent_id").alias("message_id"))
    order = Window.partitionBy("tree_id").orderBy(F.desc("total"), F.desc("depth"), "message_id")
    branches = messages.join(answered, ["tree_id", "message_id"], "left_anti").withColumn("rank", F.row_number().over(order))
    if keep is not None:
        branches = branches.where(F.col("rank") <= keep)
    none = F.array().cast(f"array<{dict(messages.dtypes)['message_id']}>")
    branches = stored(branches.select("tree_id", F.col("message_id").alias("leaf_id"), "rank", F.col("total").alias("score"),
                                      F.col("message_id").alias("at"), "depth", none.alias("path")))
    deepest = branches.agg(F.max("depth")).first()[0] or 0
    stations = messages.select("tree_id", F.col("message_id").alias("at"), "depth", F.col("parent_id").alias("up"),
                               F.array("message_id").alias("ids"))
    for level in range(deepest.bit_length()):
        takes = F.col("depth").bitwiseAND(1 << level) != 0
        longer = branches.where(takes).join(stations.drop("depth"), ["tree_id", "at"]).select(
            "tree_id", "leaf_id", "rank", "score", F.col("up").alias("at"), "depth", F.concat("ids", "path").alias("path"))
        branches = stored(branches.where(~takes).unionAll(longer.select(branches.columns)))
        if 2 << level <= deepest:
            ahead = stations.select("tree_id", F.col("at").alias("up"), F.col("up").alias("next"), F.col("ids").alias("before"))
            stations = stored(stations.where(F.col("depth") % (2 << level) == 0).join(ahead, ["tree_id", "up"]).select(
                "tree_id", "at", "depth", F.col("next").alias("up"), F.concat("before", "ids").alias("ids")))
    return branches.select("tree_id", "leaf_id", "rank", "score", "path")


def formatted_conversations(replies: DataFrame, messages: DataFrame, keep: int | None = None,
                            trained_role: str = "assistant") -> DataFrame:
    """One formatted conversation per chosen path of :func:`best_paths`.

    ``messages`` has tree_id, message_id, role and text.  Adds formatted, the whole conversation, and trained, the
    ranges (start, from 0, and length in characters) of the texts of ``trained_role``, without their marks.
    """
    paths = best_paths(replies, keep)
    role, text = (escaped(F.coalesce(c, F.lit(""))) for c in ("role", "text"))
    head = F.concat(F.lit(START), F.replace(role, F.lit("\n"), F.lit(NEW_LINE)), F.lit("\n"))
    pieces = messages.select("tree_id", "message_id", head.alias("head"), text.alias("text"), (F.col("role") == trained_role).alias("counts"))
    # Everything from here on is dealt out by tree or branch, so that texts are shuffled once.
    branch = ["tree_id", "leaf_id"]
    in_order = Window.partitionBy(*branch).orderBy("position")
    turns = paths.join(pieces, "tree_id").withColumn("position", F.array_position("path", F.col("message_id"))) \
        .where("position > 0").drop("path") \
        .withColumn("before", F.lag("position").over(in_order.orderBy("position", "head", "text"))) \
        .where(~F.col("before").eqNullSafe(F.col("position")))
    upto = F.sum(F.char_length("head") + F.char_length("text") + len(END)).over(in_order)
    start = upto - F.char_length("text") - len(END)
    return turns.withColumn("trained", F.when(F.col("counts"), F.struct(
        start.alias("start"), F.char_length("text").cast("bigint").alias("length")))) \
        .groupBy(*branch, "rank", "score").agg(F.array_sort(F.collect_list(F.struct(
            "position", F.concat("head", "text", F.lit(END)).alias("piece"), "trained"))).alias("turns")) \
        .select(*branch, "rank", "score", F.array_join("turns.piece", "").alias("formatted"),
                F.array_compact("turns.trained").alias("trained"))
