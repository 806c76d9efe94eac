r"""Chat transcripts from reply trees.

A discussion is a tree of messages, each naming the one it answers. Every path
from the first message to one without replies is a possible conversation. The
paths are followed by joining the messages with themselves: after n rounds each
message knows the sum of scores over 2^n messages up its path, so long threads
need few rounds. Paths are ranked by the mean score of their messages. Only the
chosen ones are then written out message by message, and each becomes one
formatted conversation::

    <|im_start|>user
    Hello<|im_end|>
    <|im_start|>assistant
    Hi<|im_end|>

A text may hold such control strings itself. Every ``<|`` in it is written as
``<\|``, and one more backslash is put into each ``<\|``, ``<\\|`` and so on,
which ``read_turns`` takes out again. The loss mask covers the texts of one
role, without the marks around them.

Only DataFrame functions are used, so all work stays in the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chainlens.llm.bounded import read_bounded
from chainlens.session import cut_lineage

START, END = "<|im_start|>", "<|im_end|>\n"
# Stands for a line break in a role, which would end the header.
BREAK = "<|break|>"


def escape(text: Column) -> Column:
    return F.regexp_replace(text, r"<(\\*)\|", r"<\\$1|")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"<\\(\\*)\|", "<$1|")


def thread_turns(turns: DataFrame, conv_col: str = "conv_id", turn_col: str = "turn") -> DataFrame:
    """Messages (tree, id, parent, role, text, score) of conversations without branches.

    Each row answers the one before it by turn, nulls first, then by role and
    text; rows that repeat a turn are turns of their own.
    """
    order = Window.partitionBy(conv_col).orderBy(turn_col, "role", "text")
    return (turns.withColumn("id", F.row_number().over(order).cast("bigint"))
            .select(F.col(conv_col).alias("tree"), "id", F.when(F.col("id") > 1, F.col("id") - 1).alias("parent"),
                    "role", "text", F.lit(None).cast("double").alias("score")))


def ranked_leaves(messages: DataFrame) -> tuple[DataFrame, list[DataFrame]]:
    """(tree, leaf, path_score) of every path, and the jump tables that lead up it.

    ``messages`` holds each (tree, id) once. In round n every message knows the
    sum of the scores of the 2^n messages from itself up, and the message above
    them. Jump table n holds (tree, id, up) with ``up`` the message 2^n above,
    for every message that has one. So there is one row per message, however
    many paths lead through it.

    A message whose parent is null or absent starts a tree. Messages that only
    answer each other in a circle have no leaf and no path; a reply to such a
    circle has no first message and is an error.
    """
    known = messages.select("tree", F.col("id").alias("parent"), F.lit(True).alias("_known"))
    nodes = cut_lineage(messages.join(known, ["tree", "parent"], "left").select(
        "tree", "id", F.when(F.col("_known"), F.col("parent")).alias("up"),
        F.coalesce("score", F.lit(0.0)).alias("total"), F.lit(1).cast("bigint").alias("n")))
    answered = nodes.filter("up is not null").select("tree", F.col("up").alias("id")).distinct()
    per_tree = nodes.groupBy("tree").agg(F.count(F.lit(1)).alias("n"))
    longest = read_bounded(per_tree.agg(F.coalesce(F.max("n"), F.lit(0))), 1)[0][0].as_py()
    done, active, jumps = nodes.filter("up is null"), nodes.filter("up is not null"), []
    while not active.isEmpty():
        if 2 ** len(jumps) >= longest:
            if not active.join(answered, ["tree", "id"], "left_anti").isEmpty():
                raise ValueError("a message answers a circle of messages")
            break
        jumps.append(active.select("tree", "id", "up"))
        above = done.unionByName(active).select(
            "tree", F.col("id").alias("up"), F.col("up").alias("_up"), F.col("total").alias("_total"), F.col("n").alias("_n"))
        moved = cut_lineage(active.join(above, ["tree", "up"]).select(
            "tree", "id", F.col("_up").alias("up"), (F.col("total") + F.col("_total")).alias("total"),
            (F.col("n") + F.col("_n")).alias("n")))
        done, active = done.unionByName(moved.filter("up is null")), moved.filter("up is not null")
    return (done.join(answered, ["tree", "id"], "left_anti")
            .select("tree", F.col("id").alias("leaf"), (F.col("total") / F.col("n")).alias("path_score"))), jumps


def root_paths(leaves: DataFrame, jumps: list[DataFrame]) -> DataFrame:
    """(tree, leaf, id, above): every message on the path of each of ``leaves``, ``above`` counted from the leaf."""
    paths = leaves.select("tree", "leaf", F.col("leaf").alias("id"), F.lit(0).cast("bigint").alias("above"))
    for n, jump in enumerate(jumps):
        paths = cut_lineage(paths)
        paths = paths.unionByName(paths.join(jump, ["tree", "id"]).select(
            "tree", "leaf", F.col("up").alias("id"), (F.col("above") + 2 ** n).alias("above")))
    return paths


def conversations(messages: DataFrame, branches: int = 1, learn: str = "assistant") -> DataFrame:
    """The ``branches`` best paths of each tree, formatted: (tree, rank, leaf, score, n_turns, formatted, loss_mask).

    ``messages`` has (tree, id, parent, role, text, score). ``loss_mask`` lists
    the (start, end) of each text by the role ``learn``, in code points, end
    exclusive. Null roles and texts are empty, null scores count as 0, and
    equal mean scores are ranked by the smaller leaf. Of rows that repeat a
    message id in a tree, one counts. Rows without a tree or an id are not part
    of any conversation. Other columns play no part.
    """
    messages = (messages.filter(F.col("tree").isNotNull() & F.col("id").isNotNull())
                .groupBy("tree", "id").agg(F.min(F.struct("parent", "role", "text", "score")).alias("m"))
                .select("tree", "id", "m.*"))
    messages = cut_lineage(messages)
    leaves, jumps = ranked_leaves(messages)
    by_score = Window.partitionBy("tree").orderBy(F.col("path_score").desc(), "leaf")
    chosen = cut_lineage(leaves.withColumn("rank", F.row_number().over(by_score)).filter(F.col("rank") <= branches))
    paths = root_paths(chosen, jumps)

    role = F.replace(escape(F.coalesce("role", F.lit(""))), F.lit("\n"), F.lit(BREAK))
    head = F.concat(F.lit(START), role, F.lit("\n"))
    text = escape(F.coalesce("text", F.lit("")))
    before = Window.partitionBy("tree", "leaf").orderBy(F.col("above").desc())
    turns = (paths.join(chosen, ["tree", "leaf"]).join(messages.select("tree", "id", "role", "text"), ["tree", "id"])
             .withColumns({"_head": F.length(head), "_turn": F.concat(head, text, F.lit(END))})
             .withColumn("_end", F.sum(F.length("_turn")).over(before))
             .withColumn("_start", F.col("_end") - F.length("_turn") + F.col("_head")))
    span = F.when(F.col("role") == learn, F.struct(
        F.col("_start").alias("start"), (F.col("_end") - len(END)).alias("end")))
    return (turns.withColumn("_span", span)
            .groupBy("tree", "leaf", "rank", "path_score")
            .agg(F.count(F.lit(1)).alias("n_turns"),
                 F.sort_array(F.collect_list(F.struct((-F.col("above")).alias("at"), "_turn"))).alias("_turns"),
                 F.sort_array(F.collect_list("_span")).alias("loss_mask"))
            .select("tree", "rank", "leaf", F.col("path_score").alias("score"), "n_turns",
                    F.array_join(F.col("_turns._turn"), "").alias("formatted"), "loss_mask"))


def read_turns(formatted: Column) -> Column:
    """The (role, text) of each turn, read back from a formatted conversation."""
    turns = F.filter(F.split(formatted, r"<\|im_end\|>\n"), lambda t: t != "")

    def parts(turn: Column) -> Column:
        rest = F.substring(turn, len(START) + 1, 2**31 - 1)
        role = F.substring_index(rest, "\n", 1)
        return F.struct(unescape(F.replace(role, F.lit(BREAK), F.lit("\n"))).alias("role"),
                        unescape(F.substring(rest, F.length(role) + 2, F.lit(2**31 - 1))).alias("text"))

    return F.transform(turns, parts)


def learned_text(formatted: Column, loss_mask: Column) -> Column:
    """All text under the loss mask, without escapes and with nothing between."""
    return F.array_join(F.transform(loss_mask, lambda s: unescape(
        F.substring(formatted, (s["start"] + 1).cast("int"), (s["end"] - s["start"]).cast("int")))), "")
