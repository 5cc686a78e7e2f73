"""Reply trees formatted as training conversations.

Messages name the message they answer. Every path from a first message to one without an
answer is a conversation. Self-joins that double their reach each time give every message its
depth and the scores above it, so a thread of n messages takes log2(n) joins. The best paths of
each tree, by mean score, are then spelled out with the same reaches, longest first. No message
stores its path, so the work grows with the messages. The chosen paths are formatted with turn
markers, and a loss mask tells which characters the assistant wrote.

Markers start with `<|`. Inside texts `<|` is written `<||`, so no text can imitate a marker,
and reading back removes the extra bar. A line feed in a role is written `<|n|>`.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wearwatch.llm.saved import saved

START, END = "<|im_start|>", "<|im_end|>\n"
ASSISTANT = "assistant"
NO_TREE = -(2**63)


def escape(text: Column) -> Column:
    return F.replace(F.coalesce(text, F.lit("")), F.lit("<|"), F.lit("<||"))


def unescape(text: Column) -> Column:
    return F.replace(text, F.lit("<||"), F.lit("<|"))


def _reaches(links: DataFrame) -> tuple[DataFrame, list[DataFrame]]:
    """Messages that lead up to a first message, with `depth` and the `total` of scores on the way.

    Also, for each power of two, the messages that have an ancestor so far above them (`above`).
    """
    known = links.select("tree", F.col("id").alias("parent"), F.lit(True).alias("known"))
    start = links.join(known, ["tree", "parent"], "left").select(
        "tree", "id", F.when(F.col("known"), F.col("parent")).alias("above"), F.lit(1).alias("depth"), F.col("score").alias("total")
    )
    rows = saved(start)
    done, levels, before = [], [], None
    while True:
        done.append(rows.where("above is null"))
        reach = rows.where("above is not null")
        left = reach.count()
        # Once no message reaches its first one any more, those left answer each other in a circle.
        if left in (0, before):
            return reduce(DataFrame.union, done).drop("above"), levels
        levels.append(reach.select("tree", "id", "above"))
        upper = reduce(DataFrame.union, [*done, reach]).select(
            "tree", F.col("id").alias("above"), F.col("above").alias("next"), F.col("depth").alias("more"), F.col("total").alias("sum")
        )
        rows = saved(
            reach.join(upper, ["tree", "above"]).select(
                "tree", "id", F.col("next").alias("above"), (F.col("depth") + F.col("more")).alias("depth"), (F.col("total") + F.col("sum")).alias("total")
            )
        )
        before = left


def _spelled_out(ends: DataFrame, levels: list[DataFrame]) -> DataFrame:
    """All messages on the way to each end: tree, branch, place and id."""
    places = ends.select("tree", "branch", F.col("depth").alias("place"), "id")
    for power, level in reversed(list(enumerate(levels))):
        higher = places.join(level, ["tree", "id"]).select("tree", "branch", F.col("place") - 2**power, F.col("above"))
        places = saved(places.union(higher))
    return places


def _format(turns: DataFrame) -> DataFrame:
    """The formatted text and the loss mask of each branch."""
    role = F.replace(escape(F.col("role")), F.lit("\n"), F.lit("<|n|>"))
    text = escape(F.col("text"))
    pieces = turns.select(
        "tree", "branch", "place", F.concat(F.lit(START), role, F.lit("\n"), text, F.lit(END)).alias("piece"),
        F.length(text).alias("size"), (F.coalesce("role", F.lit("")) == ASSISTANT).alias("learned"),
    )
    so_far = Window.partitionBy("tree", "branch").orderBy("place").rowsBetween(Window.unboundedPreceding, 0)
    placed = pieces.withColumn("end", (F.sum(F.length("piece")).over(so_far) - len(END)).cast("int"))
    ordered = F.array_sort(F.collect_list(F.struct("place", "piece", "learned", (F.col("end") - F.col("size")).alias("start"), "end")))
    return placed.groupBy("tree", "branch").agg(ordered.alias("turns")).select(
        "tree", "branch", F.array_join("turns.piece", "").alias("formatted"),
        F.transform(F.filter("turns", lambda t: t["learned"]), lambda t: F.struct(t["start"].alias("start"), t["end"].alias("end"))).alias("loss"),
    )


def format_reply_trees(messages: DataFrame, branches: int = 1) -> DataFrame:
    """Format the `branches` best paths of each tree: conv_id, branch, formatted and loss.

    Takes conv_id, id, parent, role, text and score. `loss` lists the (start, end) ranges of
    assistant texts in `formatted`, in code points. Paths rank by mean score, then by length,
    longest first, then by the id of the last message.

    Null roles and texts are empty, null scores 0. A message whose parent is missing starts a
    path of its own. Messages without conv_id form one tree, which keeps the null; those without
    id are left out. Of messages that repeat an id in their tree one counts, the first by parent,
    score, role and text. Messages that answer each other in a circle have no first message and
    belong to no path. An empty table gives an empty result.
    """
    rows = messages.select(
        F.coalesce(F.col("conv_id").cast("bigint"), F.lit(NO_TREE)).alias("tree"),
        F.col("id").cast("bigint").alias("id"), F.col("parent").cast("bigint").alias("parent"),
        "role", "text", F.coalesce(F.col("score").cast("double"), F.lit(0.0)).alias("score"),
    ).where("id is not null")
    first = F.min(F.struct("parent", "score"))
    links = saved(rows.groupBy("tree", "id").agg(first.alias("first")).select("tree", "id", "first.*"))
    threads, levels = _reaches(links)
    answered = links.select("tree", F.col("parent").alias("id")).distinct()
    order = Window.partitionBy("tree").orderBy(F.desc(F.col("total") / F.col("depth")), F.desc("depth"), "id")
    ends = threads.join(answered, ["tree", "id"], "left_anti").withColumn("branch", F.row_number().over(order))
    places = _spelled_out(saved(ends.where(F.col("branch") <= branches)), levels)
    repeats = Window.partitionBy("tree", "branch", "place").orderBy("parent", "score", "role", "text")
    # The shuffle by branch serves both windows and the grouping.
    turns = places.join(rows, ["tree", "id"]).repartition("tree", "branch").withColumn("repeat", F.row_number().over(repeats))
    conv_id = F.nullif("tree", F.lit(NO_TREE)).alias("conv_id")
    return _format(turns.where("repeat = 1")).select(conv_id, "branch", "formatted", "loss")


def read_turns(formatted: Column) -> Column:
    """The turns of a formatted conversation: an array of (role, text)."""
    pieces = F.split(formatted, r"<\|im_start\|>")
    parts = F.slice(pieces, F.lit(2), F.size(pieces))

    def turn(part: Column) -> Column:
        role = F.substring_index(part, "\n", 1)
        size = F.length(part) - F.length(role) - 1 - len(END)
        return F.struct(
            unescape(F.replace(role, F.lit("<|n|>"), F.lit("\n"))).alias("role"),
            unescape(F.substring(part, F.length(role) + 2, size)).alias("text"),
        )

    return F.transform(parts, turn)


def conversation_digests(formatted: DataFrame) -> DataFrame:
    """Read formatted conversations back: turns, digests and the text under the loss mask."""
    turns = read_turns(F.col("formatted"))
    said = F.array_join(F.transform(turns, lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    learned = F.array_join(
        F.transform("loss", lambda s: unescape(F.substring("formatted", s["start"] + 1, s["end"] - s["start"]))), ""
    )
    return formatted.select(
        "conv_id",
        F.size(turns).cast("bigint").alias("n_turns"),
        F.sha2(said, 256).alias("turns_sha256"),
        F.length(learned).cast("bigint").alias("loss_chars"),
        F.sha2(learned, 256).alias("loss_sha256"),
        F.length("formatted").cast("bigint").alias("formatted_chars"),
    )
