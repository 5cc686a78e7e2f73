"""Mixing of sources to target weights under a token budget.

Documents form a tree, for example domain, language, source. The budget goes down the tree by
weight. A node that has too few tokens, even when its documents repeat `max_epochs` times,
takes what it has; its siblings share the rest by weight, and only what all siblings together
cannot take goes to the level above. A leaf then reads its documents in a seeded order, epoch
after epoch, until its tokens are spent.

The order is a hash, so the last epoch's part of a leaf is all documents below one hash value.
That value is found from token sums by hash range, and then from the documents of a single
range, so no task sorts a whole leaf.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wearwatch.llm import words as w
from wearwatch.llm.saved import saved

LEVELS = ("domain", "lang", "source")
WEIGHTS = {
    ("prose",): 4.0,
    ("table",): 1.0,
    ("prose", "en"): 3.0,
    ("table", "en"): 3.0,
}
MAX_EPOCHS = 4
RANGES = 4096
SEED = 17
NO_VALUE = "unknown"


def share(budget: float, weights: Sequence[float], limits: Sequence[float]) -> list[float]:
    """Split a budget by weight; what exceeds a limit goes to the others by weight."""
    given = [0.0] * len(weights)
    open_ = [i for i, x in enumerate(weights) if x > 0 and limits[i] > 0]
    while open_:
        total = sum(weights[i] for i in open_)
        full = [i for i in open_ if limits[i] * total <= budget * weights[i]]
        if not full:
            for i in open_:
                given[i] = budget * weights[i] / total
            break
        for i in full:
            given[i] = limits[i]
        budget -= sum(limits[i] for i in full)
        open_ = [i for i in open_ if i not in full]
    return given


def leaf_budgets(
    tokens: Mapping[tuple, int], weights: Mapping[tuple, float], budget: float, max_epochs: int = MAX_EPOCHS
) -> dict[tuple, float]:
    """Tokens to take from each leaf. Nodes without an entry in `weights` weigh 1."""
    limits: dict[tuple, float] = {}
    children: dict[tuple, set[tuple]] = {}
    usable: dict[tuple, bool] = {}
    for leaf, count in tokens.items():
        paths = [leaf[:depth] for depth in range(len(leaf) + 1)]
        usable[leaf] = all(weights.get(p, 1.0) > 0 for p in paths[1:])
        for path in paths:
            limits[path] = limits.get(path, 0) + (count * max_epochs if usable[leaf] else 0)
            if path:
                children.setdefault(path[:-1], set()).add(path)
    result: dict[tuple, float] = {}
    ready = [((), min(budget, limits.get((), 0)))]
    while ready:
        node, amount = ready.pop()
        below = sorted(children.get(node, ()))
        if not below:
            if node:
                result[node] = amount
            continue
        parts = share(amount, [weights.get(x, 1.0) for x in below], [limits[x] for x in below])
        ready += zip(below, parts)
    return result


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in w.slices(batches):
        counts = pa.array(w.find_words(batch.column("text")).counts.astype(np.int64))
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), *batch.columns[2:], counts], names=["doc_id", *batch.schema.names[2:], "n_tokens"]
        )


def _place(epoch: Column) -> Column:
    return F.xxhash64(F.lit(SEED), epoch.cast("int"), F.col("doc_id"))


def _plan(counted: DataFrame, levels: Sequence[str], weights: Mapping, budget_share: float, max_epochs: int) -> DataFrame:
    """For each leaf: whole epochs, and the last hash that its part of the next epoch takes."""
    spark = counted.sparkSession
    leaves = counted.groupBy(*levels).agg(F.sum("n_tokens").alias("tokens")).collect()
    tokens = {tuple(r[:-1]): r.tokens for r in leaves}
    budgets = leaf_budgets(tokens, weights, budget_share * sum(tokens.values()), max_epochs)
    rows = []
    for leaf, amount in budgets.items():
        whole = int(amount // tokens[leaf]) if tokens[leaf] else 0
        rows.append((*leaf, whole, float(amount - whole * tokens[leaf])))
    names = ", ".join(f"`{x}` string" for x in levels)
    plan = spark.createDataFrame(rows, f"{names}, whole int, rest double")

    placed = counted.join(plan.where("rest >= 1"), list(levels)).withColumn("place", _place(F.col("whole")))
    width = 64 - RANGES.bit_length() + 1
    placed = placed.withColumn("range", F.shiftright("place", width))
    sums = placed.groupBy(*levels, "range", "rest").agg(F.sum("n_tokens").alias("tokens"))
    by_range = Window.partitionBy(*levels).orderBy("range")
    sums = sums.withColumn("before", F.sum("tokens").over(by_range) - F.col("tokens"))
    last = sums.where("before < rest and before + tokens >= rest").select(*levels, "range", "before")
    by_place = Window.partitionBy(*levels).orderBy("place")
    upto = placed.join(last, [*levels, "range"]).withColumn("upto", F.col("before") + F.sum("n_tokens").over(by_place))
    ends = upto.where("upto >= rest").groupBy(*levels).agg(F.min("place").alias("end"))
    return saved(plan.join(ends, list(levels), "left").select(*levels, "whole", "end"))


def mix_sources(
    documents: DataFrame,
    levels: Sequence[str] = LEVELS,
    weights: Mapping[tuple, float] = WEIGHTS,
    budget_share: float = 1.0,
    max_epochs: int = MAX_EPOCHS,
) -> DataFrame:
    """The chosen documents, with an `epoch` column: one row for each time a document is read.

    `levels` names string columns, from the root down; `weights` maps paths such as
    ("prose", "en") to weights, 1 where absent and never chosen at 0. The budget is
    `budget_share` times all words. A leaf ends with the document that reaches its budget.

    Null level values form a node named `NO_VALUE`. Null and empty texts have no tokens and
    follow their place in the order. Rows that share a doc_id share their place and are chosen
    together. A column named `epoch` in the input is replaced.
    """
    named = {x: F.coalesce(F.col(x), F.lit(NO_VALUE)).alias(x) for x in levels}
    rows = documents.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text", *named.values())
    columns = ", ".join(f"`{x}` string" for x in levels)
    counted = saved(rows.mapInArrow(_count_words, f"doc_id bigint, {columns}, n_tokens bigint"))
    plan = _plan(counted, levels, weights, budget_share, max_epochs)
    keys = {x: f"mix_{i}" for i, x in enumerate(levels)}
    plan = plan.select(*(F.col(x).alias(k) for x, k in keys.items()), "whole", "end")
    # The documents' own columns stay inside a struct, where no name can clash with the plan's.
    packed = F.struct(*(x for x in documents.columns if x != "epoch")).alias("document")
    doc_id = F.col("doc_id").cast("bigint").alias("doc_id")
    kept = documents.select(packed, doc_id, *(named[x].alias(k) for x, k in keys.items())).join(plan, list(keys.values()))
    times = F.col("whole") + F.coalesce(_place(F.col("whole")) <= F.col("end"), F.lit(False)).cast("int")
    kept = kept.where(times > 0).withColumn("epoch", F.explode(F.sequence(F.lit(1), times)))
    return kept.select("document.*", "epoch")


def with_domain(documents: DataFrame) -> DataFrame:
    """Add a `domain`, in place of an earlier one: `table` for texts with cells parted by bars, else `prose`."""
    cells = F.coalesce(F.col("text").contains(" | "), F.lit(False))
    return documents.withColumn("domain", F.when(cells, "table").otherwise("prose"))


def mixed_documents(spark, tables_dir: str) -> DataFrame:
    """The documents of one training mix, with the epoch in which each is read."""
    chosen = mix_sources(with_domain(spark.read.parquet(f"{tables_dir}/documents.parquet")))
    return chosen.select("doc_id", "domain", "lang", "source", "epoch")
