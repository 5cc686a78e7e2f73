"""A small sample of labelled texts that no label and no repeated text can fill alone."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

PARTS = 64


def sample_texts(texts: DataFrame, label: str, most: int, seed: int, labels: DataFrame | None = None) -> DataFrame:
    """At most `most` rows of (text, label), in a fixed order and chosen by a hash of the text.

    The labels stand beside the texts, or in `labels` by doc_id. Only hashes are joined and
    ranked; texts are fetched for the chosen rows alone.

    Repeated texts of a label count once. The labels take turns, so each of them is in the
    sample, and rare ones with all their texts; frequent ones share what is left.
    Each label is first cut in `PARTS` parts, so no task sees all texts of a frequent one.
    """
    hashed = texts.where("text is not null").withColumn("hash", F.xxhash64("text", F.lit(seed)))
    known = hashed if labels is None else hashed.select("doc_id", "hash").join(labels.select("doc_id", label), "doc_id")
    turns = known.where(F.col(label).isNotNull()).select(label, "hash", F.pmod("hash", F.lit(PARTS)).alias("part"))
    turns = turns.distinct()
    for group in ([label, "part"], [label]):
        turn = F.row_number().over(Window.partitionBy(*group).orderBy("hash"))
        turns = turns.withColumn("turn", turn).where(F.col("turn") <= most)
    chosen = turns.orderBy("turn", "hash", label).limit(most)
    rows = hashed.select("text", "hash").join(F.broadcast(chosen), "hash").dropDuplicates([label, "hash"])
    return rows.orderBy("hash", label).select("text", label)
