"""Connected components of a link table, computed with joins and minimum labels."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wearwatch.llm.saved import saved


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest id reachable from every id in `links` (a, b), a stored table: columns id, label.

    Every round takes the smallest label among an id's neighbours and then the label of that
    label, so the rounds grow with the logarithm of the longest chain, not its length. Ids
    without links are not in the result. Each round's labels are written, so a lost
    executor costs no earlier round.
    """
    both = links.select("a", "b").union(links.select("b", "a")).where("a != b")
    labels = both.groupBy(F.col("a").alias("id")).agg(F.least(F.col("id"), F.min("b")).alias("label"))
    labels = saved(labels)
    while True:
        near = (
            both.join(labels, both["b"] == labels["id"])
            .groupBy(F.col("a").alias("id"))
            .agg(F.min("label").alias("near"))
        )
        lower = labels.join(near, "id").select(
            "id", F.col("label").alias("old"), F.least("label", "near").alias("via")
        )
        jump = labels.select(F.col("id").alias("via"), F.col("label").alias("far"))
        after = saved(lower.join(jump, "via").select("id", "old", F.least("via", "far").alias("label")))
        labels = after.select("id", "label")
        if after.where("label != old").isEmpty():
            return labels
