"""Distributed global ranking.

``row_number()`` over a window without ``partitionBy`` moves every row into one task.
Instead the rows are range-partitioned and sorted by Spark; each row's position inside
its sorted partition plus the number of rows in all earlier partitions gives its rank.
Only one count per partition reaches the driver, so the work stays distributed.
"""

from __future__ import annotations

from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.storagelevel import StorageLevel


def global_rank(df: DataFrame, order: list[Column | str], name: str = "rank") -> DataFrame:
    """Add ``name`` = 1, 2, ... in ``order``, which must be a total order (break ties with a
    key) so that ranks do not depend on partitioning."""
    sorted_rows = df.orderBy(*order)
    pid = F.spark_partition_id()
    tagged = (sorted_rows.withColumn("_pid", pid)
              .withColumn("_pos", F.monotonically_increasing_id()
                          - F.shiftleft(F.col("_pid").cast("bigint"), 33))
              .persist(StorageLevel.MEMORY_AND_DISK))
    counts = {r["_pid"]: r["count"] for r in tagged.groupBy("_pid").count().collect()}
    if not counts:
        return tagged.withColumn(name, F.lit(None).cast("bigint")).drop("_pid", "_pos")
    pids = sorted(counts)
    offsets = [0] + list(accumulate(counts[p] for p in pids))[:-1]
    offset_of = F.create_map(*[x for p, o in zip(pids, offsets) for x in (F.lit(p), F.lit(o))])
    return (tagged.withColumn(name, (F.element_at(offset_of, F.col("_pid")) + F.col("_pos")
                                     + F.lit(1)).cast("bigint"))
            .drop("_pid", "_pos"))
