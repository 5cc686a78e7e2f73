"""Per-unit ordered context: previous reading and life number, without a per-unit sort.

A plain ``Window.partitionBy('unit_id').orderBy('seq')`` sends all readings of a unit to
one task. One engine can hold a large share of all readings, so that task would sort a
large share of the whole table. Instead the order key is cut into fixed-size chunks:

1. Rows are hash-partitioned by (unit, chunk) once. Each chunk holds at most
   ``chunk_size`` readings (``seq`` is unique within a unit), and a hot unit is spread
   over many tasks. Windows over (unit, chunk) give each row its predecessor inside the
   chunk and running reset counts, and whole-chunk windows give the chunk's first
   cycle, last reading and reset total.
2. One row per chunk carries those chunk values; a window over these summaries (one row
   per chunk, ordered by chunk) carries the previous chunk's last reading and the resets
   of all earlier chunks.
3. The summaries are joined back on (unit, chunk). The first row of a chunk takes the
   previous chunk's last reading as its predecessor; every row's life number is the
   chunk's base plus its running count.

Rows and summaries come from the same partitioned subplan, so Spark reuses the one
exchange of the rows. Copies of a reading share its unit and seq, hence its chunk and
its place in the window order, so ``dedupe`` drops them inside the same partitioning
and sort, without a shuffle or an aggregate of its own.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_CHUNK_SIZE = 1 << 16


def ordered_context(df: DataFrame, carry: Sequence[str] = ("cycle",), key: str = "unit_id",
                    order: str = "seq", chunk_size: int = DEFAULT_CHUNK_SIZE,
                    dedupe: str | None = None) -> DataFrame:
    """See :func:`ordered_context_and_lives`; returns the rows only."""
    return ordered_context_and_lives(df, carry, key, order, chunk_size, dedupe)[0]


def ordered_context_and_lives(df: DataFrame, carry: Sequence[str] = ("cycle",),
                              key: str = "unit_id", order: str = "seq",
                              chunk_size: int = DEFAULT_CHUNK_SIZE, dedupe: str | None = None
                              ) -> tuple[DataFrame, DataFrame]:
    """Add ``prev`` (a struct of the ``carry`` columns of the unit's previous reading by
    ``order``, NULL for its first reading), ``life_no`` and ``life_start``.

    A life starts at a unit's first reading and at every reading whose ``cycle`` is not
    above the previous reading's ``cycle`` (an overhaul restarts the counter). ``order``
    must be unique within a key once rows sharing the ``dedupe`` column are collapsed.

    Also returns each unit's current (highest) life number, read from the one-row-per-chunk
    summaries (the last chunk's base plus its resets), so it needs no pass over the rows.
    """
    carry = list(dict.fromkeys(["cycle", *carry]))
    carried = F.struct(*[F.col(c) for c in carry])
    # A non-nullable chunk key keeps the join from adding a filter to one side only,
    # which would make the two uses of the rows differ and block exchange reuse.
    chunk = F.coalesce(F.floor(F.col(order) / F.lit(chunk_size)).cast("bigint"), F.lit(0))
    rows = df.withColumn("_chunk", chunk)
    whole = F.struct(*[F.col(c) for c in df.columns])
    rows = rows.repartition(key, "_chunk")
    # Window order (order, dedupe): copies of a reading share its order value, so they
    # sit next to each other and a lag drops them, using the sort the windows need anyway.
    sort_keys = [order, dedupe] if dedupe else [order]
    w_local = Window.partitionBy(key, "_chunk").orderBy(*sort_keys)
    if dedupe:
        copy = F.coalesce(F.lag(dedupe).over(w_local) == F.col(dedupe), F.lit(False))
        rows = rows.withColumn("_copy", copy).filter(~F.col("_copy")).drop("_copy")

    w_chunk = Window.partitionBy(key, "_chunk")
    rows = (rows.withColumn("_lp", F.lag(carried).over(w_local))
                .withColumn("_inner_reset", (F.col("_lp").isNotNull()
                                             & (F.col("cycle") <= F.col("_lp.cycle"))).cast("int"))
                .withColumn("_local_resets", F.sum("_inner_reset").over(
                    w_local.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
                .withColumn("_rn", F.row_number().over(w_local))
                .withColumn("_first_cycle", F.min_by("cycle", order).over(w_chunk))
                # The chunk's last reading carries every input column, so the summary
                # needs the same columns as the rows and Spark reuses one exchange for
                # both instead of scanning a narrower projection a second time.
                .withColumn("_last", F.max_by(whole, order).over(w_chunk))
                .withColumn("_n_inner", F.sum("_inner_reset").over(w_chunk)))

    w_chunks = Window.partitionBy(key).orderBy("_chunk")
    summary = (rows.filter(F.col("_rn") == 1)
               .select(key, "_chunk", "_first_cycle", "_last", "_n_inner")
               .withColumn("_prev_last", F.lag("_last").over(w_chunks))
               .withColumn("_boundary_reset", (F.col("_prev_last").isNotNull()
                                               & (F.col("_first_cycle") <= F.col("_prev_last.cycle"))
                                               ).cast("int"))
               .withColumn("_total", F.col("_n_inner") + F.col("_boundary_reset"))
               .withColumn("_base", F.lit(1) + F.col("_boundary_reset") + F.coalesce(
                   F.sum("_total").over(w_chunks.rowsBetween(Window.unboundedPreceding, -1)),
                   F.lit(0)))
               .select(key, "_chunk", "_prev_last", "_base", "_n_inner"))
    lives = summary.groupBy(key).agg(
        F.max(F.col("_base") + F.col("_n_inner")).cast("bigint").alias("life_no"))
    summary = summary.drop("_n_inner")

    out = rows.join(summary, [key, "_chunk"], "inner")
    prev_last = F.when(F.col("_prev_last").isNotNull(),
                       F.struct(*[F.col(f"_prev_last.{c}").alias(c) for c in carry]))
    prev = F.when(F.col("_lp").isNull(), prev_last).otherwise(F.col("_lp"))
    out = (out.withColumn("prev", prev)
              .withColumn("life_no", (F.col("_base") + F.col("_local_resets")).cast("bigint"))
              .withColumn("life_start", F.col("prev").isNull()
                          | (F.col("cycle") <= F.col("prev.cycle"))))
    out = out.drop("_chunk", "_lp", "_inner_reset", "_local_resets", "_rn", "_first_cycle",
                   "_last", "_n_inner", "_prev_last", "_base")
    return out, lives


def unit_lives(ctx: DataFrame, key: str = "unit_id") -> DataFrame:
    """The current (highest) life number of every unit."""
    return ctx.groupBy(key).agg(F.max("life_no").alias("life_no"))
