"""Values of the latest row per key as hash aggregates.

``max_by(struct(...), order)`` keeps a struct in its aggregation buffer, which Spark can
only aggregate by sorting every task's rows by key. Taking ``max_by(column, order)`` per
fixed-width column keeps the aggregation hash-based with partial aggregation before the
shuffle. Strings from a closed set are carried as their index in that set.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

FIXED_WIDTH = (T.NumericType, T.BooleanType, T.TimestampType, T.TimestampNTZType, T.DateType)


def _encode(col: Column, values: Sequence[str]) -> Column:
    return F.array_position(F.array(*[F.lit(v) for v in values]), col)


def _decode(code: Column, values: Sequence[str]) -> Column:
    return F.when(code > 0, F.element_at(F.array(*[F.lit(v) for v in values]),
                                         code.cast("int")))


def pick_aggs(df: DataFrame, order: str, columns: Sequence[str], pick=F.max_by,
              codes: Mapping[str, Sequence[str]] | None = None, prefix: str = "_p_"
              ) -> list[Column]:
    """Aggregates taking each column's value at the extreme ``order`` (``pick`` is
    ``F.max_by`` or ``F.min_by``); decode the result with :func:`picked`."""
    codes = codes or {}
    out = []
    for c in columns:
        dtype = df.schema[c].dataType
        if c in codes:
            out.append(pick(_encode(F.col(c), codes[c]), order).alias(prefix + c))
        elif isinstance(dtype, FIXED_WIDTH):
            out.append(pick(F.col(c), order).alias(prefix + c))
        else:
            out.append(pick(F.struct(F.col(c).alias("v")), order).alias(prefix + c))
    return out


def picked(df: DataFrame, columns: Sequence[str],
           codes: Mapping[str, Sequence[str]] | None = None, prefix: str = "_p_") -> list[Column]:
    """The picked values under their own names."""
    codes = codes or {}
    out = []
    for c in columns:
        col = F.col(prefix + c)
        if c in codes:
            out.append(_decode(col, codes[c]).alias(c))
        elif isinstance(df.schema[c].dataType, FIXED_WIDTH):
            out.append(col.alias(c))
        else:
            out.append(col.getField("v").alias(c))
    return out


def latest_values(df: DataFrame, key: str | Sequence[str], order: str, columns: Sequence[str],
                  codes: Mapping[str, Sequence[str]] | None = None) -> DataFrame:
    """One row per key: max(order) and each column's value at that row."""
    keys = [key] if isinstance(key, str) else list(key)
    cols = [c for c in columns if c != order]
    agg = df.groupBy(*keys).agg(F.max(order).alias(order), *pick_aggs(df, order, cols, F.max_by,
                                                                       codes))
    return agg.select(*keys, order, *picked(df, cols, codes))
