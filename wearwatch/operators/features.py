"""Feature preparation: seeded holdout split, feature vectors, fitted scalers and
pairwise interactions.

Fitted statistics (a min and max, or a mean and deviation, per feature) are computed by
one global aggregate and held on the driver as a few numbers per feature, then applied
as plain column expressions (the model pipeline stores them in a ``SQLTransformer``).
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TWO_32 = float(1 << 32)


def hash_fraction_key(*parts: Column) -> Column:
    """The first 8 hex digits of md5('part:part:...') as an integer in [0, 2^32)."""
    text = F.concat_ws(":", *[p.cast("string") for p in parts])
    return F.conv(F.substring(F.md5(text), 1, 8), 16, 10).cast("bigint")


def split_column(test_fraction: float = 0.2, seed: int = 42, by: str = "row") -> Column:
    """'test' or 'train' from a hash of the seed and the row's (file, unit, cycle), or of
    the seed and the unit with ``by='unit'``. The side of a row depends on nothing else,
    so it ignores row order, partitioning and cluster size."""
    parts = [F.lit(str(seed)), F.col("source_file"), F.col("unit_id")]
    if by == "row":
        parts.append(F.col("cycle"))
    elif by != "unit":
        raise ValueError("by must be 'row' or 'unit'")
    h = hash_fraction_key(*parts)
    return F.when(h < F.lit(test_fraction * TWO_32), F.lit("test")).otherwise(F.lit("train"))


def fold_column(k: int, seed: int = 7) -> Column:
    """Fold number 0..k-1 of a row from a hash of a fold seed and its (file, unit, cycle)."""
    h = hash_fraction_key(F.lit(f"fold{seed}"), F.col("source_file"), F.col("unit_id"),
                          F.col("cycle"))
    return F.pmod(h, F.lit(k)).cast("int")


def feature_array(columns: Sequence[str], fill: float = 0.0) -> Column:
    """The features in order as ARRAY<DOUBLE>; a NULL value becomes ``fill``."""
    return F.array(*[F.coalesce(F.col(c).cast("double"), F.lit(fill)) for c in columns])


def fit_minmax(df: DataFrame, columns: Sequence[str]) -> dict[str, tuple[float, float]]:
    row = df.agg(*[F.struct(F.min(c).alias("lo"), F.max(c).alias("hi")).alias(c)
                   for c in columns]).collect()[0]
    return {c: (row[c]["lo"], row[c]["hi"]) for c in columns}


def minmax_expr(x: Column, lo: float | None, hi: float | None) -> Column:
    """(x - min) / (max - min) without clipping; 0 for a constant column; NULL stays NULL."""
    if lo is None or hi is None:
        return F.lit(None).cast("double")
    if hi == lo:
        return F.when(x.isNull(), F.lit(None).cast("double")).otherwise(F.lit(0.0))
    return (x - F.lit(float(lo))) / F.lit(float(hi - lo))


def fit_standard(df: DataFrame, columns: Sequence[str]) -> dict[str, tuple[float, float]]:
    """Mean and population deviation per column; a deviation of 0 counts as 1."""
    row = df.agg(*[F.struct(F.avg(c).alias("m"), F.stddev_pop(c).alias("s")).alias(c)
                   for c in columns]).collect()[0]
    out = {}
    for c in columns:
        m, s = row[c]["m"], row[c]["s"]
        out[c] = (m, 1.0 if s is None or s == 0 else s)
    return out


def standard_expr(x: Column, mean: float | None, std: float) -> Column:
    if mean is None:
        return F.lit(None).cast("double")
    return (x - F.lit(float(mean))) / F.lit(float(std))


def scaled_columns(columns: Sequence[str], stats: dict, scaling: str) -> list[Column]:
    exprs = []
    for c in columns:
        a, b = stats[c]
        e = minmax_expr(F.col(c), a, b) if scaling == "minmax" else standard_expr(F.col(c), a, b)
        exprs.append(e.alias(c))
    return exprs


def interaction_names(columns: Sequence[str]) -> list[str]:
    return list(columns) + [f"{a}*{b}" for a, b in combinations(columns, 2)]


def interaction_columns(columns: Sequence[str]) -> list[Column]:
    """The inputs, then every product of two different inputs in input order; no squares
    and no constant. A product with a NULL factor is NULL."""
    exprs = [F.col(c).alias(c) for c in columns]
    exprs += [(F.col(a) * F.col(b)).alias(f"{a}*{b}") for a, b in combinations(columns, 2)]
    return exprs


def long_features(df: DataFrame, keys: Sequence[str], columns: Sequence[str],
                  name: str = "feature") -> DataFrame:
    """Unpivot feature columns to (keys..., name, value) in column order."""
    return df.select(*keys, F.inline(F.array(*[
        F.struct(F.lit(c).alias(name), F.col(f"`{c}`").cast("double").alias("value"))
        for c in columns])))
