"""Remaining-useful-life labels of run-to-failure data.

A unit is (source_file, unit_id): unit numbers restart in every file. Its failure point
is its last cycle; the label of a row is the cycles left until then, capped from above.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wearwatch import config

UNIT_KEY = ["source_file", "unit_id"]


def unit_lifetimes(parsed: DataFrame) -> DataFrame:
    """Last cycle and row count of every unit."""
    return parsed.groupBy(*UNIT_KEY).agg(F.max("cycle").alias("max_cycle"),
                                         F.count(F.lit(1)).cast("bigint").alias("n_rows"))


def cap_rul(rul: F.Column, cap: int | None = config.RUL_CAP) -> F.Column:
    """Clip the label from above only; NULL stays NULL."""
    if cap is None:
        return rul
    return F.when(rul.isNull(), F.lit(None).cast("bigint")).otherwise(
        F.least(F.lit(cap).cast("bigint"), rul))


def label_rul(parsed: DataFrame, cap: int | None = config.RUL_CAP) -> DataFrame:
    """Every row with its unit's max_cycle, rul = max_cycle - cycle and the capped label.

    The per-unit lifetimes are a small aggregate joined back on the unit key; adaptive
    execution measures it and broadcasts it when it is small, or splits a skewed unit.
    """
    life = parsed.groupBy(*UNIT_KEY).agg(F.max("cycle").alias("max_cycle"))
    out = parsed.join(life, UNIT_KEY, "inner")
    rul = (F.col("max_cycle") - F.col("cycle")).cast("bigint")
    return out.withColumn("rul", rul).withColumn("rul_capped", cap_rul(F.col("rul"), cap))


def label_range(labelled: DataFrame) -> DataFrame:
    return labelled.agg(F.min("rul_capped").alias("rul_min"), F.max("rul_capped").alias("rul_max"))


def fleet_life_statistics(parsed: DataFrame) -> DataFrame:
    """Per training file, the distribution of run-to-failure life lengths (last cycle of
    each unit): units, mean, min, median (exact, lower middle) and max.

    A grouped aggregate of a per-unit aggregate: both shuffle by spread keys.
    """
    life = unit_lifetimes(parsed)
    return life.groupBy("source_file").agg(
        F.count(F.lit(1)).cast("bigint").alias("n_units"),
        F.avg("max_cycle").alias("mean_life"),
        F.min("max_cycle").alias("min_life"),
        F.expr("percentile_disc(0.5) WITHIN GROUP (ORDER BY max_cycle)").cast("bigint")
        .alias("median_life"),
        F.max("max_cycle").alias("max_life"))
