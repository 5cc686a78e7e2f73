"""Scoring: model-free and model-based RUL, health bands and the failure lock."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wearwatch import config
from wearwatch.functions.health import (failure_locked, heuristic_rul, prediction_columns,
                                        rescale, wear_score)

SCORE_COLUMNS = ["rul_raw", "rul_cycles", "rul_minutes", "status", "severity", "confidence",
                 "model_active"]


def wear_scores(df: DataFrame, indicators: Sequence[config.Indicator] =
                config.HEURISTIC_INDICATORS, keys: Sequence[str] = ("reading_id", "unit_id", "seq")
                ) -> DataFrame:
    """The 0-1 score of every wear indicator; a NULL sensor gives a NULL score."""
    return df.select(*keys, *[rescale(F.col(i.sensor), i.low, i.span).alias(
        "score_" + i.sensor.split("_")[1]) for i in indicators])


def add_heuristic_scores(df: DataFrame, indicators=config.HEURISTIC_INDICATORS,
                         horizon: float = config.HEURISTIC_HORIZON,
                         bands=config.HEALTH_BANDS) -> DataFrame:
    """Add wear, rul_raw and the prediction columns of the model-free estimate.

    A reading's own ``degradation`` is kept; where it is NULL the wear score stands in.
    """
    out = (df.withColumn("wear", wear_score(indicators))
             .withColumn("rul_raw", heuristic_rul("wear", horizon)))
    if "degradation" in df.columns:
        out = out.withColumn("degradation", F.coalesce(F.col("degradation"), F.col("wear")))
    else:
        out = out.withColumn("degradation", F.col("wear"))
    return (out.withColumns(prediction_columns("rul_raw", bands=bands))
               .withColumn("model_active", F.lit(False)))


def score_readings(clean: DataFrame, **kw) -> DataFrame:
    """Score every clean reading with the model-free estimate."""
    return add_heuristic_scores(clean, **kw).select(
        "reading_id", "unit_id", "seq", "cycle", "ts", "degradation", "wear", "rul_raw",
        "rul_cycles", "rul_minutes", "status", "severity", "confidence", "model_active")


def failure_lock(scored: DataFrame, failed_status: str = "FAILURE_IMMINENT") -> DataFrame:
    """Force a reading whose rounded RUL reached 0 to zero cycles and minutes and the
    failure status; severity and confidence are kept."""
    failed = F.coalesce(failure_locked("rul_cycles"), F.lit(False))
    return (scored.withColumn("failed", failed)
                  .withColumn("rul_cycles", F.when(F.col("failed"), F.lit(0.0))
                              .otherwise(F.col("rul_cycles")))
                  .withColumn("rul_minutes", F.when(F.col("failed"), F.lit(0.0))
                              .otherwise(F.col("rul_minutes")))
                  .withColumn("status", F.when(F.col("failed"), F.lit(failed_status))
                              .otherwise(F.col("status"))))


def locked_scores(clean: DataFrame, **kw) -> DataFrame:
    """score_readings followed by failure_lock: the scored table monitoring works on."""
    return failure_lock(score_readings(clean, **kw))


def score_with_prediction(df: DataFrame, raw_col: str = "rul_raw",
                          bands=config.HEALTH_BANDS) -> DataFrame:
    """Derive the prediction columns from a model output column."""
    return (df.withColumns(prediction_columns(raw_col, bands=bands))
              .withColumn("model_active", F.lit(True)))
