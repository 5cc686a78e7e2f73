"""Jobs over the raw run-to-failure lines: parse, quarantine, profile, label and prepare
features. Each takes a SparkSession and the folder holding the ``cycle_lines`` table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wearwatch import config
from wearwatch.functions.health import heuristic_rul, wear_score
from wearwatch.operators import features as FE
from wearwatch.operators import labels as L
from wearwatch.operators import profile as P
from wearwatch.plans.common import write_table
from wearwatch.session import work_path
from wearwatch.sources import training_files as TF
from wearwatch.sources.tables import read_table


def lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The raw lines table of a tables folder."""
    return read_table(spark, tables_dir, "cycle_lines")


def parsed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accepted rows of the training files; fails when no training file matches."""
    raw = lines(spark, tables_dir)
    TF.require_training_files(raw)
    return TF.parse_training_lines(raw)


def read_training_files(spark: SparkSession, tables_dir: str, quarantine_dir: str | None = None
                        ) -> DataFrame:
    """Parse the training files into typed rows and write the rejected lines to the
    quarantine table."""
    raw = lines(spark, tables_dir)
    TF.require_training_files(raw)
    write_table(spark, TF.training_line_rejects(raw), "training_line_rejects", quarantine_dir)
    return TF.parse_training_lines(raw)


def training_line_rejects(spark: SparkSession, tables_dir: str, out_dir: str | None = None
                          ) -> DataFrame:
    """Write and return the quarantine of training-file lines that cannot be parsed."""
    return write_table(spark, TF.training_line_rejects(lines(spark, tables_dir)),
                       "training_line_rejects", out_dir)


def empty_column_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Non-null count of every parsed column and whether each drop rule keeps it."""
    return P.empty_column_report(parsed(spark, tables_dir))


def dataset_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows, kept columns, distinct units and files of the parsed training data."""
    return P.dataset_profile(parsed(spark, tables_dir))


def unit_lifetimes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Last cycle (the failure point) and row count of every training unit."""
    return L.unit_lifetimes(parsed(spark, tables_dir))


def label_rul(spark: SparkSession, tables_dir: str, cap: int = config.RUL_CAP) -> DataFrame:
    """Every accepted row with its unit's last cycle, its RUL and the RUL capped from above."""
    return L.label_rul(parsed(spark, tables_dir), cap).select(
        "line_id", "source_file", "unit_id", "cycle", "max_cycle", "rul", "rul_capped")


def label_range(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Smallest and largest capped RUL label."""
    return L.label_range(L.label_rul(parsed(spark, tables_dir)))


def preview_rows(spark: SparkSession, tables_dir: str, n: int = 10) -> DataFrame:
    """The first ``n`` labelled rows by file, unit, cycle and line id."""
    return P.preview_rows(L.label_rul(parsed(spark, tables_dir)), n)


def sensor_stddev(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Non-null count and sample standard deviation of each sensor."""
    return P.sensor_stddev(parsed(spark, tables_dir)).select("sensor", "n", "std")


def sensor_selection(spark: SparkSession, tables_dir: str,
                     min_std: float = config.MIN_SENSOR_STD) -> DataFrame:
    """Each sensor's deviation and whether it exceeds the selection threshold."""
    return P.sensor_selection(parsed(spark, tables_dir), min_std=min_std)


def sensor_traces(spark: SparkSession, tables_dir: str, units=(1, 50, 100),
                  max_sensors: int = 16) -> DataFrame:
    """Per-cycle values of the first kept sensors for the chosen unit numbers of every file."""
    rows = parsed(spark, tables_dir)
    return P.sensor_traces(rows, P.kept_sensors(rows), units, max_sensors)


def train_test_split(spark: SparkSession, tables_dir: str, test_fraction: float = 0.2,
                     seed: int = 42, by: str = "row") -> DataFrame:
    """Seeded, hash-based train or test side of every accepted row."""
    return parsed(spark, tables_dir).select(
        "line_id", FE.split_column(test_fraction, seed, by).alias("split"))


def feature_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Kept sensors of every accepted row as a feature array (NULL as 0.0), with its label."""
    rows = parsed(spark, tables_dir)
    kept = P.kept_sensors(rows)
    return L.label_rul(rows).select(
        "line_id", FE.feature_array(kept).alias("features"),
        F.col("rul_capped").cast("double").alias("label"))


def _scaled_long(spark, tables_dir, scaling):
    rows = parsed(spark, tables_dir)
    kept = P.kept_sensors(rows)
    stats = (FE.fit_minmax if scaling == "minmax" else FE.fit_standard)(rows, kept)
    wide = rows.select("line_id", *[F.col(c).alias(f"v_{c}") for c in kept],
                       *FE.scaled_columns(kept, stats, scaling))
    return wide.select("line_id", F.inline(F.array(*[
        F.struct(F.lit(c).alias("sensor"), F.col(f"v_{c}").alias("value"),
                 F.col(c).alias("scaled")) for c in kept])))


def minmax_scale(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Kept sensors min-max scaled with statistics fitted on all accepted rows."""
    return _scaled_long(spark, tables_dir, "minmax")


def standard_scale(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Kept sensors standardised with mean and population deviation of accepted rows."""
    return _scaled_long(spark, tables_dir, "standard")


def interaction_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Kept sensors and every product of two of them, one row per row and feature."""
    rows = parsed(spark, tables_dir)
    kept = P.kept_sensors(rows)
    wide = rows.select("line_id", *FE.interaction_columns(kept))
    return FE.long_features(wide, ["line_id"], FE.interaction_names(kept))


def _heuristic(rows: DataFrame) -> DataFrame:
    return rows.withColumn("predicted", heuristic_rul(wear_score()))


def actual_vs_predicted_heuristic(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Capped label against the unclamped model-free estimate for every training row."""
    lab = _heuristic(L.label_rul(parsed(spark, tables_dir)))
    return lab.select("line_id", "source_file", "unit_id", "cycle",
                      F.col("rul_capped").cast("double").alias("actual"), "predicted",
                      (F.col("rul_capped") - F.col("predicted")).alias("residual"))


def heuristic_rul_accuracy(spark: SparkSession, tables_dir: str) -> DataFrame:
    """RMSE, MAE and R2 of the model-free estimate (clamped to 0-300) on the labels."""
    from wearwatch.operators.training import regression_metrics
    from wearwatch.functions.health import bounded_rul

    lab = _heuristic(L.label_rul(parsed(spark, tables_dir)))
    lab = lab.select(F.col("rul_capped").cast("double").alias("label"),
                     bounded_rul("predicted").alias("prediction"))
    return regression_metrics(lab, "label", "prediction")


def fleet_life_statistics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per training file, the distribution of life lengths of its units."""
    return L.fleet_life_statistics(parsed(spark, tables_dir))
