"""Profiles of parsed training data: empty columns, shape, spreads, sensor selection,
traces and a preview. Every statistic is one grouped or global aggregate; only its
one-row (or one-row-per-column) result reaches the driver."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wearwatch import config


def empty_column_report(parsed: DataFrame,
                        columns: Sequence[str] = config.TELEMETRY_COLUMNS) -> DataFrame:
    """Non-NULL count of every data column and whether each drop rule keeps it."""
    row = parsed.agg(F.count(F.lit(1)).alias("_n"),
                     *[F.count(c).alias(c) for c in columns])
    long = row.select("_n", F.inline(F.array(*[
        F.struct(F.lit(i + 1).cast("bigint").alias("position"), F.lit(c).alias("column_name"),
                 F.col(c).cast("bigint").alias("non_null")) for i, c in enumerate(columns)])))
    return long.select("position", "column_name", "non_null",
                       (F.col("non_null") > 0).alias("kept_all"),
                       (F.col("non_null") == F.col("_n")).alias("kept_any"))


def drop_null_columns(df: DataFrame, how: str = "all",
                      columns: Sequence[str] = config.TELEMETRY_COLUMNS) -> DataFrame:
    """Drop data columns that are wholly NULL (``all``) or hold any NULL (``any``)."""
    report = {r.column_name: (r.kept_all, r.kept_any)
              for r in empty_column_report(df, columns).collect()}
    pick = 0 if how == "all" else 1
    drop = [c for c, flags in report.items() if not flags[pick]]
    return df.drop(*drop)


def dataset_profile(parsed: DataFrame,
                    columns: Sequence[str] = config.TELEMETRY_COLUMNS) -> DataFrame:
    """Rows, columns kept by the drop-all-empty rule, distinct units and files."""
    return parsed.agg(
        F.count(F.lit(1)).cast("bigint").alias("n_rows"),
        sum(F.when(F.count(c) > 0, F.lit(1)).otherwise(F.lit(0)) for c in columns)
        .cast("bigint").alias("n_columns"),
        F.count_distinct("source_file", "unit_id").cast("bigint").alias("n_units"),
        F.count_distinct("source_file").cast("bigint").alias("n_files"))


def sensor_stddev(parsed: DataFrame, sensors: Sequence[str] = config.SENSOR_COLUMNS
                  ) -> DataFrame:
    """Non-NULL count and sample standard deviation of every sensor (NULL below 2 values)."""
    row = parsed.agg(*[F.struct(F.count(s).cast("bigint").alias("n"),
                                F.stddev_samp(s).alias("std")).alias(s) for s in sensors])
    return row.select(F.inline(F.array(*[
        F.struct(F.lit(i + 1).cast("bigint").alias("position"), F.lit(s).alias("sensor"),
                 F.col(f"{s}.n").alias("n"),
                 F.when(F.col(f"{s}.n") >= 2, F.col(f"{s}.std")).alias("std"))
        for i, s in enumerate(sensors)])))


def sensor_selection(parsed: DataFrame, sensors: Sequence[str] = config.SENSOR_COLUMNS,
                     min_std: float = config.MIN_SENSOR_STD) -> DataFrame:
    """Sensors in input order with their deviation; kept when it exceeds ``min_std``."""
    return sensor_stddev(parsed, sensors).select(
        "position", "sensor", "std",
        F.coalesce(F.col("std") > F.lit(min_std), F.lit(False)).alias("kept"))


def kept_sensors(parsed: DataFrame, sensors: Sequence[str] = config.SENSOR_COLUMNS,
                 min_std: float = config.MIN_SENSOR_STD) -> list[str]:
    """Names of the kept sensors in input order (a list as long as the sensor set)."""
    rows = sensor_selection(parsed, sensors, min_std).collect()
    return [r.sensor for r in sorted(rows, key=lambda r: r.position) if r.kept]


def sensor_traces(parsed: DataFrame, kept: Sequence[str], units: Sequence[int] = (1, 50, 100),
                  max_sensors: int = 16) -> DataFrame:
    """Per-cycle values of the first ``max_sensors`` kept sensors for the chosen unit
    numbers of every file; the unit filter is pushed to the scan."""
    chosen = list(kept)[:max_sensors]
    rows = parsed.filter(F.col("unit_id").isin(*units))
    if not chosen:
        return rows.select("line_id", "source_file", "unit_id", "cycle",
                           F.lit(None).cast("string").alias("sensor"),
                           F.lit(None).cast("double").alias("value")).limit(0)
    return rows.select("line_id", "source_file", "unit_id", "cycle", F.inline(F.array(*[
        F.struct(F.lit(s).alias("sensor"), F.col(s).alias("value")) for s in chosen])))


def preview_rows(labelled: DataFrame, n: int = 10) -> DataFrame:
    """The first n labelled rows by file, unit, cycle and line id, numbered from 1.

    ``orderBy().limit()`` is planned as a top-k per partition, never a full sort.
    """
    order = ["source_file", "unit_id", "cycle", "line_id"]
    top = labelled.orderBy(*order).limit(n)
    return top.select(
        F.row_number().over(Window.orderBy(*order))
        .cast("bigint").alias("position"),
        "line_id", "source_file", "unit_id", "cycle", "max_cycle", "rul", "rul_capped")
