"""Shared steps of the jobs: reading the input tables and writing result tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wearwatch.session import work_path
from wearwatch.sources.readings import clean_readings, normalise_readings
from wearwatch.sources.tables import read_table


def clean(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean readings of a tables folder: one row per reading_id, NaN as NULL."""
    return clean_readings(read_table(spark, tables_dir, "engine_readings"))


def raw_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Telemetry as delivered (copies included), NaN as NULL; for jobs that collapse
    copies inside their own shuffle."""
    return normalise_readings(read_table(spark, tables_dir, "engine_readings"))


def limits(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "sensor_limits")


def write_table(spark: SparkSession, df: DataFrame, name: str, out_dir: str | None = None,
                partition_by: list[str] | None = None) -> DataFrame:
    """Write ``df`` as Parquet (to ``out_dir``, else a fresh folder under the checkpoint
    root) and return the written table; the write also cuts the lineage."""
    path = out_dir or work_path(spark, name)
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    out = spark.read.parquet(path)
    return out.select(*df.columns)
