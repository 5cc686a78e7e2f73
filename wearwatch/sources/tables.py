"""Readers for the input tables of a tables folder (one Parquet dataset per table)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wearwatch import config

READINGS_SCHEMA = ", ".join(
    ["reading_id BIGINT", "unit_id BIGINT", "seq BIGINT", "cycle BIGINT", "ts TIMESTAMP",
     "ingested_at TIMESTAMP"]
    + [f"{c} DOUBLE" for c in config.SETTING_COLUMNS + config.SENSOR_COLUMNS]
    + ["degradation DOUBLE"])
CYCLE_LINES_SCHEMA = "line_id BIGINT, source_file STRING, line_no BIGINT, line STRING"
PAYLOADS_SCHEMA = ("payload_id BIGINT, unit_id BIGINT, seq BIGINT, received_at TIMESTAMP, "
                   "body STRING")
LIMITS_SCHEMA = ("sensor STRING, name STRING, unit STRING, baseline DOUBLE, warn_at DOUBLE, "
                 "crit_at DOUBLE")

SCHEMAS = {
    "engine_readings": READINGS_SCHEMA,
    "cycle_lines": CYCLE_LINES_SCHEMA,
    "reading_payloads": PAYLOADS_SCHEMA,
    "sensor_limits": LIMITS_SCHEMA,
}


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one input table, projected to its declared columns and types."""
    df = spark.read.parquet(table_path(tables_dir, name))
    schema = SCHEMAS.get(name)
    if schema is None:
        return df
    cols = []
    for part in schema.split(", "):
        cname, ctype = part.split(" ")
        cols.append(F.col(cname).cast(ctype.lower()).alias(cname))
    return df.select(*cols)


def read_stream_table(spark: SparkSession, tables_dir: str, name: str,
                      max_files_per_trigger: int | None = None) -> DataFrame:
    """Open one input table as a file stream: new files dropped into the folder arrive as
    new micro-batches."""
    from wearwatch.session import is_local_path, local_fs_path
    import os

    path = table_path(tables_dir, name)
    reader = spark.readStream.schema(SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    if is_local_path(path) and os.path.isfile(local_fs_path(path)):
        # A single-file table: watch its folder, admitting only that file name.
        return reader.option("pathGlobFilter", f"{name}.parquet").parquet(tables_dir)
    return reader.parquet(path)
