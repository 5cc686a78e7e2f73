"""Clean readings: raw telemetry with redelivered copies collapsed and NaN read as NULL.

The written clean table is keyed by ``reading_id`` and stored hash-partitioned by a
bucket of that key. Loading a batch inserts only readings whose id is not stored yet,
which is an exact upsert because every copy of a reading is identical; so loading the
same or overlapping input again, in any order or batching, leaves the same table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wearwatch import config
from wearwatch.functions.numeric import nan_to_null
from wearwatch.session import path_exists

READING_COLUMNS = (["reading_id", "unit_id", "seq", "cycle", "ts", "ingested_at"]
                   + list(config.SETTING_COLUMNS) + list(config.SENSOR_COLUMNS)
                   + ["degradation"])
DOUBLE_COLUMNS = list(config.SETTING_COLUMNS) + list(config.SENSOR_COLUMNS) + ["degradation"]


def normalise_readings(df: DataFrame) -> DataFrame:
    """Turn NaN into NULL in every DOUBLE column; everything else is kept as it is."""
    return df.select(*[nan_to_null(c).alias(c) if c in DOUBLE_COLUMNS else F.col(c)
                       for c in READING_COLUMNS])


def clean_readings(raw: DataFrame) -> DataFrame:
    """One row per reading_id with NaN as NULL.

    The shuffle is on reading_id, which is spread evenly even when one unit sends a
    large share of all readings.
    """
    return normalise_readings(raw).dropDuplicates(["reading_id"])


def same_arrivals(stored: DataFrame, batch: DataFrame, arrived: str) -> DataFrame:
    """The stored rows that arrived within the batch's time span.

    Copies are identical, so they share their arrival time, and no copy of a batch's row can
    stand elsewhere. Tables sorted by arrival skip all other files and row groups by their
    statistics, however much is stored.
    """
    span = batch.agg(F.unix_micros(F.min(arrived)), F.unix_micros(F.max(arrived))).first()
    return stored.filter(F.col(arrived).between(*(F.timestamp_micros(F.lit(x)) for x in span)))


def bucket_of(key: str, buckets: int) -> F.Column:
    return F.pmod(F.xxhash64(F.col(key)), F.lit(buckets)).cast("int")


def upsert_clean_readings(spark: SparkSession, raw: DataFrame, table_dir: str,
                          buckets: int = 64) -> DataFrame:
    """Insert the readings of ``raw`` that ``table_dir`` does not hold yet.

    The table is partitioned by ``bucket = pmod(xxhash64(reading_id), buckets)``; new rows
    are matched against stored ids of the same bucket only, so the anti-join shuffles by
    a uniformly spread key and never by unit, and only against ids of the same arrival time.
    Returns the stored table.
    """
    batch = clean_readings(raw).withColumn("bucket", bucket_of("reading_id", buckets))
    if path_exists(spark, table_dir):
        stored = same_arrivals(spark.read.parquet(table_dir), batch, "ingested_at")
        stored = stored.select("bucket", "reading_id")
        # Stored ids that the batch mentions: a semi-join whose small side (the batch's
        # ids) lets Spark build a runtime filter for the scan of the large stored table.
        hits = stored.join(batch.select("bucket", "reading_id"), ["bucket", "reading_id"],
                           "left_semi")
        batch = batch.join(hits, ["bucket", "reading_id"], "left_anti")
    # Rows are spread by (bucket, reading_id); each task writes its share of every bucket,
    # sorted by arrival for the statistics that later loads skip by.
    (batch.sortWithinPartitions("bucket", "ingested_at")
          .write.mode("append").partitionBy("bucket").parquet(table_dir))
    return read_clean_table(spark, table_dir)


def read_clean_table(spark: SparkSession, table_dir: str) -> DataFrame:
    return spark.read.parquet(table_dir).select(*READING_COLUMNS)
