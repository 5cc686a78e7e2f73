"""The clean readings table: loading the same or overlapping input again, in any order
or split into batches, leaves the same table."""

import math

from pyspark.sql import functions as F

from wearwatch.sources.readings import upsert_clean_readings
from wearwatch.sources.tables import read_table


def test_reloads_are_idempotent(spark, odd, tmp_path):
    raw = read_table(spark, odd, "engine_readings")
    target = str(tmp_path / "clean")
    first = raw.filter(F.col("seq") % 2 == 0)
    second = raw.filter(F.col("seq") % 3 == 0)
    upsert_clean_readings(spark, second, target)
    upsert_clean_readings(spark, first, target)
    upsert_clean_readings(spark, raw, target)
    table = upsert_clean_readings(spark, raw, target)
    distinct = raw.select("reading_id").distinct().count()
    assert table.count() == distinct
    assert table.select("reading_id").distinct().count() == distinct
    nan_left = table.select([F.count_if(F.isnan(c)).alias(c) for c, t in table.dtypes
                             if t == "double"]).collect()[0]
    assert all(v == 0 for v in nan_left)
    assert not math.isnan(table.agg(F.sum("sensor_3")).collect()[0][0])
