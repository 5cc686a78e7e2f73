"""How far each engine's telemetry can be trusted.

Losses, late arrivals and clock jumps depend on the neighbours of a reading in ``seq`` order.
One engine can hold a large share of all readings, so its order is cut into chunks of ``seq``:
windows compare readings inside a chunk, and one row for each chunk carries what its neighbour
chunks need to know.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wearwatch import config
from wearwatch.operators.sequence import DEFAULT_CHUNK_SIZE


def telemetry_quality(readings: DataFrame, sensors: Sequence[str] = config.SENSOR_COLUMNS,
                      chunk_size: int = DEFAULT_CHUNK_SIZE) -> DataFrame:
    """One row per unit over its delivered readings, redelivered copies included.

    ``n_rows`` counts every delivered row; everything else counts each reading_id once:
    ``n_lost`` message numbers missing between the unit's first and last, ``n_out_of_order``
    readings that arrived after one with a higher number, ``n_clock_back`` readings whose
    device time is before that of the previous reading, ``n_missing`` NULL sensor cells, and
    ``silent_sensors``, the sensors that the unit never reported.
    """
    # The sensors shrink to a count and a bit mask before the shuffle.
    absent = sum((F.col(s).isNull().cast("int") for s in sensors), F.lit(0))
    reported = sum((F.when(F.col(s).isNotNull(), F.lit(1 << i)).otherwise(F.lit(0)).cast("bigint")
                    for i, s in enumerate(sensors)), F.lit(0).cast("bigint"))
    rows = readings.select(
        "unit_id", "reading_id", "seq", "ts", "ingested_at", absent.alias("absent"),
        reported.alias("reported"),
        F.coalesce(F.floor(F.col("seq") / F.lit(chunk_size)).cast("bigint"), F.lit(0)).alias("chunk"))
    rows = rows.repartition("unit_id", "chunk")

    chunk = Window.partitionBy("unit_id", "chunk")
    # Falling order: frames that grow from the highest number cost one pass.
    falling = chunk.orderBy(F.col("seq").desc())
    neighbours = chunk.orderBy(F.col("seq").desc(), F.col("reading_id").desc())
    rows = (rows.withColumn("later_arrival", F.min("ingested_at").over(
                    falling.rangeBetween(Window.unboundedPreceding, -1)))
                .withColumn("before", F.lead(F.struct("reading_id", "seq", "ts")).over(neighbours))
                .withColumn("place", F.row_number().over(neighbours))
                .withColumn("first_arrival", F.min("ingested_at").over(chunk))
                .withColumn("last_ts", F.first("ts").over(neighbours)))

    chunks = Window.partitionBy("unit_id").orderBy(F.col("chunk").desc())
    summary = rows.where("place = 1").select(
        "unit_id", "chunk",
        F.min("first_arrival").over(chunks.rowsBetween(Window.unboundedPreceding, -1))
        .alias("later_chunk_arrival"),
        F.lead("last_ts").over(chunks).alias("ts_before_chunk"))

    counted = F.col("before").isNull() | (F.col("before.reading_id") != F.col("reading_id"))
    new_number = F.col("before").isNull() | (F.col("before.seq") != F.col("seq"))
    previous_ts = F.coalesce("before.ts", "ts_before_chunk")
    overtaken = F.col("ingested_at") > F.least("later_arrival", "later_chunk_arrival")
    per_unit = rows.join(summary, ["unit_id", "chunk"]).groupBy("unit_id").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(counted).alias("n_readings"),
        (F.max("seq") - F.min("seq") + 1 - F.count_if(new_number)).alias("n_lost"),
        F.count_if(counted & overtaken).alias("n_out_of_order"),
        F.count_if(counted & (F.col("ts") < previous_ts)).alias("n_clock_back"),
        F.coalesce(F.sum(F.when(counted, F.col("absent"))), F.lit(0)).alias("n_missing"),
        F.bit_or("reported").alias("reported"))
    silent = F.array_compact(F.array(*[
        F.when(F.col("reported").bitwiseAND(F.lit(1 << i)) == 0, F.lit(s))
        for i, s in enumerate(sensors)]))
    return per_unit.select("unit_id", "n_rows", "n_readings", "n_lost", "n_out_of_order",
                           "n_clock_back", "n_missing", silent.alias("silent_sensors"))
