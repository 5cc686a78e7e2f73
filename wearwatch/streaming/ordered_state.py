"""Ordered monitoring of a stream: each micro-batch continues every unit's lives.

Readings arrive in ``ingested_at`` order. A reading is accepted when its ``seq`` is above the
``seq`` of every earlier arrival of the same unit; repeats and late readings are dropped and
counted. What a unit needs to go on is one row of a state table: its last accepted reading, its
life number and whether that life has failed. That row is put in front of the unit's new
readings as if it were one of them, marked ``carried``. The batch operators then see the previous
reading where they look for it, and nothing is reported for the carried row itself.

A unit's rows are never gathered in one task: arrivals are compared by (unit, day) and lives
are followed by (unit, seq chunk), with one summary row for each of these parts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wearwatch import config
from wearwatch.operators import monitoring as MO

ARRIVAL_COLUMNS = ["unit_id", "reading_id", "seq", "cycle", "ts", "ingested_at", "rul_cycles",
                   "status", "degradation", "failed"]
STATE_SCHEMA = ("unit_id BIGINT, life_no BIGINT, seq BIGINT, cycle BIGINT, status STRING, "
                "failed BOOLEAN")


def after_state(arrivals: DataFrame, state: DataFrame) -> DataFrame:
    """The arrivals of a micro-batch behind the last accepted reading of every unit."""
    last = state.drop("life_no").withColumn("carried", F.lit(True))
    return arrivals.withColumn("carried", F.lit(False)).unionByName(last, allowMissingColumns=True)


def mark_accepted(arrivals: DataFrame) -> DataFrame:
    """Add ``accepted``: whether the seq is above that of all earlier arrivals of the unit.

    Carried rows have no arrival time and come first.
    """
    day = F.coalesce(F.to_date("ingested_at"), F.lit("0001-01-01").cast("date"))
    dealt = arrivals.withColumn("_day", day).repartition("unit_id", "_day")
    order = Window.partitionBy("unit_id", "_day").orderBy("ingested_at", "reading_id")
    rows = dealt.withColumn("_same_day", F.max("seq").over(
        order.rowsBetween(Window.unboundedPreceding, -1)))
    # A day is summed up by its whole reading with the highest seq. So the summaries need the
    # same columns as the rows, and Spark scans and shuffles the arrivals once for both.
    days = dealt.groupBy("unit_id", "_day").agg(F.max_by(F.struct(*arrivals.columns), "seq").alias("_top"))
    before = Window.partitionBy("unit_id").orderBy("_day").rowsBetween(Window.unboundedPreceding, -1)
    days = days.select("unit_id", "_day", F.max("_top.seq").over(before).alias("_earlier"))
    above = F.col("seq") > F.greatest("_same_day", "_earlier")
    marked = rows.join(days, ["unit_id", "_day"]).withColumn("accepted", F.coalesce(above, F.lit(True)))
    return marked.drop("_day", "_same_day", "_earlier")


def continue_lives(accepted: DataFrame, state: DataFrame) -> DataFrame:
    """Accepted readings with their previous status and life number, counted on from the state."""
    lived = MO.with_lives(accepted)
    past = state.select("unit_id", (F.col("life_no") - 1).alias("_past"))
    number = F.col("life_no") + F.coalesce("_past", F.lit(0))
    return lived.join(past, "unit_id", "left").withColumn("life_no", number).drop("_past")


def next_state(lived: DataFrame, max_cycle: int | None) -> DataFrame:
    """The state after a micro-batch, of all units seen so far.

    Statuses are carried as band numbers, which keeps this a hash aggregate with partial sums.
    """
    names = F.array(*(F.lit(b.status) for b in config.HEALTH_BANDS))
    last = lived.withColumn("band", F.array_position(names, F.col("status"))).groupBy("unit_id").agg(
        *(F.max_by(x, "seq").alias(x) for x in ("life_no", "cycle", "band")),
        F.max("seq").alias("seq"),
        F.max(F.when(MO.ends_life(max_cycle), F.col("life_no"))).alias("ended"))
    failed = F.coalesce(F.col("ended") == F.col("life_no"), F.lit(False)).alias("failed")
    status = F.element_at(names, F.col("band").cast("int")).alias("status")
    return last.select("unit_id", "life_no", "seq", "cycle", status, failed)


def new_failures(lived: DataFrame, state: DataFrame, max_cycle: int | None) -> DataFrame:
    """Failures of this micro-batch; a life that had failed before has its first one at the carried row."""
    events = MO.failure_events(lived, max_cycle)
    known = state.select("unit_id", "seq")
    return events.join(known, ["unit_id", "seq"], "left_anti").select(*events.columns)
