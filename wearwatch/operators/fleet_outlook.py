"""How the fleet has fared and what comes next: health by day, survival of lives, visits to plan."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wearwatch import config
from wearwatch.operators.ranking import global_rank

ALL_STATUSES = [b.status for b in config.HEALTH_BANDS]
MICROS_PER_DAY = 86_400_000_000
LAST_MICROS = 253_402_300_799_999_999  # the end of the year 9999


def health_by_day(locked: DataFrame) -> DataFrame:
    """Units per status on every day from the first reading's to the last one's.

    A unit counts from its first reading on, with the status of the highest seq so far. Only the
    days on which a unit's status changes are counted, as one more in the new status and one less
    in the old; running sums over the days give the numbers.
    """
    names = F.array(*map(F.lit, ALL_STATUSES))
    days = locked.withColumn("day", F.to_date("ts")).groupBy("unit_id", "day").agg(
        F.max("seq").alias("seq"),
        F.max_by(F.array_position(names, F.col("status")), "seq").alias("band"))
    by_day = Window.partitionBy("unit_id").orderBy("day")
    so_far = F.max_by("band", "seq").over(by_day.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    days = days.withColumn("band", so_far).withColumn("before", F.lag("band").over(by_day))
    moves = days.filter(~F.col("band").eqNullSafe(F.col("before"))).select("day", F.explode(F.array(
        F.struct(F.col("band"), F.lit(1).alias("n")),
        F.struct(F.col("before").alias("band"), F.lit(-1).alias("n")))).alias("move"))
    moves = moves.groupBy("day", "move.band").agg(F.sum("move.n").alias("n"))
    span = locked.agg(F.to_date(F.min("ts")).alias("first"), F.to_date(F.max("ts")).alias("last"))
    grid = (span.filter("first IS NOT NULL").select(F.explode(F.sequence("first", "last")).alias("day"))
            .withColumn("band", F.explode(F.sequence(F.lit(1), F.lit(len(ALL_STATUSES))))))
    running = Window.partitionBy("band").orderBy("day")
    n_units = F.sum(F.coalesce("n", F.lit(0))).over(running).cast("bigint")
    return grid.join(moves, ["day", "band"], "left").select(
        "day", F.element_at(names, F.col("band")).alias("status"), n_units.alias("n_units"))


def life_survival(lived: DataFrame, current: DataFrame) -> DataFrame:
    """Kaplan-Meier estimate of the share of lives that survive each cycle.

    A life counts from its first to its last cycle, and as failed when its unit has a later life.
    The windows run over one row per cycle value, whatever the number of readings.
    """
    lives = lived.groupBy("unit_id", "life_no").agg(
        F.min_by("cycle", "seq").alias("first"), F.max_by("cycle", "seq").alias("last"))
    lives = lives.join(current.withColumnRenamed("life_no", "newest"), "unit_id")
    events = F.array(
        F.struct(F.col("first").alias("cycle"), F.lit(1).alias("joined"), F.lit(0).alias("gone"), F.lit(0).alias("failed")),
        F.struct(F.col("last").alias("cycle"), F.lit(0).alias("joined"), F.lit(1).alias("gone"),
                 (F.col("life_no") < F.col("newest")).cast("int").alias("failed")))
    cycles = lives.select(F.explode(events).alias("e")).groupBy("e.cycle").agg(
        *(F.sum(f"e.{x}").alias(x) for x in ("joined", "gone", "failed")))
    upto = Window.orderBy("cycle").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    at_risk = F.sum("joined").over(upto) - F.sum("gone").over(upto) + F.col("gone")
    rows = cycles.withColumn("at_risk", at_risk).filter("failed > 0")
    survival = F.product(1 - F.col("failed") / F.col("at_risk")).over(upto)
    return rows.select("cycle", F.col("at_risk").cast("bigint"), F.col("failed").cast("bigint").alias("n_failed"),
                       survival.alias("survival"))


def maintenance_plan(lived: DataFrame, current: DataFrame, max_cycle: int = config.DESIGN_LIFE_CYCLES,
                     warning_at: float = 60, critical_at: float = 20) -> DataFrame:
    """When each unit's service window opens and closes, and when it would fail, at its own pace.

    The pace is that of the current life, from its first to its last reading. Units that did not
    move on in time, or whose date would lie past the year 9999, have no dates and come last.
    """
    now = lived.join(current, ["unit_id", "life_no"], "left_semi").groupBy("unit_id").agg(
        *(F.max_by(x, "seq").alias(x) for x in ("ts", "cycle", "rul_cycles")),
        F.min_by("ts", "seq").alias("since"), F.min_by("cycle", "seq").alias("from_cycle"))
    micros = F.unix_micros("ts") - F.unix_micros("since")
    pace = F.when(micros > 0, (F.col("cycle") - F.col("from_cycle")) / (micros / MICROS_PER_DAY))
    left = F.least("rul_cycles", F.greatest(F.lit(0), F.lit(max_cycle) - F.col("cycle")).cast("double"))
    now = now.withColumn("cycles_left", left).withColumn("cycles_per_day", pace)

    def reached(cycles: float):
        wait = F.try_divide(F.greatest(F.lit(0.0), F.col("cycles_left") - cycles), F.col("cycles_per_day"))
        at = F.unix_micros("ts") + F.floor(wait * MICROS_PER_DAY)
        inside = F.unix_micros("ts") + wait * MICROS_PER_DAY <= LAST_MICROS
        return F.when(inside, F.to_date(F.timestamp_micros(F.when(inside, at))))

    rows = now.select("unit_id", F.col("ts").alias("as_of"), "cycle", "cycles_left", "cycles_per_day",
                      reached(warning_at).alias("service_from"), reached(critical_at).alias("service_by"),
                      reached(0).alias("failure_on"))
    return global_rank(rows, [F.asc_nulls_last("service_by"), "cycles_left", "unit_id"], "visit_order")
