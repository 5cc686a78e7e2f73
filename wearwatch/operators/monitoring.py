"""Fleet monitoring over scored readings: snapshots, lives, transitions, alarms,
failures, bounded histories, peaks and alert counts.

Every per-unit result is either a grouped aggregate (partial aggregation before the
shuffle, so a unit with a huge share of readings costs no more than any other) or built
on :func:`wearwatch.operators.sequence.ordered_context`, which never sorts a whole unit
in one task. Top-n histories use ``row_number() <= n``, which Spark plans as a
``WindowGroupLimit`` that trims each task to n rows per unit before the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wearwatch import config
from wearwatch.functions.health import is_alarm, status_map_value, three_band
from wearwatch.functions.numeric import round_half_up
from wearwatch.operators.latest import latest_values, pick_aggs, picked
from wearwatch.operators.ranking import global_rank
from wearwatch.operators.sequence import (DEFAULT_CHUNK_SIZE, ordered_context,
                                          ordered_context_and_lives, unit_lives)

SNAPSHOT_COLUMNS = ("seq", "cycle", "ts", "degradation", "rul_cycles", "rul_minutes", "status",
                    "severity", "confidence", "failed")


BAND_CODES = {"status": [b.status for b in config.HEALTH_BANDS],
              "severity": [b.severity for b in config.HEALTH_BANDS]}


def latest_snapshot(locked: DataFrame, columns: Sequence[str] = SNAPSHOT_COLUMNS,
                    key: str = "unit_id", order: str = "seq") -> DataFrame:
    """The values of each unit's reading with the highest ``order`` (a hash aggregate;
    status and severity travel as band indexes)."""
    return latest_values(locked, key, order, columns,
                         {c: v for c, v in BAND_CODES.items() if c in columns})


def units_needing_attention(locked: DataFrame) -> DataFrame:
    """Each unit's latest reading ranked from the least remaining life (ties by unit).

    The ranking is a distributed sort of one row per unit (see ``global_rank``).
    """
    snap = latest_snapshot(locked, ("seq", "cycle", "rul_cycles", "status"))
    ranked = global_rank(snap, [F.col("rul_cycles").asc_nulls_last(), F.col("unit_id")],
                         "attention_rank")
    return ranked.select("unit_id", "seq", "cycle", "rul_cycles", "status", "attention_rank")


def segment_lives(readings: DataFrame, chunk_size: int = DEFAULT_CHUNK_SIZE,
                  dedupe: str | None = None) -> DataFrame:
    """life_no per reading: a cycle counter that does not rise starts a new life.
    ``dedupe`` names a column whose repeated values are copies of one reading."""
    ctx = ordered_context(readings.select("reading_id", "unit_id", "seq", "cycle"),
                          chunk_size=chunk_size, dedupe=dedupe)
    return ctx.select("reading_id", "unit_id", "seq", "cycle", "life_no")


def with_lives(locked: DataFrame, chunk_size: int = DEFAULT_CHUNK_SIZE,
               initial: str = config.INITIAL_STATUS, dedupe: str | None = None) -> DataFrame:
    """Scored readings with life_no and the previous status in the same life
    (``initial`` at a life's first reading). ``dedupe`` names a column whose repeated
    values are copies of one reading; they are collapsed in the same shuffle."""
    return with_lives_and_current(locked, chunk_size, initial, dedupe)[0]


def with_lives_and_current(locked: DataFrame, chunk_size: int = DEFAULT_CHUNK_SIZE,
                           initial: str = config.INITIAL_STATUS, dedupe: str | None = None
                           ) -> tuple[DataFrame, DataFrame]:
    """:func:`with_lives` plus each unit's current life number (unit_id, life_no)."""
    ctx, lives = ordered_context_and_lives(locked, carry=("cycle", "status"),
                                           chunk_size=chunk_size, dedupe=dedupe)
    lived = ctx.withColumn("prev_status", F.when(F.col("life_start"), F.lit(initial))
                           .otherwise(F.col("prev.status"))).drop("prev")
    return lived, lives


def status_transitions(lived: DataFrame) -> DataFrame:
    """One row per change of status within a life, in either direction."""
    changed = ~F.col("status").eqNullSafe(F.col("prev_status"))
    return lived.filter(changed).select(
        "unit_id", "life_no", "seq", "cycle", "ts",
        F.col("prev_status").alias("from_status"), F.col("status").alias("to_status"))


def alarm_edges(lived: DataFrame, alarm_statuses=config.ALARM_STATUSES) -> DataFrame:
    """RAISED when a life enters the alarm states, CLEARED when it leaves them."""
    now = is_alarm("status", alarm_statuses)
    before = F.when(F.col("life_start"), F.lit(False)).otherwise(
        is_alarm("prev_status", alarm_statuses))
    return (lived.filter(now != before)
                 .select("unit_id", "life_no", "seq", "cycle", "ts",
                         F.when(now, F.lit("RAISED")).otherwise(F.lit("CLEARED")).alias("edge")))


def reaches_limit(max_cycle: int | None) -> Column:
    """Whether a reading is at or past the cycle limit; never without a limit."""
    return (F.col("cycle") >= F.lit(max_cycle)) if max_cycle is not None else F.lit(False)


def ends_life(max_cycle: int | None) -> Column:
    """Whether a reading counts as its life's failure."""
    return reaches_limit(max_cycle) | F.coalesce(F.col("failed"), F.lit(False))


def failure_events(lived: DataFrame, max_cycle: int | None = config.DESIGN_LIFE_CYCLES
                   ) -> DataFrame:
    """The first reading of each life that reaches the cycle limit (tested first) or a
    locked zero RUL. Lives without one give no row."""
    first = (lived.filter(ends_life(max_cycle)).withColumn("_limit", reaches_limit(max_cycle))
             .groupBy("unit_id", "life_no")
             .agg(F.min("seq").alias("seq"), F.min_by("cycle", "seq").alias("cycle"),
                  F.min_by("_limit", "seq").alias("_limit")))
    return first.select("unit_id", "life_no", "seq", "cycle",
                        F.when(F.col("_limit"), F.lit("CYCLE_LIMIT")).otherwise(F.lit("RUL_ZERO"))
                        .alias("reason"))


def current_life_tail(lived: DataFrame, n: int, current: DataFrame | None = None) -> DataFrame:
    """The n readings with the highest seq of each unit's current (highest) life.

    The current life (``current``, else a per-unit aggregate of ``lived``) is matched
    back on (unit, life), so the rows are never grouped by unit alone before the top-n
    trim.
    """
    cur = current if current is not None else unit_lives(lived)
    in_cur = lived.join(cur, ["unit_id", "life_no"], "left_semi")
    w = Window.partitionBy("unit_id").orderBy(F.col("seq").desc())
    return in_cur.withColumn("_rn", F.row_number().over(w)).filter(F.col("_rn") <= n).drop("_rn")


def prediction_history(lived: DataFrame, n: int = config.HISTORY_LENGTH,
                       current: DataFrame | None = None) -> DataFrame:
    """The last n predictions of each unit's current life with its latest cycle and
    degradation (4 places)."""
    tail = current_life_tail(lived, n, current)
    # At most n rows per unit remain, already partitioned by unit: a whole-unit window
    # reads the latest reading's values without a second pass over the tail.
    unit = Window.partitionBy("unit_id")
    return tail.select(
        "unit_id", "seq", "cycle", "rul_cycles", "status", "degradation",
        F.max_by("cycle", "seq").over(unit).alias("total_cycles"),
        round_half_up(F.max_by("degradation", "seq").over(unit), 4).alias("current_degradation"))


def trend_series(lived: DataFrame, n: int = config.TREND_LENGTH,
                 sensors: Sequence[str] = config.TREND_SENSORS,
                 warning_line: float = config.TREND_WARNING_LINE,
                 critical_line: float = config.TREND_CRITICAL_LINE,
                 current: DataFrame | None = None) -> DataFrame:
    """The last n points of RUL and the trend sensors (NULL shown as 0) per unit."""
    tail = current_life_tail(lived, n, current)
    return tail.select("unit_id", "seq", "cycle", "rul_cycles",
                       *[F.coalesce(F.col(s), F.lit(0.0)).alias(s) for s in sensors],
                       F.lit(float(warning_line)).alias("warning_line"),
                       F.lit(float(critical_line)).alias("critical_line"))


def recent_rul_range(trend: DataFrame, units: DataFrame | None = None,
                     empty: float = config.EMPTY_RANGE_RUL) -> DataFrame:
    """Smallest and largest RUL of each unit's trend points; ``empty`` for a unit of
    ``units`` that has none. Without ``units`` only units with trend points are listed,
    which is every unit when the trend comes from the unit's own readings."""
    rng = trend.groupBy("unit_id").agg(F.min("rul_cycles").alias("rul_min"),
                                       F.max("rul_cycles").alias("rul_max"))
    if units is None:
        return rng
    return (units.select("unit_id").distinct().join(rng, "unit_id", "left")
                 .select("unit_id", F.coalesce("rul_min", F.lit(empty)).alias("rul_min"),
                         F.coalesce("rul_max", F.lit(empty)).alias("rul_max")))


def sensor_peaks(scored: DataFrame, sensors: Sequence[str] = config.REQUEST_SENSORS
                 ) -> DataFrame:
    """Largest value of every sensor per unit over all its history (NULL if never
    reported), and of degradation starting from 0, as (unit_id, name, peak) rows."""
    aggs = [F.max(s).alias(s) for s in sensors]
    aggs.append(F.greatest(F.lit(0.0), F.max("degradation")).alias("degradation"))
    wide = scored.groupBy("unit_id").agg(*aggs)
    names = list(sensors) + ["degradation"]
    return wide.unpivot("unit_id", names, "name", "peak")


def alert_counts(locked: DataFrame, alarm_statuses=config.ALARM_STATUSES) -> DataFrame:
    """Readings per unit whose status is an alarm state (not alarm starts)."""
    return locked.groupBy("unit_id").agg(
        F.count_if(is_alarm("status", alarm_statuses)).cast("bigint").alias("alert_count"))


def failure_warnings(lived: DataFrame, current: DataFrame) -> DataFrame:
    """One row per finished life: whether an alarm stood when the engine failed, how many
    cycles ahead it was raised, and how often alarms had been withdrawn.

    A life is finished when its unit has a later one (``current`` holds each unit's current
    life); its last reading is the failure. Cycles rise within a life, so the first and last
    edges are plain minima and maxima.
    """
    now = is_alarm("status")
    before = ~F.col("life_start") & is_alarm("prev_status")
    raised, cleared = now & ~before, before & ~now
    lives = lived.groupBy("unit_id", "life_no").agg(
        F.max("seq").alias("failure_seq"), F.max("cycle").alias("failure_cycle"),
        F.min(F.when(raised, F.col("cycle"))).alias("first_alarm_cycle"),
        F.max(F.when(raised, F.col("cycle"))).alias("last_raised"),
        F.max(F.when(cleared, F.col("cycle"))).alias("last_cleared"),
        F.count_if(cleared).alias("n_cleared"))
    withdrawn = F.coalesce(F.col("last_cleared") > F.col("last_raised"), F.lit(False))
    standing = F.when(~withdrawn, F.col("last_raised"))
    ended = lives.join(current, ["unit_id", "life_no"], "left_anti")
    return ended.withColumn("standing_alarm_cycle", standing).select(
        "unit_id", "life_no", "failure_seq", "failure_cycle", "first_alarm_cycle",
        "standing_alarm_cycle",
        (F.col("failure_cycle") - F.col("standing_alarm_cycle")).alias("lead_cycles"),
        "n_cleared", F.col("standing_alarm_cycle").isNull().alias("missed"))


def unit_life_summary(lived: DataFrame, edges: DataFrame, failures: DataFrame) -> DataFrame:
    """One row per unit life: span, length, alarms raised and how it ended."""
    lives = lived.groupBy("unit_id", "life_no").agg(
        F.min("seq").alias("first_seq"), F.max("seq").alias("last_seq"),
        F.min_by("cycle", "seq").alias("first_cycle"), F.max_by("cycle", "seq").alias("last_cycle"),
        F.count(F.lit(1)).alias("n_readings"))
    raised = (edges.filter(F.col("edge") == "RAISED").groupBy("unit_id", "life_no")
                   .agg(F.count(F.lit(1)).alias("alarms_raised")))
    fails = failures.select("unit_id", "life_no", F.col("reason").alias("failure_reason"),
                            F.col("cycle").alias("failure_cycle"))
    # The current life is matched on (unit, life), never by grouping a unit's lives.
    current = (lives.groupBy("unit_id").agg(F.max("life_no").alias("life_no"))
                    .withColumn("_current", F.lit(True)))
    out = (lives.join(raised, ["unit_id", "life_no"], "left")
                .join(fails, ["unit_id", "life_no"], "left")
                .join(current, ["unit_id", "life_no"], "left"))
    return out.select(
        "unit_id", "life_no", "first_seq", "last_seq", "first_cycle", "last_cycle",
        F.col("n_readings").cast("bigint"),
        F.coalesce("alarms_raised", F.lit(0)).cast("bigint").alias("alarms_raised"),
        "failure_reason", "failure_cycle",
        (F.coalesce(F.col("_current"), F.lit(False)) & F.col("failure_reason").isNull())
        .alias("in_service"))


def health_verdict(locked: DataFrame, bands=config.HEALTH_BANDS) -> DataFrame:
    """Tier, verdict and operator message of each reading's status. Unknown status text
    gets the emergency verdict with the status itself as message; NULL gives NULLs."""
    last = bands[-1]
    return locked.select(
        "reading_id", "status",
        status_map_value("status", "tier", bands, last.tier).alias("tier"),
        status_map_value("status", "verdict", bands, last.verdict).alias("verdict"),
        status_map_value("status", "message", bands, F.col("status")).alias("message"))


def degradation_pct(c: str = "degradation") -> F.Column:
    """Degradation as a percentage to one place: floor(1000 d + 0.5) / 10."""
    return F.floor(F.col(c) * F.lit(1000.0) + F.lit(0.5)) / F.lit(10.0)


def confidence_pct(c: str = "confidence") -> F.Column:
    return F.floor(F.col(c) * F.lit(100.0) + F.lit(0.5)).cast("bigint")


def life_indicators(locked: DataFrame, max_cycle: int = config.DESIGN_LIFE_CYCLES,
                    life_bands=config.LIFE_PCT_BANDS,
                    degradation_bands=config.DEGRADATION_BANDS) -> DataFrame:
    """Share of design life used, degradation and confidence percentages, with bands."""
    life_pct = F.least(F.lit(100.0), F.lit(100.0) * F.col("cycle") / F.lit(float(max_cycle)))
    return locked.select(
        "reading_id", "cycle", life_pct.alias("life_pct"),
        three_band(life_pct, *life_bands).alias("life_band"),
        degradation_pct("degradation").alias("degradation_pct"),
        three_band("degradation", *degradation_bands).alias("degradation_band"),
        confidence_pct().alias("confidence_pct"))


def unit_wear_rate(lived: DataFrame) -> DataFrame:
    """Per unit life, how fast the model-free wear score grows: the least-squares slope
    of wear against cycle, the wear at the life's latest reading, and the cycles left until
    wear reaches 1 at that pace (NULL when wear is not rising). One hash aggregate per
    (unit, life): the sums behind the slope combine across tasks.
    """
    per_life = lived.groupBy("unit_id", "life_no").agg(
        F.count(F.lit(1)).cast("bigint").alias("n_readings"),
        F.max("cycle").alias("last_cycle"),
        F.regr_slope("wear", "cycle").alias("wear_slope"),
        F.regr_intercept("wear", "cycle").alias("wear_intercept"),
        F.max_by("wear", "seq").alias("last_wear"))
    to_full = F.when(F.col("wear_slope") > 0,
                     (F.lit(1.0) - F.col("last_wear")) / F.col("wear_slope"))
    return per_life.select("unit_id", "life_no", "n_readings", "last_cycle", "wear_slope",
                           "wear_intercept", "last_wear",
                           F.greatest(F.lit(0.0), to_full).alias("cycles_to_full_wear"))
