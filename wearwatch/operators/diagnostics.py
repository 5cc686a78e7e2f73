"""Sensor grading, per-unit sensor diagnostics, maintenance advice and fleet reports."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wearwatch import config
from wearwatch.functions.health import status_map_value
from wearwatch.functions.numeric import safe_div
from wearwatch.operators.latest import pick_aggs, picked
from wearwatch.operators.monitoring import confidence_pct, degradation_pct


def limits_frame(spark: SparkSession, limits=config.DEFAULT_SENSOR_LIMITS) -> DataFrame:
    """The default limits as a DataFrame with the sensor_limits schema."""
    return spark.createDataFrame(
        [(l.sensor, l.name, l.unit, l.baseline, l.warn_at, l.crit_at) for l in limits],
        "sensor STRING, name STRING, unit STRING, baseline DOUBLE, warn_at DOUBLE, "
        "crit_at DOUBLE")


def limited_sensors(limits: DataFrame) -> list[str]:
    """Distinct sensor names of a limits table, which decide the columns to unpivot."""
    names = limits.where("sensor is not null").groupBy("sensor").count().orderBy("sensor")
    return [r.sensor for r in names.collect()]


def _present(df: DataFrame, sensors: Sequence[str]) -> DataFrame:
    """Add a NULL column for every limited sensor the readings do not carry."""
    missing = [s for s in sensors if s not in df.columns]
    return df.withColumns({s: F.lit(None).cast("double") for s in missing}) if missing else df


def deviation_pct(value: F.Column, baseline: F.Column) -> F.Column:
    """floor(10000 (value - baseline) / baseline + 0.5) / 100; NULL for a NULL or 0 baseline."""
    ratio = safe_div(F.lit(10000.0) * (value - baseline), baseline)
    return F.floor(ratio + F.lit(0.5)) / F.lit(100.0)


def grade(value: F.Column, warn_at: F.Column, crit_at: F.Column) -> F.Column:
    """CRITICAL at or above the critical level, WARNING at or above the warning level,
    else NORMAL. Low values never alert."""
    return (F.when(value >= crit_at, F.lit("CRITICAL"))
             .when(value >= warn_at, F.lit("WARNING"))
             .otherwise(F.lit("NORMAL")))


def grade_sensors(clean: DataFrame, limits: DataFrame) -> DataFrame:
    """One row per reading and limited sensor that the reading reports."""
    sensors = limited_sensors(limits)
    df = _present(clean, sensors)
    long = df.select("reading_id", "unit_id", "seq", F.inline(F.array(*[
        F.struct(F.lit(s).alias("sensor"), F.col(s).alias("value")) for s in sensors])))
    long = long.filter(F.col("value").isNotNull())
    graded = long.join(limits, "sensor")
    return graded.select(
        "reading_id", "unit_id", "seq", "sensor", "value",
        deviation_pct(F.col("value"), F.col("baseline")).alias("deviation_pct"),
        grade(F.col("value"), F.col("warn_at"), F.col("crit_at")).alias("grade"))


def sensor_diagnostics(clean: DataFrame, limits: DataFrame) -> DataFrame:
    """Per unit and limited sensor: current value (latest reading, else baseline), peak
    over all readings (else current), deviation from baseline and grade.

    One grouped aggregate per unit computes the latest values and peaks of all sensors at
    once; only its one-row-per-unit result is unpivoted and joined to the limits.
    """
    sensors = limited_sensors(limits)
    df = _present(clean, sensors)
    per_unit = df.groupBy("unit_id").agg(
        *[F.max_by(s, "seq").alias(f"_cur_{s}") for s in sensors],
        *[F.max(s).alias(f"_peak_{s}") for s in sensors])
    long = per_unit.select("unit_id", F.inline(F.array(*[
        F.struct(F.lit(s).alias("sensor"), F.col(f"_cur_{s}").alias("_cur"),
                 F.col(f"_peak_{s}").alias("_peak")) for s in sensors])))
    joined = long.join(limits, "sensor")
    current = F.coalesce(F.col("_cur"), F.col("baseline"))
    return joined.select(
        "unit_id", "sensor", "name", F.col("unit").alias("measure_unit"), "baseline",
        current.alias("current"), F.coalesce(F.col("_peak"), current).alias("peak"),
        deviation_pct(current, F.col("baseline")).alias("deviation_pct"),
        grade(current, F.col("warn_at"), F.col("crit_at")).alias("grade"))


def sensor_grade_counts(diagnostics: DataFrame) -> DataFrame:
    """Limited sensors of each unit counted by grade."""
    return diagnostics.groupBy("unit_id").agg(
        F.count_if(F.col("grade") == "CRITICAL").cast("bigint").alias("n_critical"),
        F.count_if(F.col("grade") == "WARNING").cast("bigint").alias("n_warning"),
        F.count_if(F.col("grade") == "NORMAL").cast("bigint").alias("n_normal"))


def maintenance_recommendations(diagnostics: DataFrame, limits: DataFrame,
                                rules: Sequence[config.Rule] = config.RECOMMENDATION_RULES
                                ) -> DataFrame:
    """Fired rules per unit, numbered in rule order. A sensor without limits fires no
    rule."""
    with_warn = diagnostics.join(limits.select("sensor", "warn_at"), "sensor")
    flags = []
    for i, rule in enumerate(rules):
        if rule.kind == "any_grade":
            cond = F.col("grade") == F.lit(rule.arg)
        elif rule.kind == "sensor_warn":
            cond = (F.col("sensor") == F.lit(rule.arg)) & (F.col("current") >= F.col("warn_at"))
        elif rule.kind == "all_normal":
            cond = F.col("grade").isin("WARNING", "CRITICAL")
        else:
            raise ValueError(f"unknown rule kind {rule.kind}")
        flags.append(F.max(F.coalesce(cond, F.lit(False))).alias(f"_r{i}"))
    per_unit = with_warn.groupBy("unit_id").agg(*flags)
    fired = []
    for i, rule in enumerate(rules):
        hit = ~F.col(f"_r{i}") if rule.kind == "all_normal" else F.col(f"_r{i}")
        fired.append(F.when(hit, F.struct(F.lit(rule.code).alias("code"),
                                          F.lit(rule.advice).alias("advice"))))
    return (per_unit.select("unit_id", F.posexplode(F.array_compact(F.array(*fired))))
                    .select("unit_id", (F.col("pos") + 1).cast("bigint").alias("position"),
                            F.col("col.code").alias("code"), F.col("col.advice").alias("advice")))


def fleet_status_counts(snapshot: DataFrame, bands=config.HEALTH_BANDS) -> DataFrame:
    """Units per current status, every status listed, with its share of all units."""
    spark = snapshot.sparkSession
    statuses = spark.createDataFrame([(b.status, i) for i, b in enumerate(bands)],
                                     "status STRING, _order INT")
    counts = snapshot.groupBy("status").agg(F.count(F.lit(1)).alias("n_units"))
    out = statuses.join(counts, "status", "left").withColumn(
        "n_units", F.coalesce("n_units", F.lit(0)).cast("bigint"))
    total = F.sum("n_units").over(Window.partitionBy(F.lit(0)))
    return out.select("status", "n_units",
                      safe_div(F.col("n_units").cast("double"), total.cast("double"))
                      .alias("share"), "_order").orderBy("_order").drop("_order")


def fleet_rul_quantiles(snapshot: DataFrame, qs: Sequence[float] = (0.1, 0.25, 0.5, 0.75, 0.9),
                        accuracy: int = 10_000) -> DataFrame:
    """Approximate quantiles of the fleet's current RUL (relative rank error 1/accuracy).

    ``percentile_approx`` merges per-partition sketches, so it never gathers the units.
    """
    approx = F.percentile_approx("rul_cycles", list(qs), accuracy)
    row = snapshot.agg(approx.alias("_v"))
    return row.select(F.inline(F.arrays_zip(
        F.array(*[F.lit(float(q)) for q in qs]).alias("q"),
        F.col("_v").alias("rul_cycles"))))


def fleet_diagnostic_report(locked: DataFrame, transitions: DataFrame, trend: DataFrame,
                            diagnostics: DataFrame, bands=config.HEALTH_BANDS,
                            empty_range: float = config.EMPTY_RANGE_RUL) -> DataFrame:
    """One row per unit combining its latest state with its history and sensor grades.

    All per-unit inputs are grouped aggregates, joined on unit_id one row per unit.
    """
    last = bands[-1]
    cols = ["cycle", "rul_cycles", "status", "confidence", "degradation"]
    codes = {"status": [b.status for b in bands]}
    per_unit = locked.groupBy("unit_id").agg(
        *pick_aggs(locked, "seq", cols, F.max_by, codes), F.min("ts").alias("started_at"),
        F.greatest(F.lit(0.0), F.max("degradation")).alias("peak_degradation"),
        F.count_if(F.col("status").isin(*config.ALARM_STATUSES)).cast("bigint")
        .alias("alert_count"))
    n_trans = transitions.groupBy("unit_id").agg(
        F.count(F.lit(1)).cast("bigint").alias("transition_count"))
    rng = trend.groupBy("unit_id").agg(F.min("rul_cycles").alias("recent_rul_min"),
                                       F.max("rul_cycles").alias("recent_rul_max"))
    grades = sensor_grade_counts(diagnostics)
    per_unit = per_unit.select("unit_id", *picked(locked, cols, codes), "started_at",
                               "peak_degradation", "alert_count")
    out = (per_unit.join(n_trans, "unit_id", "left").join(rng, "unit_id", "left")
                   .join(grades, "unit_id", "left"))
    return out.select(
        "unit_id", "cycle", "rul_cycles", "status",
        status_map_value("status", "verdict", bands, last.verdict).alias("verdict"),
        confidence_pct("confidence").alias("confidence_pct"),
        degradation_pct("degradation").alias("degradation_pct"),
        F.lit(False).alias("model_active"), "started_at", "peak_degradation", "alert_count",
        F.coalesce("transition_count", F.lit(0)).cast("bigint").alias("transition_count"),
        F.coalesce("recent_rul_min", F.lit(empty_range)).alias("recent_rul_min"),
        F.coalesce("recent_rul_max", F.lit(empty_range)).alias("recent_rul_max"),
        F.coalesce("n_critical", F.lit(0)).cast("bigint").alias("n_critical"),
        F.coalesce("n_warning", F.lit(0)).cast("bigint").alias("n_warning"),
        F.coalesce("n_normal", F.lit(0)).cast("bigint").alias("n_normal"))


def sensor_drift(lived: DataFrame, current: DataFrame, limits: DataFrame, window: int = 20
                 ) -> DataFrame:
    """Per unit and limited sensor, the change of the sensor's mean between the first and
    the last ``window`` readings of the unit's current life, absolute and as a share of the
    baseline: a sensor creeping toward its warning level shows before it crosses it.

    Both ends are top-n trims per unit (``WindowGroupLimit``) of the current life's rows.
    """
    sensors = limited_sensors(limits)
    rows = _present(lived, sensors).join(current, ["unit_id", "life_no"], "left_semi")
    early = Window.partitionBy("unit_id").orderBy(F.col("seq").asc())
    late = Window.partitionBy("unit_id").orderBy(F.col("seq").desc())
    first = rows.withColumn("_rn", F.row_number().over(early)).filter(F.col("_rn") <= window)
    last = rows.withColumn("_rn", F.row_number().over(late)).filter(F.col("_rn") <= window)

    def means(df, tag):
        return df.groupBy("unit_id").agg(
            F.count(F.lit(1)).alias(f"n_{tag}"),
            *[F.avg(s).alias(f"{tag}_{s}") for s in sensors])

    both = means(first, "early").join(means(last, "late"), "unit_id")
    long = both.select("unit_id", "n_early", F.inline(F.array(*[
        F.struct(F.lit(s).alias("sensor"), F.col(f"early_{s}").alias("early_mean"),
                 F.col(f"late_{s}").alias("late_mean")) for s in sensors])))
    out = long.join(limits.select("sensor", "baseline", "warn_at"), "sensor")
    drift = F.col("late_mean") - F.col("early_mean")
    return out.select(
        "unit_id", "sensor", F.col("n_early").cast("bigint").alias("n_window"), "early_mean",
        "late_mean", drift.alias("drift"),
        safe_div(F.lit(100.0) * drift, F.col("baseline")).alias("drift_pct"),
        (F.col("late_mean") >= F.col("warn_at")).alias("late_at_warning"))
