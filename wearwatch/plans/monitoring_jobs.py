"""Jobs over the telemetry table: ingest, scoring and fleet monitoring.

Each job takes a SparkSession and the folder holding the input tables, and returns its
result as a DataFrame. Jobs whose result is a table of record (clean readings,
transitions, alarms, failures, sensor detail) also write it, under ``out_dir`` or a fresh
folder below ``spark.checkpoint.dir``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.storagelevel import StorageLevel

from wearwatch import config
from wearwatch.operators import diagnostics as D
from wearwatch.operators import fleet_outlook as O
from wearwatch.operators import monitoring as M
from wearwatch.operators import scoring as S
from wearwatch.operators.sequence import DEFAULT_CHUNK_SIZE
from wearwatch.operators.telemetry_quality import telemetry_quality
from wearwatch.plans.common import clean, limits, raw_readings, write_table
from wearwatch.session import work_path
from wearwatch.sources.readings import upsert_clean_readings
from wearwatch.sources.tables import read_table


def ingest_engine_readings(spark: SparkSession, tables_dir: str, out_dir: str | None = None
                           ) -> DataFrame:
    """Load raw telemetry into the clean readings table keyed by reading_id (an idempotent
    upsert) and return the stored table."""
    raw = read_table(spark, tables_dir, "engine_readings")
    return upsert_clean_readings(spark, raw, out_dir or work_path(spark, "clean_readings"))


def score_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Model-free RUL, health band and confidence for every clean reading."""
    return S.score_readings(clean(spark, tables_dir))


def sensor_wear_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The four wear indicators of each reading as 0-1 scores."""
    return S.wear_scores(clean(spark, tables_dir))


def failure_lock(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scored readings locked to failure once their rounded RUL reaches zero."""
    return S.locked_scores(clean(spark, tables_dir)).select(
        "reading_id", "unit_id", "seq", "rul_cycles", "rul_minutes", "status", "severity",
        "confidence", "failed")


def _locked(spark: SparkSession, tables_dir: str, sensors: bool = False,
            distinct: bool = True) -> DataFrame:
    """Scored, failure-locked readings; ``distinct=False`` keeps redelivered copies for
    jobs that collapse them in their own shuffle."""
    cl = clean(spark, tables_dir) if distinct else raw_readings(spark, tables_dir)
    scored = S.add_heuristic_scores(cl)
    locked = S.failure_lock(scored)
    keep = ["reading_id", "unit_id", "seq", "cycle", "ts", "degradation", "wear", "rul_raw",
            "rul_cycles", "rul_minutes", "status", "severity", "confidence", "failed",
            "model_active"]
    if sensors:
        keep += [c for c in cl.columns if c.startswith("sensor_")]
    return locked.select(*keep)


def _carried(lim: DataFrame) -> list[str]:
    """Limited sensors that readings carry; a limit may name one that they lack."""
    return [x for x in D.limited_sensors(lim) if x in config.SENSOR_COLUMNS]


def latest_snapshot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Latest reading of every unit with its prediction."""
    return M.latest_snapshot(_locked(spark, tables_dir, distinct=False))


def units_needing_attention(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Units ranked by the remaining life of their latest reading, least first."""
    return M.units_needing_attention(_locked(spark, tables_dir, distinct=False))


def health_verdict(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Maintenance verdict, three-level tier and operator message of every reading's status."""
    return M.health_verdict(_locked(spark, tables_dir))


def life_indicators(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of design life used, degradation and confidence percentages, with warning bands."""
    return M.life_indicators(_locked(spark, tables_dir))


def segment_lives(spark: SparkSession, tables_dir: str,
                  chunk_size: int = DEFAULT_CHUNK_SIZE) -> DataFrame:
    """life_no of every reading: each overhaul (cycle counter not rising) starts a life."""
    return M.segment_lives(raw_readings(spark, tables_dir), chunk_size=chunk_size,
                           dedupe="reading_id")


KEYS = ["reading_id", "unit_id", "seq", "cycle", "status"]


def _lived(spark, tables_dir, columns, chunk_size=DEFAULT_CHUNK_SIZE):
    """Scored readings with lives; copies are collapsed inside the (unit, chunk) shuffle."""
    return _lived_and_current(spark, tables_dir, columns, chunk_size)[0]


def _lived_and_current(spark, tables_dir, columns, chunk_size=DEFAULT_CHUNK_SIZE):
    """Lives context over exactly ``columns`` (plus the keys) of the scored readings.

    Passing only what the job uses keeps the rows and the chunk summaries on the same
    columns, so Spark scans and shuffles the telemetry once for both.
    """
    cols = list(dict.fromkeys(KEYS + list(columns)))
    locked = _locked(spark, tables_dir, sensors=True, distinct=False).select(*cols)
    return M.with_lives_and_current(locked, chunk_size=chunk_size, dedupe="reading_id")


def status_transitions(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                       chunk_size: int = DEFAULT_CHUNK_SIZE) -> DataFrame:
    """Write and return every status change per unit and life."""
    trans = M.status_transitions(_lived(spark, tables_dir, ["ts"], chunk_size))
    return write_table(spark, trans, "status_transitions", out_dir)


def alarm_edges(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                chunk_size: int = DEFAULT_CHUNK_SIZE) -> DataFrame:
    """Write and return alarm raised / cleared events per unit and life."""
    edges = M.alarm_edges(_lived(spark, tables_dir, ["ts"], chunk_size))
    return write_table(spark, edges, "alarm_edges", out_dir)


def failure_events(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                   chunk_size: int = DEFAULT_CHUNK_SIZE, max_cycle: int = 300) -> DataFrame:
    """Write and return one failure event per life that failed."""
    fails = M.failure_events(_lived(spark, tables_dir, ["failed"], chunk_size),
                             max_cycle=max_cycle)
    return write_table(spark, fails, "failure_events", out_dir)


def prediction_history(spark: SparkSession, tables_dir: str, n: int = 200) -> DataFrame:
    """The last ``n`` predictions of each unit's current life, with its latest cycle and
    degradation."""
    lived, current = _lived_and_current(spark, tables_dir, ["rul_cycles", "degradation"])
    return M.prediction_history(lived, n, current)


def trend_series(spark: SparkSession, tables_dir: str, n: int = 60) -> DataFrame:
    """The last ``n`` points of RUL and the trend sensors of each unit's current life, with
    the chart's warning and critical lines."""
    lived, current = _lived_and_current(spark, tables_dir,
                                        ["rul_cycles", *config.TREND_SENSORS])
    return M.trend_series(lived, n, current=current)


def sensor_peaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Largest value of every request sensor and of degradation per unit over its whole history."""
    cl = raw_readings(spark, tables_dir)
    return M.sensor_peaks(S.add_heuristic_scores(cl))


def alert_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Readings per unit whose status is critical or failure imminent."""
    return M.alert_counts(_locked(spark, tables_dir))


def recent_rul_range(spark: SparkSession, tables_dir: str, n: int = 60) -> DataFrame:
    """Smallest and largest RUL over each unit's last ``n`` readings of its current life."""
    lived, current = _lived_and_current(spark, tables_dir, ["rul_cycles"])
    # Every unit has at least one reading in its current life, so the tail lists them all.
    return M.recent_rul_range(M.current_life_tail(lived, n, current))


def unit_life_summary(spark: SparkSession, tables_dir: str, out_dir: str | None = None
                      ) -> DataFrame:
    """One row per unit life with its span, alarms and ending."""
    # Lives, alarms and failures all come from one computation of the lives context.
    lived = _lived(spark, tables_dir, ["ts", "failed"]).persist(StorageLevel.MEMORY_AND_DISK)
    summary = write_table(spark, M.unit_life_summary(lived, M.alarm_edges(lived),
                                                     M.failure_events(lived)),
                          "unit_life_summary", out_dir)
    lived.unpersist()
    return summary


def failure_warning_review(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every past failure with the alarm that stood when it came, its lead in cycles, and the
    alarms withdrawn before."""
    return M.failure_warnings(*_lived_and_current(spark, tables_dir, []))


def telemetry_quality_report(spark: SparkSession, tables_dir: str,
                             chunk_size: int = DEFAULT_CHUNK_SIZE) -> DataFrame:
    """Per engine: lost, repeated and out-of-order messages, clock jumps, missing values and
    silent sensors."""
    return telemetry_quality(raw_readings(spark, tables_dir), chunk_size=chunk_size)


def grade_sensors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Grade of every limited sensor of every reading against its warning and critical levels."""
    return D.grade_sensors(clean(spark, tables_dir), limits(spark, tables_dir))


def sensor_diagnostics(spark: SparkSession, tables_dir: str, out_dir: str | None = None
                       ) -> DataFrame:
    """Write and return the per-unit sensor detail table."""
    diag = D.sensor_diagnostics(raw_readings(spark, tables_dir), limits(spark, tables_dir))
    return write_table(spark, diag, "sensor_diagnostics", out_dir)


def sensor_grade_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each unit's limited sensors counted by their current grade."""
    diag = D.sensor_diagnostics(raw_readings(spark, tables_dir), limits(spark, tables_dir))
    return D.sensor_grade_counts(diag)


def maintenance_recommendations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ordered maintenance advice per unit from the rules on its current sensor grades."""
    lim = limits(spark, tables_dir)
    diag = D.sensor_diagnostics(raw_readings(spark, tables_dir), lim)
    return D.maintenance_recommendations(diag, lim)


def fleet_status_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Units per current health state across the fleet, with their share."""
    return D.fleet_status_counts(M.latest_snapshot(_locked(spark, tables_dir, distinct=False)))


def fleet_rul_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate quantiles of the fleet's current remaining life."""
    return D.fleet_rul_quantiles(M.latest_snapshot(_locked(spark, tables_dir, distinct=False)))


def fleet_diagnostic_report(spark: SparkSession, tables_dir: str, out_dir: str | None = None
                            ) -> DataFrame:
    """Per-unit diagnostic report. Writes the sensor detail, transitions and
    recommendations tables beside the report, and returns the written report."""
    base = out_dir or work_path(spark, "fleet_report")
    lim = limits(spark, tables_dir)
    # One scan and one (unit, chunk) shuffle of the telemetry feed every output: the
    # lives context holds each distinct reading once, with its score and sensors.
    used = ["ts", "degradation", "rul_cycles", "confidence", *_carried(lim)]
    lived = _lived(spark, tables_dir, used)
    lived = lived.persist(StorageLevel.MEMORY_AND_DISK)
    diag = write_table(spark, D.sensor_diagnostics(lived, lim), "",
                       f"{base}/sensor_diagnostics")
    trans = write_table(spark, M.status_transitions(lived), "", f"{base}/status_transitions")
    write_table(spark, D.maintenance_recommendations(diag, lim), "",
                f"{base}/maintenance_recommendations")
    trend = M.current_life_tail(lived, 60)
    report = write_table(spark, D.fleet_diagnostic_report(lived, trans, trend, diag), "",
                         f"{base}/report")
    lived.unpersist()
    return report


def sensor_drift(spark: SparkSession, tables_dir: str, window: int = 20) -> DataFrame:
    """Per unit and limited sensor, the change of its mean from the first to the last
    ``window`` readings of the unit's current life."""
    lim = limits(spark, tables_dir)
    lived, current = _lived_and_current(spark, tables_dir, _carried(lim))
    return D.sensor_drift(lived, current, lim, window)


def unit_wear_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per unit life, the pace at which the wear score grows and the cycles left until it
    reaches 1 at that pace."""
    return M.unit_wear_rate(_lived(spark, tables_dir, ["wear"]))


def fleet_health_by_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Units per health state on every day, to see whether the fleet gets better or worse."""
    return O.health_by_day(_locked(spark, tables_dir, distinct=False))


def service_life_survival(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of lives that survive each cycle in service, lives still running included."""
    return O.life_survival(*_lived_and_current(spark, tables_dir, []))


def plan_maintenance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each unit's service window and expected failure at the pace it is run, in order of visit."""
    return O.maintenance_plan(*_lived_and_current(spark, tables_dir, ["ts", "rul_cycles"]))
