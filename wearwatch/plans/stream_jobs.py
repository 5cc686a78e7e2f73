"""Streaming jobs over a tables folder: the ``engine_readings`` and ``reading_payloads``
tables are opened as file streams (new files dropped into the folder arrive as new
micro-batches) and processed until everything available is done; the result is read
back from the sink tables.

Each job writes under ``out_dir`` (a fresh folder below ``spark.checkpoint.dir`` when not
given) with its checkpoints in ``<out_dir>/_checkpoints``; running it again with the
same ``out_dir`` resumes from the checkpoint.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wearwatch.session import work_path
from wearwatch.sources.tables import read_stream_table
from wearwatch.streaming import monitor as MON


def _run(queries) -> None:
    for q in queries:
        q.awaitTermination()
        if q.exception() is not None:
            raise q.exception()


def run_monitor(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                parts=("scoring", "ordered"), max_files_per_trigger: int | None = None) -> str:
    """Run the monitoring streams over the readings table until caught up."""
    out = out_dir or work_path(spark, "monitor")
    raw = read_stream_table(spark, tables_dir, "engine_readings", max_files_per_trigger)
    _run(MON.start_monitor(spark, raw, out, f"{out}/_checkpoints", True, tuple(parts)))
    return out


def monitor_fleet_stream(spark: SparkSession, tables_dir: str, out_dir: str | None = None
                         ) -> DataFrame:
    """Score the telemetry stream and keep every live monitoring table; returns the
    scored readings, one per reading_id."""
    out = run_monitor(spark, tables_dir, out_dir)
    return MON.read_scored(spark, out)


def stream_score_readings(spark: SparkSession, tables_dir: str, out_dir: str | None = None
                          ) -> DataFrame:
    """Score readings as they arrive; returns the scored table, one row per reading_id."""
    out = run_monitor(spark, tables_dir, out_dir, parts=("scoring",))
    return MON.read_scored(spark, out)


def stream_diagnostics(spark: SparkSession, tables_dir: str, out_dir: str | None = None
                       ) -> DataFrame:
    """Running per-unit diagnostics (latest reading, alert count, peak degradation, count)."""
    out = run_monitor(spark, tables_dir, out_dir, parts=("scoring",))
    return MON.read_version(spark, f"{out}/diagnostics", MON.DIAG_SCHEMA)


def _ordered(spark, tables_dir, out_dir):
    return run_monitor(spark, tables_dir, out_dir, parts=("ordered",))


def stream_status_transitions(spark: SparkSession, tables_dir: str,
                              out_dir: str | None = None) -> DataFrame:
    """Status transitions emitted by the ordered per-unit streaming state."""
    out = _ordered(spark, tables_dir, out_dir)
    return MON.read_appended(spark, f"{out}/transitions", MON.TRANSITION_SCHEMA)


def stream_alarms(spark: SparkSession, tables_dir: str, out_dir: str | None = None
                  ) -> DataFrame:
    """Alarm raised and cleared events emitted by the ordered per-unit streaming state."""
    out = _ordered(spark, tables_dir, out_dir)
    return MON.read_appended(spark, f"{out}/alarms", MON.ALARM_SCHEMA)


def stream_failures(spark: SparkSession, tables_dir: str, out_dir: str | None = None
                    ) -> DataFrame:
    """One failure event per life, emitted by the ordered per-unit streaming state."""
    out = _ordered(spark, tables_dir, out_dir)
    return MON.read_appended(spark, f"{out}/failures", MON.FAILURE_SCHEMA)


def stream_prediction_history(spark: SparkSession, tables_dir: str,
                              out_dir: str | None = None) -> DataFrame:
    """Each unit's last 200 accepted predictions of its current life, kept by the stream."""
    out = _ordered(spark, tables_dir, out_dir)
    return MON.read_version(spark, f"{out}/history", MON.HISTORY_SCHEMA)


def stream_late_readings(spark: SparkSession, tables_dir: str, out_dir: str | None = None
                         ) -> DataFrame:
    """Per unit, readings the ordered state dropped as repeats or as late arrivals."""
    out = _ordered(spark, tables_dir, out_dir)
    return MON.read_version(spark, f"{out}/late", MON.LATE_SCHEMA)


def stream_score_payloads(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                          max_files_per_trigger: int | None = None) -> DataFrame:
    """Validate and score arriving JSON requests; invalid ones go to the quarantine."""
    out = out_dir or work_path(spark, "payload_stream")
    raw = read_stream_table(spark, tables_dir, "reading_payloads", max_files_per_trigger)
    _run([MON.start_payload_scoring(spark, raw, out, f"{out}/_checkpoints", True)])
    return MON.read_appended(spark, f"{out}/scored", ", ".join(
        f"{c} {t}" for c, t in zip(MON.PAYLOAD_COLUMNS, [
            "BIGINT", "BIGINT", "BIGINT", "TIMESTAMP", "DOUBLE", "DOUBLE", "DOUBLE", "STRING",
            "STRING", "DOUBLE", "BOOLEAN"])))
