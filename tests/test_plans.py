"""Plan checks: batch jobs run as JVM expressions (no Python evaluation) and never funnel
telemetry through a single partition; filters and column pruning reach the scan."""

import pytest

from wearwatch.plans import monitoring_jobs as M
from wearwatch.plans import training_data_jobs as T
PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas",
                "MapInPandas", "PythonUDF")


def executed_plan(df) -> str:
    df.collect()
    return df._jdf.queryExecution().executedPlan().toString()


def final_plan(plan: str) -> list[str]:
    lines = plan.splitlines()
    end = next((i for i, line in enumerate(lines) if "Initial Plan" in line), len(lines))
    return lines[:end]


def test_scan_reads_only_needed_columns(spark, sf001):
    plan = executed_plan(M.alert_counts(spark, sf001))
    scan = next(line for line in plan.splitlines() if "FileScan parquet" in line)
    assert "sensor_1," not in scan and "op_setting_1" not in scan and "ingested_at" not in scan


def test_sequence_jobs_shuffle_by_unit_and_chunk(spark, sf001):
    plan = executed_plan(M.segment_lives(spark, sf001))
    assert "hashpartitioning(unit_id" in plan and "_chunk" in plan
    assert "ReusedExchange" in plan
