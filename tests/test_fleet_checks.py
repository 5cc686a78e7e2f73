"""Telemetry quality, past alarms, input drift and errors in service on small built rows."""

import dataclasses

from pyspark.sql import functions as F

from wearwatch import config
from wearwatch.operators import monitoring as M
from wearwatch.operators import training as T
from wearwatch.operators.telemetry_quality import telemetry_quality
from wearwatch.plans import monitoring_jobs


def test_lost_late_and_silent_messages(spark):
    rows = spark.createDataFrame(
        [(1, 7, 1, 10, 10, 1.0, None), (2, 7, 2, 9, 30, None, None), (3, 7, 5, 20, 20, 2.0, None),
         (3, 7, 5, 20, 20, 2.0, None)],
        "reading_id long, unit_id long, seq long, ts long, ingested_at long, a double, b double")
    rows = rows.withColumns({c: F.timestamp_seconds(c) for c in ("ts", "ingested_at")})
    for chunk_size in (1, 2, 100):
        got = telemetry_quality(rows, ["a", "b"], chunk_size).collect()
        assert [tuple(r) for r in got] == [(7, 4, 3, 2, 1, 1, 4, ["b"])]


def test_quality_does_not_depend_on_the_chunks(spark, odd):
    whole = monitoring_jobs.telemetry_quality_report(spark, odd)
    cut = monitoring_jobs.telemetry_quality_report(spark, odd, chunk_size=7)
    assert sorted(map(str, whole.collect())) == sorted(map(str, cut.collect()))


def test_standing_alarm_before_a_failure(spark):
    states = ["WATCH", "CRITICAL", "WARNING", "CRITICAL", "CRITICAL", "FAILURE_IMMINENT", "NOMINAL"]
    rows = spark.createDataFrame(
        [(i, 1, i, i % 7 or 1, s) for i, s in enumerate(states, 1)],
        "reading_id long, unit_id long, seq long, cycle long, status string")
    got = M.failure_warnings(*M.with_lives_and_current(rows)).collect()
    assert [tuple(r) for r in got] == [(1, 1, 6, 6, 2, 4, 2, 1, False)]
