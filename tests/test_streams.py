"""Streaming jobs: final results against reference SQL, across micro-batches and a
restart."""

import os

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests.oracle import assert_same
from wearwatch.plans import payload_sql as PQ
from wearwatch.plans import stream_jobs as J
from wearwatch.plans import stream_sql as Q

CASES = [
    ("stream_score_readings", J.stream_score_readings, Q.STREAM_SCORE_READINGS_SQL),
    ("stream_diagnostics", J.stream_diagnostics, Q.STREAM_DIAGNOSTICS_SQL),
    ("stream_status_transitions", J.stream_status_transitions, Q.STREAM_STATUS_TRANSITIONS_SQL),
    ("stream_alarms", J.stream_alarms, Q.STREAM_ALARMS_SQL),
    ("stream_failures", J.stream_failures, Q.STREAM_FAILURES_SQL),
    ("stream_prediction_history", J.stream_prediction_history, Q.STREAM_PREDICTION_HISTORY_SQL),
    ("stream_late_readings", J.stream_late_readings, Q.STREAM_LATE_READINGS_SQL),
    ("stream_score_payloads", J.stream_score_payloads, PQ.SCORE_PAYLOADS_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_stream_matches_reference_sql(spark, request, folder, name, job, sql):
    tables = request.getfixturevalue(folder)
    df = job(spark, tables)
    assert_same(df, tables, sql, columns=df.columns)


def _split_table(src_dir, dst_dir, name, order, parts):
    """Write a table as ``parts`` files in ``order`` (arrival order), named so that the
    file stream picks them up one per micro-batch."""
    table = pq.read_table(os.path.join(src_dir, f"{name}.parquet")).sort_by(
        [(c, "ascending") for c in order])
    folder = os.path.join(dst_dir, f"{name}.parquet")
    os.makedirs(folder)
    step = -(-table.num_rows // parts)
    for i in range(parts):
        pq.write_table(table.slice(i * step, step), os.path.join(folder, f"part-{i:03d}.parquet"))
        os.utime(os.path.join(folder, f"part-{i:03d}.parquet"), (1_000_000 + i, 1_000_000 + i))
    return folder


def test_micro_batches_and_restart_equal_batch(spark, sf001, tmp_path):
    tables = str(tmp_path / "tables")
    os.makedirs(tables)
    _split_table(sf001, tables, "engine_readings", ["ingested_at", "reading_id"], 5)
    out = str(tmp_path / "out")
    # First run: two micro-batches only, then stop; second run resumes from the checkpoint.
    from wearwatch.sources.tables import read_stream_table
    from wearwatch.streaming import monitor as MON

    raw = read_stream_table(spark, tables, "engine_readings", max_files_per_trigger=1)
    queries = MON.start_monitor(spark, raw, out, f"{out}/_checkpoints", available_now=False)
    for q in queries:
        while q.lastProgress is None or q.recentProgress[-1]["batchId"] < 1:
            q.awaitTermination(0.5)
            if q.exception():
                raise q.exception()
        q.stop()
    J.run_monitor(spark, tables, out, max_files_per_trigger=1)
    assert len(MON.versions(spark, f"{out}/history")) >= 2
    assert_same(MON.read_scored(spark, out), sf001, Q.STREAM_SCORE_READINGS_SQL)
    assert_same(MON.read_appended(spark, f"{out}/transitions", MON.TRANSITION_SCHEMA), sf001,
                Q.STREAM_STATUS_TRANSITIONS_SQL)
    assert_same(MON.read_appended(spark, f"{out}/failures", MON.FAILURE_SCHEMA), sf001,
                Q.STREAM_FAILURES_SQL)
    assert_same(MON.read_version(spark, f"{out}/history", MON.HISTORY_SCHEMA), sf001,
                Q.STREAM_PREDICTION_HISTORY_SQL)
    assert_same(MON.read_version(spark, f"{out}/late", MON.LATE_SCHEMA), sf001,
                Q.STREAM_LATE_READINGS_SQL)
    assert_same(MON.read_version(spark, f"{out}/diagnostics", MON.DIAG_SCHEMA), sf001,
                Q.STREAM_DIAGNOSTICS_SQL)


def test_request_stream_restart_equals_batch(spark, odd, tmp_path):
    tables = str(tmp_path / "tables")
    os.makedirs(tables)
    _split_table(odd, tables, "reading_payloads", ["received_at", "payload_id"], 4)
    out = str(tmp_path / "out")
    from wearwatch.sources.tables import read_stream_table
    from wearwatch.streaming import monitor as MON

    raw = read_stream_table(spark, tables, "reading_payloads", max_files_per_trigger=1)
    q = MON.start_payload_scoring(spark, raw, out, f"{out}/_checkpoints", available_now=False)
    while q.lastProgress is None or q.recentProgress[-1]["batchId"] < 1:
        q.awaitTermination(0.5)
        if q.exception():
            raise q.exception()
    q.stop()
    scored = J.stream_score_payloads(spark, tables, out, max_files_per_trigger=1)
    assert_same(scored, odd, PQ.SCORE_PAYLOADS_SQL)
    rejects = MON.read_appended(spark, f"{out}/rejects",
                                "payload_id BIGINT, unit_id BIGINT, received_at TIMESTAMP, "
                                "reason STRING, field STRING, body STRING")
    assert_same(rejects, odd, PQ.PAYLOAD_REJECTS_SQL)


def test_accepted_readings_are_not_read_back(spark, sf001, tmp_path, monkeypatch):
    from wearwatch.streaming import monitor as MON

    tables, out = str(tmp_path / "tables"), str(tmp_path / "out")
    os.makedirs(tables)
    _split_table(sf001, tables, "engine_readings", ["ingested_at", "reading_id"], 2)
    folders, read = [], MON.read_appended

    def watched(*args, **kw):
        stored = read(*args, **kw)
        files = [r.f for r in stored.select(F.input_file_name().alias("f")).distinct().collect()]
        folders.append({os.path.basename(os.path.dirname(f)) for f in files})
        return stored

    monkeypatch.setattr(MON, "read_appended", watched)
    J.run_monitor(spark, tables, out, parts=("ordered",), max_files_per_trigger=1)
    # Each micro-batch reads what earlier ones accepted, not what it has just written itself.
    assert folders == [set(), {"batch_id=0"}]
    assert_same(MON.read_version(spark, f"{out}/late", MON.LATE_SCHEMA), sf001, Q.STREAM_LATE_READINGS_SQL)


def test_arrivals_are_scanned_once(spark, sf001):
    from tests.test_plans import executed_plan, final_plan
    from wearwatch.sources.tables import read_table
    from wearwatch.streaming import monitor as MON
    from wearwatch.streaming import ordered_state as O

    arrivals = MON.ordered_stream(read_table(spark, sf001, "engine_readings"))
    state = spark.createDataFrame([], O.STATE_SCHEMA)
    plan = final_plan(executed_plan(O.mark_accepted(O.after_state(arrivals, state))))
    uses = [line for line in plan if "hashpartitioning(unit_id" in line and "REPARTITION_BY_COL" in line]
    assert any("ReusedExchange" in line for line in uses), "\n".join(plan)
