"""Small hand-built cases for the scoring rules and operators, including odd rows."""

import math

import pytest
from pyspark.sql import functions as F

from wearwatch import config
from wearwatch.functions.health import prediction_columns
from wearwatch.operators import diagnostics as D
from wearwatch.operators import features as FE
from wearwatch.operators import labels as L
from wearwatch.operators import monitoring as M
from wearwatch.operators import profile as P
from wearwatch.operators import scoring as S
from wearwatch.operators.sequence import ordered_context
from wearwatch.operators.training import regression_metrics

READING = ("reading_id BIGINT, unit_id BIGINT, seq BIGINT, cycle BIGINT, ts TIMESTAMP, "
           + ", ".join(f"sensor_{i} DOUBLE" for i in range(1, 22)) + ", degradation DOUBLE")


def readings(spark, rows):
    """rows: dicts with any of the reading columns; others NULL."""
    cols = [c.split(" ")[0] for c in READING.split(", ")]
    data = [tuple(r.get(c) for c in cols) for r in rows]
    return spark.createDataFrame(data, READING)


def test_heuristic_examples(spark):
    base = {"reading_id": 1, "unit_id": 1, "seq": 1, "cycle": 1}
    rows = [dict(base, reading_id=1, sensor_2=641.82, sensor_3=1589.7, sensor_4=1400.6,
                 sensor_7=553.75),
            dict(base, reading_id=2),
            dict(base, reading_id=3, sensor_2=640.0, sensor_3=1580.0, sensor_7=550.0,
                 sensor_4=1390.0),
            dict(base, reading_id=4, sensor_2=642.5, sensor_3=1590.0, sensor_7=555.0,
                 sensor_4=1405.0),
            dict(base, reading_id=5, sensor_2=645.0, sensor_3=1600.0, sensor_7=560.0,
                 sensor_4=1420.0)]
    out = {r.reading_id: r for r in S.score_readings(readings(spark, rows)).collect()}
    assert abs(out[1].rul_raw - 119.926667) < 1e-6
    assert (out[1].rul_cycles, out[1].rul_minutes, out[1].status) == (119.9, 299.8, "WATCH")
    assert abs(out[2].rul_raw - 135.666667) < 1e-6
    assert (out[2].rul_cycles, out[2].rul_minutes, out[2].status) == (135.7, 339.2, "NOMINAL")
    assert [round(out[i].rul_raw, 6) for i in (3, 4, 5)] == [200.0, 100.0, 0.0]
    assert out[2].degradation == out[2].wear and out[2].model_active is False


def test_bands_are_strict_and_null_safe(spark):
    df = spark.createDataFrame([(120.04,), (120.0,), (60.0,), (20.0,), (5.0,), (None,),
                                (-3.0,), (350.0,), (float("nan"),)], "r DOUBLE")
    out = df.select("r", *[v.alias(k) for k, v in prediction_columns("r").items()]).collect()
    got = [(r.status, r.rul_cycles, r.rul_minutes) for r in out]
    assert [g[0] for g in got[:6]] == ["NOMINAL", "WATCH", "WARNING", "CRITICAL",
                                       "FAILURE_IMMINENT", None]
    assert got[0][1] == 120.0
    assert got[6][:2] == ("FAILURE_IMMINENT", 0.0)
    assert got[7][1:] == (300.0, 750.0)
    assert got[8] == (None, None, None)


def test_failure_lock_uses_rounded_value(spark):
    df = spark.createDataFrame([(1, 0.04), (2, 0.06)], "reading_id BIGINT, rul_raw DOUBLE")
    df = df.withColumns(prediction_columns("rul_raw"))
    out = {r.reading_id: r for r in S.failure_lock(df).collect()}
    assert out[1].failed and out[1].rul_minutes == 0.0 and out[1].status == "FAILURE_IMMINENT"
    assert not out[2].failed and out[2].rul_cycles == 0.1


def test_labels_cap_from_above(spark):
    df = spark.createDataFrame([("a.txt", 1, c) for c in (1, 5, 6, 130)] + [("b.txt", 1, 3)],
                               "source_file STRING, unit_id BIGINT, cycle BIGINT")
    out = L.label_rul(df).orderBy("source_file", "cycle").collect()
    assert [r.rul_capped for r in out] == [125, 125, 124, 0, 0]


def test_scalers(spark):
    df = spark.createDataFrame([(1.0, 7.0), (2.0, 7.0), (3.0, 7.0)], "a DOUBLE, b DOUBLE")
    mm = FE.fit_minmax(df, ["a", "b"])
    probe = spark.createDataFrame([(1.0, 7.0), (2.0, 7.0), (3.0, 7.0), (5.0, None)],
                                  "a DOUBLE, b DOUBLE")
    out = probe.select(*FE.scaled_columns(["a", "b"], mm, "minmax")).collect()
    assert [r.a for r in out] == [0.0, 0.5, 1.0, 2.0]
    assert [r.b for r in out] == [0.0, 0.0, 0.0, None]
    st = FE.fit_standard(df, ["a", "b"])
    out = df.select(*FE.scaled_columns(["a", "b"], st, "standard")).collect()
    assert [round(r.a, 6) for r in out] == [-1.224745, 0.0, 1.224745]
    assert [r.b for r in out] == [0.0, 0.0, 0.0]


def test_interactions(spark):
    df = spark.createDataFrame([(2.0, 3.0, 5.0)], "x DOUBLE, y DOUBLE, z DOUBLE")
    row = df.select(*FE.interaction_columns(["x", "y", "z"])).collect()[0]
    assert list(row) == [2.0, 3.0, 5.0, 6.0, 10.0, 15.0]
    assert len(FE.interaction_names([f"s{i}" for i in range(14)])) == 105


def test_regression_metrics(spark):
    df = spark.createDataFrame([(10.0, 12.0), (20.0, 18.0), (30.0, 33.0), (40.0, 39.0)],
                               "label DOUBLE, prediction DOUBLE")
    r = regression_metrics(df).collect()[0]
    assert abs(r.rmse - 2.121320) < 1e-6 and r.mae == 2.0 and abs(r.r2 - 0.964) < 1e-9
    const = spark.createDataFrame([(5.0, 5.0), (5.0, 6.0)], "label DOUBLE, prediction DOUBLE")
    assert regression_metrics(const).collect()[0].r2 is None


def test_empty_columns_and_selection(spark):
    df = spark.createDataFrame([(1.0, None, None, 7.0), (2.0, 1.0, None, 7.0),
                                (3.0, 2.0, None, 7.0)], "a DOUBLE, b DOUBLE, c DOUBLE, d DOUBLE")
    rep = {r.column_name: r for r in P.empty_column_report(df, ["a", "b", "c"]).collect()}
    assert (rep["a"].kept_all, rep["a"].kept_any) == (True, True)
    assert (rep["b"].kept_all, rep["b"].kept_any) == (True, False)
    assert (rep["c"].kept_all, rep["c"].kept_any) == (False, False)
    assert P.drop_null_columns(df, "all", ["a", "b", "c"]).columns == ["a", "b", "d"]
    assert P.drop_null_columns(df, "any", ["a", "b", "c"]).columns == ["a", "d"]
    sel = {r.sensor: r.kept for r in P.sensor_selection(df, ["a", "d", "c"]).collect()}
    assert sel == {"a": True, "d": False, "c": False}
    assert not any(r.kept for r in P.sensor_selection(df, ["a", "d"], min_std=1.0).collect())


def test_grades_and_diagnostics(spark):
    lim = D.limits_frame(spark)
    rows = [{"reading_id": 1, "unit_id": 1, "seq": 1, "cycle": 1, "sensor_2": 645.5,
             "sensor_3": 1598.0, "sensor_4": 1414.99, "sensor_9": 9040.0}]
    g = {r.sensor: r for r in D.grade_sensors(readings(spark, rows), lim).collect()}
    assert (g["sensor_2"].deviation_pct, g["sensor_2"].grade) == (0.57, "CRITICAL")
    assert (g["sensor_3"].deviation_pct, g["sensor_3"].grade) == (0.52, "WARNING")
    assert (g["sensor_4"].deviation_pct, g["sensor_4"].grade) == (1.03, "NORMAL")
    assert (g["sensor_9"].deviation_pct, g["sensor_9"].grade) == (-0.07, "NORMAL")
    assert "sensor_15" not in g
    diag = {r.sensor: r for r in D.sensor_diagnostics(readings(spark, rows), lim).collect()}
    s15 = diag["sensor_15"]
    assert (s15.current, s15.peak, s15.deviation_pct, s15.grade) == (8.44, 8.44, 0.0, "NORMAL")
    counts = D.sensor_grade_counts(D.sensor_diagnostics(readings(spark, rows), lim)).collect()[0]
    assert counts.n_critical + counts.n_warning + counts.n_normal == 8


@pytest.mark.parametrize("values,codes", [
    ({}, ["CONTINUE"]),
    ({"sensor_2": 645.5}, ["SHUT_DOWN", "CHECK_COMPRESSOR"]),
    ({"sensor_3": 1598.0}, ["SCHEDULE_SERVICE"]),
])
def test_recommendations(spark, values, codes):
    lim = D.limits_frame(spark)
    base = {l.sensor: l.baseline for l in config.DEFAULT_SENSOR_LIMITS}
    base.update(values)
    rows = [dict(reading_id=1, unit_id=1, seq=1, cycle=1, **base)]
    diag = D.sensor_diagnostics(readings(spark, rows), lim)
    out = D.maintenance_recommendations(diag, lim).orderBy("position").collect()
    assert [r.code for r in out] == codes
    assert [r.position for r in out] == list(range(1, len(codes) + 1))


def _status_rows(spark, statuses, unit=1):
    data = [(i + 1, unit, i + 1, i + 1, None, s, s in config.ALARM_STATUSES and False,
             100.0) for i, s in enumerate(statuses)]
    return spark.createDataFrame(
        data, "reading_id BIGINT, unit_id BIGINT, seq BIGINT, cycle BIGINT, ts TIMESTAMP, "
              "status STRING, failed BOOLEAN, rul_cycles DOUBLE")


@pytest.mark.parametrize("chunk", [1, 2, 4, 1 << 16])
def test_transitions_alarms_alerts(spark, chunk):
    st = ["WATCH", "WATCH", "CRITICAL", "FAILURE_IMMINENT", "WARNING", "CRITICAL"]
    lived = M.with_lives(_status_rows(spark, st), chunk_size=chunk)
    trans = sorted(r.cycle for r in M.status_transitions(lived).collect())
    assert trans == [1, 3, 4, 5, 6]
    edges = sorted((r.cycle, r.edge) for r in M.alarm_edges(lived).collect())
    assert edges == [(3, "RAISED"), (5, "CLEARED"), (6, "RAISED")]
    assert M.alert_counts(_status_rows(spark, st)).collect()[0].alert_count == 3


@pytest.mark.parametrize("chunk", [1, 2, 3, 1 << 16])
def test_lives_and_failures(spark, chunk):
    # (seq, cycle, rul_cycles); a second unit with odd gaps in seq.
    data = [(1, 1, 1, 50.0), (2, 1, 2, 0.0), (3, 1, 3, 0.0), (4, 1, 1, 130.0), (5, 1, 300, 40.0),
            (6, 2, 10, 5.0), (17, 2, 5, 4.0), (18, 2, 6, 3.0), (40, 2, 6, 1.0)]
    rows = [(seq * 10 + unit, unit, seq, cycle, None, "WATCH", rul <= 0, rul)
            for seq, unit, cycle, rul in data]
    df = spark.createDataFrame(rows, "reading_id BIGINT, unit_id BIGINT, seq BIGINT, "
                                     "cycle BIGINT, ts TIMESTAMP, status STRING, failed BOOLEAN, "
                                     "rul_cycles DOUBLE")
    lived = M.with_lives(df, chunk_size=chunk)
    lives = {(r.unit_id, r.seq): r.life_no for r in lived.collect()}
    assert [lives[(1, s)] for s in range(1, 6)] == [1, 1, 1, 2, 2]
    assert [lives[(2, s)] for s in (6, 17, 18, 40)] == [1, 2, 2, 3]
    fails = sorted((r.unit_id, r.life_no, r.cycle, r.reason)
                   for r in M.failure_events(lived).collect())
    assert fails == [(1, 1, 2, "RUL_ZERO"), (1, 2, 300, "CYCLE_LIMIT")]


def test_ordered_context_matches_plain_window(spark):
    """Chunked context equals a plain per-unit window on shuffled, gappy input."""
    import random

    rnd = random.Random(3)
    rows, rid = [], 0
    for unit in range(4):
        seq, cycle = 0, 0
        for _ in range(60 + unit * 30):
            seq += rnd.choice([1, 1, 2, 5])
            cycle = 1 if rnd.random() < 0.05 else cycle + rnd.choice([1, 1, 3])
            rid += 1
            rows.append((rid, unit, seq, cycle))
    rnd.shuffle(rows)
    df = spark.createDataFrame(rows, "reading_id BIGINT, unit_id BIGINT, seq BIGINT, cycle BIGINT")
    want = {}
    for unit in range(4):
        mine = sorted((r for r in rows if r[1] == unit), key=lambda r: r[2])
        life, prev = 0, None
        for r in mine:
            if prev is None or r[3] <= prev:
                life += 1
            want[r[0]] = life
            prev = r[3]
    for chunk in (3, 16, 1 << 16):
        got = {r.reading_id: r.life_no for r in ordered_context(df, chunk_size=chunk).collect()}
        assert got == want


def test_history_and_trend_keep_the_tail(spark):
    n = 205
    data = [(i, 1, i, i, None, "WATCH", False, float(n - i), 0.5, 641.0, None, 9046.0, 521.0)
            for i in range(1, n + 1)]
    df = spark.createDataFrame(data, "reading_id BIGINT, unit_id BIGINT, seq BIGINT, cycle BIGINT, "
                                     "ts TIMESTAMP, status STRING, failed BOOLEAN, "
                                     "rul_cycles DOUBLE, degradation DOUBLE, sensor_2 DOUBLE, "
                                     "sensor_4 DOUBLE, sensor_9 DOUBLE, sensor_12 DOUBLE")
    lived = M.with_lives(df, chunk_size=7)
    hist = M.prediction_history(lived).collect()
    assert sorted(r.cycle for r in hist) == list(range(6, 206))
    assert {r.total_cycles for r in hist} == {205}
    trend = M.trend_series(lived).collect()
    assert sorted(r.cycle for r in trend) == list(range(146, 206))
    assert {r.sensor_4 for r in trend} == {0.0}


def test_life_indicators(spark):
    df = spark.createDataFrame([(i, c, 0.5, 0.87) for i, c in
                                enumerate([150, 151, 240, 241, 400])],
                               "reading_id BIGINT, cycle BIGINT, degradation DOUBLE, "
                               "confidence DOUBLE")
    out = M.life_indicators(df).orderBy("reading_id").collect()
    assert [r.life_band for r in out] == ["normal", "warn", "warn", "danger", "danger"]
    assert out[-1].life_pct == 100.0 and out[0].confidence_pct == 87
    assert out[0].degradation_pct == 50.0 and out[0].degradation_band == "warn"


def test_verdicts(spark):
    df = spark.createDataFrame([(1, "NOMINAL"), (2, "WARNING"), (3, "FAILURE_IMMINENT"),
                                (4, "MYSTERY"), (5, None)], "reading_id BIGINT, status STRING")
    out = {r.reading_id: r for r in M.health_verdict(df).collect()}
    assert (out[1].tier, out[1].verdict) == ("nominal", "NO_ACTION")
    assert (out[2].tier, out[2].verdict) == ("warning", "SERVICE_WITHIN_24H")
    assert (out[3].tier, out[3].verdict) == ("critical", "EMERGENCY_SHUTDOWN")
    assert (out[4].verdict, out[4].message) == ("EMERGENCY_SHUTDOWN", "MYSTERY")
    assert (out[5].tier, out[5].verdict, out[5].message) == (None, None, None)


def test_peaks_count_a_real_zero(spark):
    rows = [{"reading_id": 1, "unit_id": 1, "seq": 1, "cycle": 1, "sensor_2": 0.0,
             "degradation": -0.2},
            {"reading_id": 2, "unit_id": 1, "seq": 2, "cycle": 2, "sensor_2": -1.0}]
    df = S.add_heuristic_scores(readings(spark, rows)).withColumn(
        "degradation", F.lit(-0.5))
    peaks = {r.name: r.peak for r in M.sensor_peaks(df).collect()}
    assert peaks["sensor_2"] == 0.0 and peaks["degradation"] == 0.0
    assert peaks["sensor_15"] is None


def test_quantiles_are_ordered(spark):
    df = spark.createDataFrame([(i, float(i % 97)) for i in range(1000)],
                               "unit_id BIGINT, rul_cycles DOUBLE")
    out = D.fleet_rul_quantiles(df).orderBy("q").collect()
    vals = [r.rul_cycles for r in out]
    assert vals == sorted(vals) and 0.0 <= vals[0] and vals[-1] <= 96.0
    for r in out:
        rank = sum(1 for i in range(1000) if (i % 97) <= r.rul_cycles)
        assert abs(rank - r.q * 1000) <= 0.01 * 1000 + 11
    assert not math.isnan(vals[2])


def test_global_rank_across_partitions(spark):
    from wearwatch.operators.ranking import global_rank

    df = spark.createDataFrame([(i, float(i % 13)) for i in range(500)],
                               "unit_id BIGINT, rul DOUBLE").repartition(7)
    out = global_rank(df, [F.col("rul"), F.col("unit_id")], "r").collect()
    want = sorted(((r.rul, r.unit_id) for r in out))
    got = sorted(out, key=lambda r: r.r)
    assert [r.r for r in got] == list(range(1, 501))
    assert [(r.rul, r.unit_id) for r in got] == want
