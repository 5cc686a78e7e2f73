"""Reference SQL (DuckDB dialect) for the telemetry jobs, over views named after the
input tables. The tests run each statement over the same Parquet tables and compare it
with the Spark job. Constants are written as ``3e-1`` so both engines use doubles.
"""

from wearwatch import config

_DOUBLES = list(config.SETTING_COLUMNS) + list(config.SENSOR_COLUMNS) + ["degradation"]

# Clean readings: one row per reading_id, NaN read as NULL.
CLEAN_READINGS_CTE = (
    "clean AS (SELECT reading_id, unit_id, seq, cycle, ts, ingested_at, "
    + ", ".join(f"CASE WHEN isnan({c}) THEN NULL ELSE {c} END AS {c}" for c in _DOUBLES)
    + " FROM (SELECT DISTINCT ON (reading_id) * FROM engine_readings))")


def _score(sensor: str, low: str, span: str, default: str) -> str:
    return f"least(1e0, greatest(0e0, (coalesce({sensor}, {default}) - {low}) / {span}))"


# Model-free score, health band and failure lock of every clean reading.
SCORED_CTES = CLEAN_READINGS_CTE + """,
worn AS (
  SELECT *, 3e-1 * """ + _score("sensor_2", "640e0", "5e0", "641e0") + """
          + 3e-1 * """ + _score("sensor_3", "1580e0", "20e0", "1589e0") + """
          + 2e-1 * """ + _score("sensor_7", "550e0", "10e0", "553e0") + """
          + 2e-1 * """ + _score("sensor_4", "1390e0", "30e0", "1400e0") + """ AS wear
  FROM clean),
raw AS (
  SELECT * REPLACE (coalesce(degradation, wear) AS degradation),
         2e2 * (1e0 - wear) AS rul_raw,
         least(3e2, greatest(0e0, 2e2 * (1e0 - wear))) AS r
  FROM worn),
scored AS (
  SELECT *, floor(r * 1e1 + 5e-1) / 1e1 AS rul_cycles,
         floor(r * 2.5e0 * 1e1 + 5e-1) / 1e1 AS rul_minutes,
         CASE WHEN r > 120 THEN 'NOMINAL' WHEN r > 60 THEN 'WATCH' WHEN r > 20 THEN 'WARNING'
              WHEN r > 5 THEN 'CRITICAL' ELSE 'FAILURE_IMMINENT' END AS status,
         CASE WHEN r > 120 THEN 'low' WHEN r > 60 THEN 'medium' WHEN r > 20 THEN 'high'
              WHEN r > 5 THEN 'critical' ELSE 'emergency' END AS severity,
         CASE WHEN r > 120 THEN 92e-2 WHEN r > 60 THEN 87e-2 WHEN r > 20 THEN 83e-2
              WHEN r > 5 THEN 79e-2 ELSE 95e-2 END AS confidence,
         false AS model_active
  FROM raw),
locked AS (
  SELECT * REPLACE (
           CASE WHEN rul_cycles <= 0 THEN 0e0 ELSE rul_cycles END AS rul_cycles,
           CASE WHEN rul_cycles <= 0 THEN 0e0 ELSE rul_minutes END AS rul_minutes,
           CASE WHEN rul_cycles <= 0 THEN 'FAILURE_IMMINENT' ELSE status END AS status),
         rul_cycles <= 0 AS failed
  FROM scored),
lived AS (
  SELECT *, 1 + sum(CASE WHEN prev_cycle IS NOT NULL AND cycle <= prev_cycle THEN 1 ELSE 0 END)
              OVER (PARTITION BY unit_id ORDER BY seq ROWS UNBOUNDED PRECEDING) AS life_no
  FROM (SELECT *, lag(cycle) OVER (PARTITION BY unit_id ORDER BY seq) AS prev_cycle FROM locked)),
lived_prev AS (
  SELECT *, coalesce(lag(status) OVER (PARTITION BY unit_id, life_no ORDER BY seq), 'NOMINAL')
              AS prev_status,
         coalesce(lag(status IN ('CRITICAL', 'FAILURE_IMMINENT'))
              OVER (PARTITION BY unit_id, life_no ORDER BY seq), false) AS prev_alarm
  FROM lived)"""

SCORE_READINGS_SQL = "WITH " + SCORED_CTES + """
SELECT reading_id, unit_id, seq, cycle, ts, degradation, wear, rul_raw, rul_cycles, rul_minutes,
       status, severity, confidence, model_active FROM scored"""

SENSOR_WEAR_SCORES_SQL = "WITH " + CLEAN_READINGS_CTE + """
SELECT reading_id, unit_id, seq,
       CASE WHEN sensor_2 IS NOT NULL THEN least(1e0, greatest(0e0, (sensor_2 - 640e0) / 5e0)) END AS score_2,
       CASE WHEN sensor_3 IS NOT NULL THEN least(1e0, greatest(0e0, (sensor_3 - 1580e0) / 20e0)) END AS score_3,
       CASE WHEN sensor_7 IS NOT NULL THEN least(1e0, greatest(0e0, (sensor_7 - 550e0) / 10e0)) END AS score_7,
       CASE WHEN sensor_4 IS NOT NULL THEN least(1e0, greatest(0e0, (sensor_4 - 1390e0) / 30e0)) END AS score_4
FROM clean"""

INGEST_ENGINE_READINGS_SQL = "WITH " + CLEAN_READINGS_CTE + " SELECT * FROM clean"

FAILURE_LOCK_SQL = "WITH " + SCORED_CTES + """
SELECT reading_id, unit_id, seq, rul_cycles, rul_minutes, status, severity, confidence, failed
FROM locked"""

LATEST_SNAPSHOT_SQL = "WITH " + SCORED_CTES + """
SELECT unit_id, max(seq) AS seq, arg_max(cycle, seq) AS cycle, arg_max(ts, seq) AS ts,
       arg_max(degradation, seq) AS degradation, arg_max(rul_cycles, seq) AS rul_cycles,
       arg_max(rul_minutes, seq) AS rul_minutes, arg_max(status, seq) AS status,
       arg_max(severity, seq) AS severity, arg_max(confidence, seq) AS confidence,
       arg_max(failed, seq) AS failed
FROM locked GROUP BY unit_id"""

UNITS_NEEDING_ATTENTION_SQL = "WITH " + SCORED_CTES + """,
latest AS (SELECT unit_id, max(seq) AS seq, arg_max(cycle, seq) AS cycle,
                  arg_max(rul_cycles, seq) AS rul_cycles, arg_max(status, seq) AS status
           FROM locked GROUP BY unit_id)
SELECT unit_id, seq, cycle, rul_cycles, status,
       CAST(row_number() OVER (ORDER BY rul_cycles, unit_id) AS BIGINT) AS attention_rank
FROM latest"""

HEALTH_VERDICT_SQL = "WITH " + SCORED_CTES + """
SELECT reading_id, status,
       CASE WHEN status IN ('NOMINAL', 'WATCH') THEN 'nominal' WHEN status = 'WARNING'
            THEN 'warning' WHEN status IS NULL THEN NULL ELSE 'critical' END AS tier,
       CASE status WHEN 'NOMINAL' THEN 'NO_ACTION' WHEN 'WATCH' THEN 'ROUTINE_INSPECTION'
            WHEN 'WARNING' THEN 'SERVICE_WITHIN_24H' WHEN 'CRITICAL' THEN 'GROUND_NOW'
            ELSE 'EMERGENCY_SHUTDOWN' END AS verdict
FROM locked"""

LIFE_INDICATORS_SQL = "WITH " + SCORED_CTES + """
SELECT reading_id, cycle, least(1e2, 1e2 * cycle / 3e2) AS life_pct,
       CASE WHEN least(1e2, 1e2 * cycle / 3e2) > 80 THEN 'danger'
            WHEN least(1e2, 1e2 * cycle / 3e2) > 50 THEN 'warn' ELSE 'normal' END AS life_band,
       floor(degradation * 1e3 + 5e-1) / 1e1 AS degradation_pct,
       CASE WHEN degradation > 7e-1 THEN 'danger' WHEN degradation > 4e-1 THEN 'warn'
            ELSE 'normal' END AS degradation_band,
       CAST(floor(confidence * 1e2 + 5e-1) AS BIGINT) AS confidence_pct
FROM locked"""

SEGMENT_LIVES_SQL = "WITH " + SCORED_CTES + """
SELECT reading_id, unit_id, seq, cycle, CAST(life_no AS BIGINT) AS life_no FROM lived"""

STATUS_TRANSITIONS_SQL = "WITH " + SCORED_CTES + """
SELECT unit_id, CAST(life_no AS BIGINT) AS life_no, seq, cycle, ts, prev_status AS from_status,
       status AS to_status
FROM lived_prev WHERE status IS DISTINCT FROM prev_status"""

ALARM_EDGES_SQL = "WITH " + SCORED_CTES + """
SELECT unit_id, CAST(life_no AS BIGINT) AS life_no, seq, cycle, ts,
       CASE WHEN status IN ('CRITICAL', 'FAILURE_IMMINENT') THEN 'RAISED' ELSE 'CLEARED' END
         AS edge
FROM lived_prev WHERE (status IN ('CRITICAL', 'FAILURE_IMMINENT')) <> prev_alarm"""

FAILURE_EVENTS_SQL = "WITH " + SCORED_CTES + """
SELECT unit_id, CAST(life_no AS BIGINT) AS life_no, min(seq) AS seq, arg_min(cycle, seq) AS cycle,
       arg_min(CASE WHEN cycle >= 300 THEN 'CYCLE_LIMIT' ELSE 'RUL_ZERO' END, seq) AS reason
FROM lived WHERE cycle >= 300 OR failed GROUP BY unit_id, life_no"""

_TAIL = """,
tail AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY unit_id ORDER BY seq DESC) AS rn
    FROM lived WHERE (unit_id, life_no) IN (SELECT (unit_id, max(life_no)) FROM lived
                                            GROUP BY unit_id))
  WHERE rn <= {n})"""

PREDICTION_HISTORY_SQL = "WITH " + SCORED_CTES + _TAIL.format(n=200) + """
SELECT t.unit_id, seq, cycle, rul_cycles, status, degradation, l.total_cycles,
       l.current_degradation
FROM tail t JOIN (SELECT unit_id, arg_max(cycle, seq) AS total_cycles,
                         floor(arg_max(degradation, seq) * 1e4 + 5e-1) / 1e4 AS current_degradation
                  FROM tail GROUP BY unit_id) l ON t.unit_id = l.unit_id"""

TREND_SERIES_SQL = "WITH " + SCORED_CTES + _TAIL.format(n=60) + """
SELECT unit_id, seq, cycle, rul_cycles, coalesce(sensor_2, 0e0) AS sensor_2,
       coalesce(sensor_4, 0e0) AS sensor_4, coalesce(sensor_9, 0e0) AS sensor_9,
       coalesce(sensor_12, 0e0) AS sensor_12, 6e1 AS warning_line, 2e1 AS critical_line
FROM tail"""

RECENT_RUL_RANGE_SQL = "WITH " + SCORED_CTES + _TAIL.format(n=60) + """
SELECT u.unit_id, coalesce(min(rul_cycles), 2e2) AS rul_min, coalesce(max(rul_cycles), 2e2) AS rul_max
FROM (SELECT DISTINCT unit_id FROM locked) u LEFT JOIN tail t ON u.unit_id = t.unit_id
GROUP BY u.unit_id"""

SENSOR_PEAKS_SQL = "WITH " + SCORED_CTES + """
SELECT unit_id, name, peak FROM (
  SELECT unit_id, """ + ", ".join(f"max({s}) AS {s}" for s in config.REQUEST_SENSORS) + """,
         greatest(0e0, max(degradation)) AS degradation
  FROM raw GROUP BY unit_id)
UNPIVOT INCLUDE NULLS (peak FOR name IN (""" + ", ".join(config.REQUEST_SENSORS) + """, degradation))"""

ALERT_COUNTS_SQL = "WITH " + SCORED_CTES + """
SELECT unit_id, CAST(count_if(status IN ('CRITICAL', 'FAILURE_IMMINENT')) AS BIGINT) AS alert_count
FROM locked GROUP BY unit_id"""

UNIT_LIFE_SUMMARY_SQL = "WITH " + SCORED_CTES + """,
edges AS (SELECT unit_id, life_no, count(*) AS n FROM lived_prev
          WHERE status IN ('CRITICAL', 'FAILURE_IMMINENT') AND NOT prev_alarm
          GROUP BY unit_id, life_no),
fails AS (SELECT unit_id, life_no, arg_min(CASE WHEN cycle >= 300 THEN 'CYCLE_LIMIT'
                 ELSE 'RUL_ZERO' END, seq) AS reason, arg_min(cycle, seq) AS cycle
          FROM lived WHERE cycle >= 300 OR failed GROUP BY unit_id, life_no),
lives AS (SELECT unit_id, life_no, min(seq) AS first_seq, max(seq) AS last_seq,
                 arg_min(cycle, seq) AS first_cycle, arg_max(cycle, seq) AS last_cycle,
                 count(*) AS n_readings,
                 max(life_no) OVER (PARTITION BY unit_id) AS max_life
          FROM lived GROUP BY unit_id, life_no)
SELECT l.unit_id, CAST(l.life_no AS BIGINT) AS life_no, first_seq, last_seq, first_cycle,
       last_cycle, CAST(n_readings AS BIGINT) AS n_readings,
       CAST(coalesce(e.n, 0) AS BIGINT) AS alarms_raised, f.reason AS failure_reason,
       f.cycle AS failure_cycle, (l.life_no = max_life AND f.reason IS NULL) AS in_service
FROM lives l LEFT JOIN edges e ON l.unit_id = e.unit_id AND l.life_no = e.life_no
LEFT JOIN fails f ON l.unit_id = f.unit_id AND l.life_no = f.life_no"""

GRADE_SENSORS_SQL = "WITH " + CLEAN_READINGS_CTE + """,
long AS (SELECT reading_id, unit_id, seq, sensor, value FROM clean
         UNPIVOT (value FOR sensor IN (""" + ", ".join(config.SENSOR_COLUMNS) + """)))
SELECT reading_id, unit_id, seq, l.sensor, value,
       floor(1e4 * (value - baseline) / nullif(baseline, 0) + 5e-1) / 1e2 AS deviation_pct,
       CASE WHEN value >= crit_at THEN 'CRITICAL' WHEN value >= warn_at THEN 'WARNING'
            ELSE 'NORMAL' END AS grade
FROM long l JOIN sensor_limits s ON l.sensor = s.sensor"""

SENSOR_DIAGNOSTICS_CTES = CLEAN_READINGS_CTE + """,
long AS (SELECT reading_id, unit_id, seq, sensor, value FROM clean
         UNPIVOT INCLUDE NULLS (value FOR sensor IN (""" + ", ".join(config.SENSOR_COLUMNS) + """))),
per AS (SELECT unit_id, sensor, arg_max_null(value, seq) AS cur, max(value) AS peak
        FROM long GROUP BY unit_id, sensor),
diag AS (
  SELECT p.unit_id, s.sensor, s.name, s.unit AS measure_unit, s.baseline,
         coalesce(p.cur, s.baseline) AS current,
         coalesce(p.peak, p.cur, s.baseline) AS peak,
         floor(1e4 * (coalesce(p.cur, s.baseline) - s.baseline) / nullif(s.baseline, 0) + 5e-1)
           / 1e2 AS deviation_pct,
         CASE WHEN coalesce(p.cur, s.baseline) >= s.crit_at THEN 'CRITICAL'
              WHEN coalesce(p.cur, s.baseline) >= s.warn_at THEN 'WARNING'
              ELSE 'NORMAL' END AS grade,
         s.warn_at
  FROM per p JOIN sensor_limits s ON p.sensor = s.sensor)"""

SENSOR_DIAGNOSTICS_SQL = "WITH " + SENSOR_DIAGNOSTICS_CTES + """
SELECT unit_id, sensor, name, measure_unit, baseline, current, peak, deviation_pct, grade FROM diag"""

SENSOR_GRADE_COUNTS_SQL = "WITH " + SENSOR_DIAGNOSTICS_CTES + """
SELECT unit_id, CAST(count_if(grade = 'CRITICAL') AS BIGINT) AS n_critical,
       CAST(count_if(grade = 'WARNING') AS BIGINT) AS n_warning,
       CAST(count_if(grade = 'NORMAL') AS BIGINT) AS n_normal
FROM diag GROUP BY unit_id"""

MAINTENANCE_RECOMMENDATIONS_SQL = "WITH " + SENSOR_DIAGNOSTICS_CTES + """,
flags AS (
  SELECT unit_id, bool_or(grade = 'CRITICAL') AS r1, bool_or(grade = 'WARNING') AS r2,
         bool_or(sensor = 'sensor_2' AND current >= warn_at) AS r3,
         bool_or(sensor = 'sensor_4' AND current >= warn_at) AS r4,
         bool_or(sensor = 'sensor_12' AND current >= warn_at) AS r5,
         bool_or(sensor = 'sensor_7' AND current >= warn_at) AS r6,
         NOT bool_or(grade IN ('WARNING', 'CRITICAL')) AS r7
  FROM diag GROUP BY unit_id),
fired AS (
  SELECT unit_id, 1 AS k, 'SHUT_DOWN' AS code FROM flags WHERE r1
  UNION ALL SELECT unit_id, 2, 'SCHEDULE_SERVICE' FROM flags WHERE r2
  UNION ALL SELECT unit_id, 3, 'CHECK_COMPRESSOR' FROM flags WHERE r3
  UNION ALL SELECT unit_id, 4, 'CHECK_ROTOR' FROM flags WHERE r4
  UNION ALL SELECT unit_id, 5, 'CHECK_FUEL' FROM flags WHERE r5
  UNION ALL SELECT unit_id, 6, 'CHECK_TURBINE' FROM flags WHERE r6
  UNION ALL SELECT unit_id, 7, 'CONTINUE' FROM flags WHERE r7)
SELECT unit_id, CAST(row_number() OVER (PARTITION BY unit_id ORDER BY k) AS BIGINT) AS position,
       code
FROM fired"""

FLEET_STATUS_COUNTS_SQL = "WITH " + SCORED_CTES + """,
latest AS (SELECT unit_id, arg_max(status, seq) AS status FROM locked GROUP BY unit_id),
st AS (SELECT * FROM (VALUES ('NOMINAL'), ('WATCH'), ('WARNING'), ('CRITICAL'),
                             ('FAILURE_IMMINENT')) v(status))
SELECT st.status, CAST(count(l.unit_id) AS BIGINT) AS n_units,
       count(l.unit_id) / (SELECT count(*) FROM latest) AS share
FROM st LEFT JOIN latest l ON st.status = l.status GROUP BY st.status"""

FLEET_DIAGNOSTIC_REPORT_SQL = "WITH " + SCORED_CTES + ",\n" + SENSOR_DIAGNOSTICS_CTES.replace(
    CLEAN_READINGS_CTE + ",\n", "") + _TAIL.format(n=60) + """,
grades AS (SELECT unit_id, CAST(count_if(grade = 'CRITICAL') AS BIGINT) AS n_critical,
                  CAST(count_if(grade = 'WARNING') AS BIGINT) AS n_warning,
                  CAST(count_if(grade = 'NORMAL') AS BIGINT) AS n_normal
           FROM diag GROUP BY unit_id),
trans AS (SELECT unit_id, count(*) AS n FROM lived_prev
          WHERE status IS DISTINCT FROM prev_status GROUP BY unit_id),
rng AS (SELECT unit_id, min(rul_cycles) AS lo, max(rul_cycles) AS hi FROM tail GROUP BY unit_id),
unit_latest AS (SELECT unit_id, arg_max(cycle, seq) AS cycle, arg_max(rul_cycles, seq) AS rul_cycles,
               arg_max(status, seq) AS status, arg_max(confidence, seq) AS confidence,
               arg_max(degradation, seq) AS degradation, min(ts) AS started_at,
               greatest(0e0, max(degradation)) AS peak_degradation,
               CAST(count_if(status IN ('CRITICAL', 'FAILURE_IMMINENT')) AS BIGINT) AS alert_count
        FROM locked GROUP BY unit_id)
SELECT p.unit_id, cycle, rul_cycles, status,
       CASE status WHEN 'NOMINAL' THEN 'NO_ACTION' WHEN 'WATCH' THEN 'ROUTINE_INSPECTION'
            WHEN 'WARNING' THEN 'SERVICE_WITHIN_24H' WHEN 'CRITICAL' THEN 'GROUND_NOW'
            ELSE 'EMERGENCY_SHUTDOWN' END AS verdict,
       CAST(floor(confidence * 1e2 + 5e-1) AS BIGINT) AS confidence_pct,
       floor(degradation * 1e3 + 5e-1) / 1e1 AS degradation_pct, false AS model_active,
       started_at, peak_degradation, alert_count,
       CAST(coalesce(t.n, 0) AS BIGINT) AS transition_count,
       coalesce(r.lo, 2e2) AS recent_rul_min, coalesce(r.hi, 2e2) AS recent_rul_max,
       coalesce(g.n_critical, 0) AS n_critical, coalesce(g.n_warning, 0) AS n_warning,
       coalesce(g.n_normal, 0) AS n_normal
FROM unit_latest p LEFT JOIN trans t ON p.unit_id = t.unit_id LEFT JOIN rng r ON p.unit_id = r.unit_id
LEFT JOIN grades g ON p.unit_id = g.unit_id"""

SENSOR_DRIFT_SQL = "WITH " + SCORED_CTES + """,
cur AS (SELECT * FROM lived WHERE (unit_id, life_no) IN
          (SELECT (unit_id, max(life_no)) FROM lived GROUP BY unit_id)),
ranked AS (SELECT *, row_number() OVER (PARTITION BY unit_id ORDER BY seq) AS r_early,
                  row_number() OVER (PARTITION BY unit_id ORDER BY seq DESC) AS r_late FROM cur),
long AS (SELECT unit_id, seq, r_early, r_late, sensor, value FROM ranked
         UNPIVOT INCLUDE NULLS (value FOR sensor IN (""" + ", ".join(config.SENSOR_COLUMNS) + """))),
agg AS (SELECT unit_id, sensor, count(*) FILTER (WHERE r_early <= 20) AS n_window,
               avg(value) FILTER (WHERE r_early <= 20) AS early_mean,
               avg(value) FILTER (WHERE r_late <= 20) AS late_mean
        FROM long GROUP BY unit_id, sensor)
SELECT a.unit_id, a.sensor, CAST(n_window AS BIGINT) AS n_window, early_mean, late_mean,
       late_mean - early_mean AS drift,
       1e2 * (late_mean - early_mean) / nullif(s.baseline, 0) AS drift_pct,
       late_mean >= s.warn_at AS late_at_warning
FROM agg a JOIN sensor_limits s ON a.sensor = s.sensor"""

UNIT_WEAR_RATE_SQL = "WITH " + SCORED_CTES + """,
per_life AS (
  SELECT unit_id, life_no, count(*) AS n_readings, max(cycle) AS last_cycle,
         regr_slope(wear, cycle) AS wear_slope, regr_intercept(wear, cycle) AS wear_intercept,
         arg_max(wear, seq) AS last_wear
  FROM lived GROUP BY unit_id, life_no)
SELECT unit_id, CAST(life_no AS BIGINT) AS life_no, CAST(n_readings AS BIGINT) AS n_readings,
       last_cycle, wear_slope, wear_intercept, last_wear,
       CASE WHEN wear_slope > 0 THEN greatest(0e0, (1e0 - last_wear) / wear_slope) END
         AS cycles_to_full_wear
FROM per_life"""

FAILURE_WARNING_REVIEW_SQL = "WITH " + SCORED_CTES + """,
edges AS (
  SELECT unit_id, life_no, seq, cycle, status IN ('CRITICAL', 'FAILURE_IMMINENT') AS raised
  FROM lived_prev WHERE (status IN ('CRITICAL', 'FAILURE_IMMINENT')) <> prev_alarm),
alarms AS (
  SELECT unit_id, life_no, arg_min(cycle, seq) FILTER (raised) AS first_alarm_cycle,
         CASE WHEN arg_max(raised, seq) THEN arg_max(cycle, seq) END AS standing_alarm_cycle,
         count(*) FILTER (NOT raised) AS n_cleared
  FROM edges GROUP BY unit_id, life_no),
lives AS (
  SELECT unit_id, life_no, max(seq) AS failure_seq, arg_max(cycle, seq) AS failure_cycle,
         max(life_no) OVER (PARTITION BY unit_id) AS current
  FROM lived GROUP BY unit_id, life_no)
SELECT unit_id, CAST(life_no AS BIGINT) AS life_no, failure_seq, failure_cycle, first_alarm_cycle,
       standing_alarm_cycle, failure_cycle - standing_alarm_cycle AS lead_cycles,
       coalesce(n_cleared, 0) AS n_cleared, standing_alarm_cycle IS NULL AS missed
FROM lives LEFT JOIN alarms USING (unit_id, life_no) WHERE life_no < current"""

TELEMETRY_QUALITY_REPORT_SQL = "WITH " + CLEAN_READINGS_CTE + """,
delivered AS (SELECT unit_id, count(*) AS n_rows FROM engine_readings GROUP BY unit_id),
placed AS (
  SELECT *, lag(ts) OVER (PARTITION BY unit_id ORDER BY seq, reading_id) AS ts_before,
         min(ingested_at) OVER (PARTITION BY unit_id ORDER BY seq DESC
                                RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS later_arrival
  FROM clean)
SELECT unit_id, any_value(n_rows) AS n_rows, count(*) AS n_readings,
       max(seq) - min(seq) + 1 - count(DISTINCT seq) AS n_lost,
       count(*) FILTER (ingested_at > later_arrival) AS n_out_of_order,
       count(*) FILTER (ts < ts_before) AS n_clock_back,
       CAST(""" + " + ".join(f"count(*) - count({s})" for s in config.SENSOR_COLUMNS) + """
            AS BIGINT) AS n_missing,
       list_filter([""" + ", ".join(
    f"CASE WHEN count({s}) = 0 THEN '{s}' END" for s in config.SENSOR_COLUMNS) + """],
                   lambda x: x IS NOT NULL) AS silent_sensors
FROM placed JOIN delivered USING (unit_id) GROUP BY unit_id"""

FLEET_HEALTH_BY_DAY_SQL = "WITH " + SCORED_CTES + """,
days AS (SELECT CAST(unnest(generate_series(CAST(min(ts) AS DATE), CAST(max(ts) AS DATE), INTERVAL 1 DAY)) AS DATE) AS day
         FROM locked),
known AS (SELECT d.day, l.unit_id, arg_max(l.status, l.seq) AS status
          FROM days d JOIN locked l ON CAST(l.ts AS DATE) <= d.day GROUP BY d.day, l.unit_id),
st AS (SELECT * FROM (VALUES ('NOMINAL'), ('WATCH'), ('WARNING'), ('CRITICAL'),
                             ('FAILURE_IMMINENT')) v(status))
SELECT d.day, st.status, CAST(count(k.unit_id) AS BIGINT) AS n_units
FROM days d CROSS JOIN st LEFT JOIN known k ON k.day = d.day AND k.status = st.status
GROUP BY d.day, st.status"""

SERVICE_LIFE_SURVIVAL_SQL = "WITH " + SCORED_CTES + """,
lives AS (SELECT unit_id, life_no, arg_min(cycle, seq) AS first_cycle, arg_max(cycle, seq) AS last_cycle,
                 life_no < max(life_no) OVER (PARTITION BY unit_id) AS finished
          FROM lived GROUP BY unit_id, life_no),
ends AS (SELECT last_cycle AS cycle, count(*) AS n_failed FROM lives WHERE finished GROUP BY last_cycle),
risk AS (SELECT e.cycle, e.n_failed, count(*) AS at_risk
         FROM ends e JOIN lives l ON l.first_cycle <= e.cycle AND e.cycle <= l.last_cycle
         GROUP BY e.cycle, e.n_failed)
SELECT cycle, CAST(at_risk AS BIGINT) AS at_risk, CAST(n_failed AS BIGINT) AS n_failed,
       product(1 - n_failed / at_risk) OVER (ORDER BY cycle) AS survival FROM risk"""

PLAN_MAINTENANCE_SQL = "WITH " + SCORED_CTES + """,
now AS (SELECT unit_id, arg_max(ts, seq) AS as_of, arg_max(cycle, seq) AS cycle,
               arg_max(rul_cycles, seq) AS rul, arg_min(ts, seq) AS since, arg_min(cycle, seq) AS from_cycle
        FROM (SELECT *, max(life_no) OVER (PARTITION BY unit_id) AS newest FROM lived)
        WHERE life_no = newest GROUP BY unit_id),
pace AS (SELECT *, least(rul, CAST(greatest(0, 300 - cycle) AS DOUBLE)) AS cycles_left,
                CASE WHEN as_of > since THEN
                  (cycle - from_cycle) / ((epoch_us(as_of) - epoch_us(since)) / 864e8) END AS cycles_per_day
         FROM now),
due AS (SELECT *, epoch_us(as_of) + greatest(0, cycles_left - 60) / cycles_per_day * 864e8 AS t60,
               epoch_us(as_of) + greatest(0, cycles_left - 20) / cycles_per_day * 864e8 AS t20,
               epoch_us(as_of) + cycles_left / cycles_per_day * 864e8 AS t0 FROM pace),
dated AS (SELECT *, CASE WHEN t60 < 253402300800e6 THEN CAST(make_timestamp(CAST(floor(t60) AS BIGINT)) AS DATE) END AS service_from,
                 CASE WHEN t20 < 253402300800e6 THEN CAST(make_timestamp(CAST(floor(t20) AS BIGINT)) AS DATE) END AS service_by,
                 CASE WHEN t0 < 253402300800e6 THEN CAST(make_timestamp(CAST(floor(t0) AS BIGINT)) AS DATE) END AS failure_on
          FROM due)
SELECT unit_id, as_of, cycle, cycles_left, cycles_per_day, service_from, service_by, failure_on,
       row_number() OVER (ORDER BY service_by NULLS LAST, cycles_left, unit_id) AS visit_order FROM dated"""
