"""Reference SQL (DuckDB dialect) for the streaming jobs' final results.

Arrival order is (ingested_at, reading_id); a reading is accepted when its seq is above
every earlier arrival's seq of the same unit. The ordered outputs are the batch results
over the accepted readings; scoring and diagnostics cover every distinct reading.
"""

from wearwatch.plans import monitoring_sql as M

_ARRIVALS = """(SELECT *, max(seq) OVER (PARTITION BY unit_id ORDER BY ingested_at, reading_id
                                ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prior_max
       FROM engine_readings)"""
_ACCEPTED = f"(SELECT * EXCLUDE (prior_max) FROM {_ARRIVALS} WHERE prior_max IS NULL OR seq > prior_max)"
_DISTINCT = "(SELECT DISTINCT ON (reading_id) * FROM engine_readings)"

# The monitoring CTEs evaluated over accepted arrivals instead of all distinct readings.
ACCEPTED_CTES = M.SCORED_CTES.replace(_DISTINCT, _ACCEPTED)

STREAM_SCORE_READINGS_SQL = "WITH " + M.SCORED_CTES + """
SELECT reading_id, unit_id, seq, cycle, ts, degradation, wear, rul_raw, rul_cycles, rul_minutes,
       status, severity, confidence, failed, model_active FROM locked"""

MONITOR_FLEET_STREAM_SQL = STREAM_SCORE_READINGS_SQL

STREAM_DIAGNOSTICS_SQL = "WITH " + M.SCORED_CTES + """
SELECT unit_id, max(seq) AS seq, arg_max(cycle, seq) AS cycle, arg_max(rul_cycles, seq) AS rul_cycles,
       arg_max(status, seq) AS status,
       CAST(count_if(status IN ('CRITICAL', 'FAILURE_IMMINENT')) AS BIGINT) AS alert_count,
       greatest(0e0, max(degradation)) AS peak_degradation, CAST(count(*) AS BIGINT) AS n_readings
FROM locked GROUP BY unit_id"""

STREAM_STATUS_TRANSITIONS_SQL = M.STATUS_TRANSITIONS_SQL.replace(M.SCORED_CTES, ACCEPTED_CTES)
STREAM_ALARMS_SQL = M.ALARM_EDGES_SQL.replace(M.SCORED_CTES, ACCEPTED_CTES)
STREAM_FAILURES_SQL = M.FAILURE_EVENTS_SQL.replace(M.SCORED_CTES, ACCEPTED_CTES)
STREAM_PREDICTION_HISTORY_SQL = M.PREDICTION_HISTORY_SQL.replace(M.SCORED_CTES, ACCEPTED_CTES)

STREAM_LATE_READINGS_SQL = f"""WITH arrivals AS {_ARRIVALS},
dropped AS (SELECT * FROM arrivals WHERE NOT (prior_max IS NULL OR seq > prior_max)),
accepted AS (SELECT DISTINCT reading_id FROM arrivals WHERE prior_max IS NULL OR seq > prior_max)
SELECT d.unit_id,
       CAST(count_if(a.reading_id IS NOT NULL) AS BIGINT) AS n_repeated,
       CAST(count_if(a.reading_id IS NULL) AS BIGINT) AS n_late,
       max(d.seq) AS last_dropped_seq
FROM dropped d LEFT JOIN accepted a ON d.reading_id = a.reading_id
GROUP BY d.unit_id"""
