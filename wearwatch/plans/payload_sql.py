"""Reference SQL (DuckDB dialect) for the jobs over JSON scoring requests, over a view
named ``reading_payloads``. A repeated key takes its last value (the highest entry id
of ``json_each``)."""

from wearwatch import config

_SENSORS = [s for s, _ in config.REQUEST_SENSOR_DEFAULTS]
_WS = r"[ \t\n\r\f\x0B]"

# Every request once, with the reason its body is rejected and its sensor values.
CHECKED_CTES = r"""payloads AS (SELECT DISTINCT ON (payload_id) * FROM reading_payloads),
parsed AS (
  SELECT *, json_valid(body) AS ok_json,
         CASE WHEN json_valid(body) THEN json_type(body) END AS jtype
  FROM payloads),
entries AS (
  SELECT p.payload_id, e.key, arg_max(e.type, e.id) AS type, arg_max(e.value ->> '$', e.id) AS txt
  FROM parsed p, json_each(p.body) e
  WHERE p.jtype = 'OBJECT' AND e.key IN (""" + ", ".join(f"'{s}'" for s in _SENSORS) + r""")
  GROUP BY p.payload_id, e.key),
judged AS (
  SELECT payload_id, key,
         CASE WHEN type IN ('UBIGINT', 'BIGINT', 'DOUBLE') THEN TRY_CAST(txt AS DOUBLE)
              WHEN type = 'VARCHAR' AND regexp_full_match(
                     regexp_replace(txt, '^""" + _WS + "+|" + _WS + r"""+$', '', 'g'),
                     '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
                THEN TRY_CAST(regexp_replace(txt, '^""" + _WS + "+|" + _WS + r"""+$', '', 'g') AS DOUBLE)
         END AS value,
         type IN ('UBIGINT', 'BIGINT', 'DOUBLE') OR (type = 'VARCHAR' AND regexp_full_match(
                     regexp_replace(txt, '^""" + _WS + "+|" + _WS + r"""+$', '', 'g'),
                     '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')) AS ok
  FROM entries),
bad AS (
  SELECT payload_id, arg_min(key, list_position([""" + ", ".join(f"'{s}'" for s in _SENSORS) + """], key))
           AS field
  FROM judged WHERE NOT ok GROUP BY payload_id),
checked AS (
  SELECT p.payload_id, p.unit_id, p.seq, p.received_at, p.body,
         CASE WHEN NOT p.ok_json THEN 'MALFORMED' WHEN p.jtype <> 'OBJECT' THEN 'NOT_OBJECT'
              WHEN b.field IS NOT NULL THEN 'BAD_VALUE' END AS reason,
         b.field
  FROM parsed p LEFT JOIN bad b ON p.payload_id = b.payload_id),
validated AS (
  SELECT c.payload_id, c.unit_id, c.seq, c.received_at, c.reason IS NULL AS valid, """ + ",\n         ".join(
    f"CASE WHEN c.reason IS NULL THEN coalesce(max(j.value) FILTER (WHERE j.key = '{s}'), {d!r}e0)"
    f" END AS {s}" for s, d in config.REQUEST_SENSOR_DEFAULTS) + """
  FROM checked c LEFT JOIN judged j ON c.payload_id = j.payload_id
  GROUP BY c.payload_id, c.unit_id, c.seq, c.received_at, c.reason),
scored AS (
  SELECT *, 2e2 * (1e0 - wear) AS rul_raw, least(3e2, greatest(0e0, 2e2 * (1e0 - wear))) AS r
  FROM (SELECT *, 3e-1 * least(1e0, greatest(0e0, (sensor_2 - 640e0) / 5e0))
                + 3e-1 * least(1e0, greatest(0e0, (sensor_3 - 1580e0) / 20e0))
                + 2e-1 * least(1e0, greatest(0e0, (sensor_7 - 550e0) / 10e0))
                + 2e-1 * least(1e0, greatest(0e0, (sensor_4 - 1390e0) / 30e0)) AS wear
        FROM validated WHERE valid)),
scored_out AS (
  SELECT payload_id, unit_id, seq, received_at, rul_raw,
         floor(r * 1e1 + 5e-1) / 1e1 AS rul_cycles, floor(r * 2.5e0 * 1e1 + 5e-1) / 1e1 AS rul_minutes,
         CASE WHEN r > 120 THEN 'NOMINAL' WHEN r > 60 THEN 'WATCH' WHEN r > 20 THEN 'WARNING'
              WHEN r > 5 THEN 'CRITICAL' ELSE 'FAILURE_IMMINENT' END AS status,
         CASE WHEN r > 120 THEN 'low' WHEN r > 60 THEN 'medium' WHEN r > 20 THEN 'high'
              WHEN r > 5 THEN 'critical' ELSE 'emergency' END AS severity,
         CASE WHEN r > 120 THEN 92e-2 WHEN r > 60 THEN 87e-2 WHEN r > 20 THEN 83e-2
              WHEN r > 5 THEN 79e-2 ELSE 95e-2 END AS confidence,
         false AS model_active
  FROM scored)"""

VALIDATE_PAYLOADS_SQL = "WITH " + CHECKED_CTES + " SELECT * FROM validated"

PAYLOAD_REJECTS_SQL = "WITH " + CHECKED_CTES + """
SELECT payload_id, unit_id, received_at, reason, field, body FROM checked WHERE reason IS NOT NULL"""

SCORE_PAYLOADS_SQL = "WITH " + CHECKED_CTES + " SELECT * FROM scored_out"

LATEST_PAYLOAD_STATUS_SQL = "WITH " + CHECKED_CTES + """
SELECT unit_id, payload_id, seq, received_at, rul_cycles, status
FROM (SELECT *, row_number() OVER (PARTITION BY unit_id ORDER BY seq DESC, payload_id DESC) AS rn
      FROM scored_out WHERE unit_id IS NOT NULL)
WHERE rn = 1"""
