"""Reference SQL (DuckDB dialect) for the jobs over raw run-to-failure lines, over a view
named ``cycle_lines``. The tests compare each statement with its Spark job."""

from wearwatch import config

_VALUES = list(config.SETTING_COLUMNS) + list(config.SENSOR_COLUMNS)
_SENSORS = list(config.SENSOR_COLUMNS)

# Tokenised training-file lines with the reason a line is rejected (NULL if accepted).
TOKENISED_CTE = r"""tokenised AS (
  SELECT line_id, source_file, line_no, line,
         regexp_extract_all(regexp_replace(line, '^' || chr(65279), ''), '[^ \t]+') AS tok
  FROM cycle_lines
  WHERE regexp_matches(regexp_extract(source_file, '([^/]*)$', 1), '^(?i:train)[^/]*\.txt$')),
checked AS (
  SELECT *,
    CASE WHEN NOT (len(tok) >= 2 AND regexp_full_match(tok[1], '[+-]?[0-9]+')
                   AND regexp_full_match(tok[2], '[+-]?[0-9]+')
                   AND TRY_CAST(tok[1] AS BIGINT) IS NOT NULL
                   AND TRY_CAST(tok[2] AS BIGINT) IS NOT NULL) THEN 'BAD_KEY'
         WHEN len(tok) > 26 THEN 'TOO_MANY_FIELDS'
         WHEN len(list_filter(tok[3:26], lambda x: NOT (
                regexp_full_match(x, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
                OR regexp_full_match(x, '(?i)nan')))) > 0 THEN 'BAD_NUMBER'
    END AS reason
  FROM tokenised WHERE len(tok) > 0)"""

# Accepted rows, typed.
PARSED_CTES = TOKENISED_CTE + """,
parsed AS (
  SELECT line_id, source_file, CAST(tok[1] AS BIGINT) AS unit_id, CAST(tok[2] AS BIGINT) AS cycle,
""" + ",\n".join(
    f"    CASE WHEN tok[{i + 3}] IS NULL OR regexp_full_match(tok[{i + 3}], '(?i)nan') THEN NULL"
    f" ELSE TRY_CAST(tok[{i + 3}] AS DOUBLE) END AS {c}" for i, c in enumerate(_VALUES)) + """
  FROM checked WHERE reason IS NULL),
labelled AS (
  SELECT p.*, m.max_cycle, m.max_cycle - p.cycle AS rul, least(125, m.max_cycle - p.cycle) AS rul_capped
  FROM parsed p JOIN (SELECT source_file, unit_id, max(cycle) AS max_cycle FROM parsed
                      GROUP BY source_file, unit_id) m
    ON p.source_file = m.source_file AND p.unit_id = m.unit_id),
long AS (
  SELECT line_id, source_file, unit_id, cycle, sensor, value
  FROM parsed UNPIVOT INCLUDE NULLS (value FOR sensor IN (""" + ", ".join(_SENSORS) + """))),
selection AS (
  SELECT CAST(substr(sensor, 8) AS BIGINT) AS position, sensor, stddev_samp(value) AS std,
         count(value) AS n, coalesce(stddev_samp(value) > 1e-2, false) AS kept
  FROM long GROUP BY sensor),
kept AS (
  SELECT sensor, position, row_number() OVER (ORDER BY position) AS k FROM selection WHERE kept)"""

READ_TRAINING_FILES_SQL = "WITH " + PARSED_CTES + " SELECT * FROM parsed"

TRAINING_LINE_REJECTS_SQL = "WITH " + TOKENISED_CTE + """
SELECT line_id, source_file, line_no, line, reason FROM checked WHERE reason IS NOT NULL"""

EMPTY_COLUMN_REPORT_SQL = "WITH " + PARSED_CTES + """,
counts AS (SELECT count(*) AS n, """ + ", ".join(
    f"count({c}) AS {c}" for c in config.TELEMETRY_COLUMNS) + """ FROM parsed)
SELECT CAST(list_position([""" + ", ".join(f"'{c}'" for c in config.TELEMETRY_COLUMNS) + """],
                          column_name) AS BIGINT) AS position,
       column_name, CAST(non_null AS BIGINT) AS non_null, non_null > 0 AS kept_all,
       non_null = n AS kept_any
FROM counts UNPIVOT (non_null FOR column_name IN (""" + ", ".join(config.TELEMETRY_COLUMNS) + """))"""

DATASET_PROFILE_SQL = "WITH " + PARSED_CTES + """
SELECT CAST(count(*) AS BIGINT) AS n_rows,
       CAST(""" + " + ".join(f"(CASE WHEN count({c}) > 0 THEN 1 ELSE 0 END)"
                             for c in config.TELEMETRY_COLUMNS) + """ AS BIGINT) AS n_columns,
       CAST(count(DISTINCT (source_file, unit_id)) AS BIGINT) AS n_units,
       CAST(count(DISTINCT source_file) AS BIGINT) AS n_files
FROM parsed"""

UNIT_LIFETIMES_SQL = "WITH " + PARSED_CTES + """
SELECT source_file, unit_id, max(cycle) AS max_cycle, CAST(count(*) AS BIGINT) AS n_rows
FROM parsed GROUP BY source_file, unit_id"""

LABEL_RUL_SQL = "WITH " + PARSED_CTES + """
SELECT line_id, source_file, unit_id, cycle, max_cycle, rul, CAST(rul_capped AS BIGINT) AS rul_capped
FROM labelled"""

LABEL_RANGE_SQL = "WITH " + PARSED_CTES + """
SELECT CAST(min(rul_capped) AS BIGINT) AS rul_min, CAST(max(rul_capped) AS BIGINT) AS rul_max
FROM labelled"""

PREVIEW_ROWS_SQL = "WITH " + PARSED_CTES + """
SELECT CAST(row_number() OVER (ORDER BY source_file, unit_id, cycle, line_id) AS BIGINT)
         AS position, line_id, source_file, unit_id, cycle, max_cycle, rul,
       CAST(rul_capped AS BIGINT) AS rul_capped
FROM labelled ORDER BY source_file, unit_id, cycle, line_id LIMIT 10"""

SENSOR_STDDEV_SQL = "WITH " + PARSED_CTES + """
SELECT sensor, CAST(n AS BIGINT) AS n, std FROM selection"""

SENSOR_SELECTION_SQL = "WITH " + PARSED_CTES + """
SELECT position, sensor, std, kept FROM selection"""

SENSOR_TRACES_SQL = "WITH " + PARSED_CTES + """
SELECT l.line_id, l.source_file, l.unit_id, l.cycle, l.sensor, l.value
FROM long l JOIN kept k ON l.sensor = k.sensor
WHERE k.k <= 16 AND l.unit_id IN (1, 50, 100)"""

_SPLIT_HASH = ("CAST(('0x' || substr(md5(concat_ws(':', '42', source_file, CAST(unit_id AS VARCHAR),"
               " CAST(cycle AS VARCHAR))), 1, 8)) AS BIGINT)")

TRAIN_TEST_SPLIT_SQL = "WITH " + PARSED_CTES + """
SELECT line_id, CASE WHEN """ + _SPLIT_HASH + """ < 2e-1 * 4294967296 THEN 'test' ELSE 'train' END
         AS split
FROM parsed"""

FEATURE_VECTORS_SQL = "WITH " + PARSED_CTES + """
SELECT l.line_id, list(coalesce(l.value, 0e0) ORDER BY k.position) AS features,
       CAST(any_value(b.rul_capped) AS DOUBLE) AS label
FROM long l JOIN kept k ON l.sensor = k.sensor JOIN labelled b ON l.line_id = b.line_id
GROUP BY l.line_id"""

MINMAX_SCALE_SQL = "WITH " + PARSED_CTES + """,
stats AS (SELECT l.sensor, min(value) AS lo, max(value) AS hi
          FROM long l JOIN kept k ON l.sensor = k.sensor GROUP BY l.sensor)
SELECT line_id, l.sensor, value,
       CASE WHEN value IS NULL THEN NULL WHEN hi = lo THEN 0e0 ELSE (value - lo) / (hi - lo) END
         AS scaled
FROM long l JOIN stats s ON l.sensor = s.sensor"""

STANDARD_SCALE_SQL = "WITH " + PARSED_CTES + """,
stats AS (SELECT l.sensor, avg(value) AS m, coalesce(nullif(stddev_pop(value), 0), 1e0) AS sd
          FROM long l JOIN kept k ON l.sensor = k.sensor GROUP BY l.sensor)
SELECT line_id, l.sensor, value, (value - m) / sd AS scaled
FROM long l JOIN stats s ON l.sensor = s.sensor"""

INTERACTION_FEATURES_SQL = "WITH " + PARSED_CTES + """,
kl AS (SELECT l.line_id, l.sensor, l.value, k.position FROM long l JOIN kept k ON l.sensor = k.sensor)
SELECT line_id, sensor AS feature, value FROM kl
UNION ALL
SELECT a.line_id, a.sensor || '*' || b.sensor AS feature, a.value * b.value AS value
FROM kl a JOIN kl b ON a.line_id = b.line_id AND a.position < b.position"""

_HEURISTIC = ("2e2 * (1e0 - (3e-1 * least(1e0, greatest(0e0, (coalesce(sensor_2, 641e0) - 640e0) / 5e0))"
              " + 3e-1 * least(1e0, greatest(0e0, (coalesce(sensor_3, 1589e0) - 1580e0) / 20e0))"
              " + 2e-1 * least(1e0, greatest(0e0, (coalesce(sensor_7, 553e0) - 550e0) / 10e0))"
              " + 2e-1 * least(1e0, greatest(0e0, (coalesce(sensor_4, 1400e0) - 1390e0) / 30e0))))")

ACTUAL_VS_PREDICTED_HEURISTIC_SQL = "WITH " + PARSED_CTES + """
SELECT line_id, source_file, unit_id, cycle, CAST(rul_capped AS DOUBLE) AS actual,
       """ + _HEURISTIC + """ AS predicted,
       rul_capped - """ + _HEURISTIC + """ AS residual
FROM labelled"""

HEURISTIC_RUL_ACCURACY_SQL = "WITH " + PARSED_CTES + """,
pairs AS (SELECT CAST(rul_capped AS DOUBLE) AS y,
                 least(3e2, greatest(0e0, """ + _HEURISTIC + """)) AS p FROM labelled)
SELECT CAST(count(*) AS BIGINT) AS n, sqrt(avg((y - p) * (y - p))) AS rmse, avg(abs(y - p)) AS mae,
       1 - sum((y - p) * (y - p)) / nullif(sum((y - (SELECT avg(y) FROM pairs)) *
                                              (y - (SELECT avg(y) FROM pairs))), 0) AS r2
FROM pairs"""

FLEET_LIFE_STATISTICS_SQL = "WITH " + PARSED_CTES + """,
lives AS (SELECT source_file, unit_id, max(cycle) AS max_cycle FROM parsed
          GROUP BY source_file, unit_id)
SELECT source_file, CAST(count(*) AS BIGINT) AS n_units, avg(max_cycle) AS mean_life,
       min(max_cycle) AS min_life, CAST(quantile_disc(max_cycle, 0.5) AS BIGINT) AS median_life,
       max(max_cycle) AS max_life
FROM lives GROUP BY source_file"""
