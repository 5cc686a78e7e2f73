"""Reference SQL (DuckDB dialect) for jobs that compare training data with the fleet."""

from wearwatch import config
from wearwatch.plans.monitoring_sql import CLEAN_READINGS_CTE
from wearwatch.plans.training_data_sql import PARSED_CTES

MODEL_INPUT_DRIFT_SQL = "WITH " + CLEAN_READINGS_CTE + ", " + PARSED_CTES + """,
train AS (
  SELECT sensor, avg(value) AS train_mean, stddev_samp(value) AS train_std, min(value) AS low,
         max(value) AS high
  FROM long JOIN kept USING (sensor) GROUP BY sensor),
live AS (
  SELECT sensor, value
  FROM clean UNPIVOT INCLUDE NULLS (value FOR sensor IN (""" + ", ".join(config.SENSOR_COLUMNS) + """)))
SELECT sensor, any_value(train_mean) AS train_mean, any_value(train_std) AS train_std,
       avg(value) AS live_mean, stddev_samp(value) AS live_std,
       (avg(value) - any_value(train_mean)) / any_value(train_std) AS shift,
       1e0 - count(value) / count(*) AS missing_share,
       count(*) FILTER (value < low OR value > high) / nullif(count(value), 0) AS outside_share
FROM train JOIN live USING (sensor) GROUP BY sensor"""
