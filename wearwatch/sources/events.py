"""Scored events as nested JSON: the reading, its operating settings and its prediction.

``to_json`` leaves out NULL fields, so a sensor a reading lacks is simply absent from
its ``sensors`` object. Times are ISO-8601 text in UTC.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wearwatch import config

PREDICTION_FIELDS = ("rul_cycles", "rul_minutes", "status", "severity", "confidence",
                     "model_active")


def iso_utc(ts: str | Column) -> Column:
    """ISO-8601 text of a timestamp in UTC, microseconds and a 'Z' offset."""
    col = F.col(ts) if isinstance(ts, str) else ts
    return F.date_format(F.to_utc_timestamp(col, F.current_timezone()),
                         "yyyy-MM-dd'T'HH:mm:ss.SSSSSS'Z'")


def event_json(sensors: Sequence[str] = config.REQUEST_SENSORS,
               settings: Sequence[str] = config.SETTING_COLUMNS) -> Column:
    """The JSON text of one scored reading."""
    return F.to_json(F.struct(
        F.col("unit_id"), F.col("cycle"),
        F.struct(*[F.col(s) for s in sensors]).alias("sensors"),
        F.struct(*[F.col(s) for s in settings]).alias("operational"),
        F.col("degradation"), iso_utc("ts").alias("timestamp"),
        F.struct(*[F.col(c) for c in PREDICTION_FIELDS]).alias("prediction")))


def flat_event_json(columns: Sequence[str], times: Sequence[str] = ("received_at",)) -> Column:
    """The JSON text of a flat record; ``times`` names its timestamps."""
    return F.to_json(F.struct(*[iso_utc(c).alias(c) if c in times else F.col(c) for c in columns]))


def write_events(events: DataFrame, path: str, column: str = "event") -> None:
    """Write one JSON event per line as text files in ``path``."""
    events.select(column).write.mode("overwrite").text(path)
