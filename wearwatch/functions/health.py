"""Scoring rules as column expressions.

Each function returns plain Catalyst expressions, so the rules run inside whole-stage
code generation and work unchanged on batch and streaming DataFrames.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from wearwatch import config
from wearwatch.functions.numeric import clamp, col_or, round_half_up


def rescale(x: str | Column, low: float, span: float, out_lo: float = 0.0,
            out_hi: float = 1.0) -> Column:
    """Clamp (x - low) / span to [0, 1] and map it linearly onto [out_lo, out_hi]."""
    unit = clamp((col_or(x) - F.lit(low)) / F.lit(span), 0.0, 1.0)
    if out_lo == 0.0 and out_hi == 1.0:
        return unit
    return F.lit(out_lo) + unit * F.lit(out_hi - out_lo)


def wear_score(indicators: Sequence[config.Indicator] = config.HEURISTIC_INDICATORS,
               defaults: bool = True) -> Column:
    """Weighted sum of the indicator scores, summed in indicator order.

    With ``defaults`` a NULL sensor takes the indicator's absent value.
    """
    total = None
    for ind in indicators:
        x = F.col(ind.sensor)
        if defaults:
            x = F.coalesce(x, F.lit(ind.default))
        term = F.lit(ind.weight) * rescale(x, ind.low, ind.span)
        total = term if total is None else total + term
    return total


def heuristic_rul(wear: str | Column, horizon: float = config.HEURISTIC_HORIZON) -> Column:
    """Model-free remaining life: horizon * (1 - wear), unclamped."""
    return F.lit(horizon) * (F.lit(1.0) - col_or(wear))


def bounded_rul(raw: str | Column, max_rul: float = config.MAX_RUL) -> Column:
    """Clamp a raw RUL to [0, max_rul]; NULL and NaN give NULL (NaN would sort above 300)."""
    raw = col_or(raw)
    return F.when(raw.isNull() | F.isnan(raw), F.lit(None).cast("double")).otherwise(
        F.least(F.lit(max_rul), F.greatest(F.lit(0.0), raw)))


def band_value(rul: str | Column, attr: str,
               bands: Sequence[config.Band] = config.HEALTH_BANDS) -> Column:
    """Look up a band attribute by the unrounded, clamped RUL; NULL RUL gives NULL."""
    rul = col_or(rul)
    expr = None
    for band in bands:
        value = F.lit(getattr(band, attr))
        if band.above is None:
            expr = (expr.otherwise(value) if expr is not None else value)
            break
        cond = rul > F.lit(band.above)
        expr = F.when(cond, value) if expr is None else expr.when(cond, value)
    return F.when(rul.isNull(), F.lit(None).cast(
        "double" if attr == "confidence" else "string")).otherwise(expr)


def prediction_columns(raw: str | Column, max_rul: float = config.MAX_RUL,
                       minutes_per_cycle: float = config.MINUTES_PER_CYCLE,
                       bands: Sequence[config.Band] = config.HEALTH_BANDS) -> dict[str, Column]:
    """rul_cycles, rul_minutes, status, severity, confidence from a raw RUL."""
    r = bounded_rul(raw, max_rul)
    return {
        "rul_cycles": round_half_up(r, 1),
        "rul_minutes": round_half_up(r * F.lit(minutes_per_cycle), 1),
        "status": band_value(r, "status", bands),
        "severity": band_value(r, "severity", bands),
        "confidence": band_value(r, "confidence", bands),
    }


def failure_locked(rul_cycles: str | Column = "rul_cycles") -> Column:
    """True when the rounded RUL has reached zero."""
    return col_or(rul_cycles) <= F.lit(0.0)


def status_map_value(status: str | Column, attr: str,
                     bands: Sequence[config.Band] = config.HEALTH_BANDS,
                     unknown: str | Column | None = None) -> Column:
    """Map a status text to a band attribute; unknown text gets ``unknown``, NULL stays NULL."""
    status = col_or(status)
    pairs = []
    for band in bands:
        pairs += [F.lit(band.status), F.lit(getattr(band, attr))]
    looked_up = F.try_element_at(F.create_map(*pairs), status)
    fallback = F.lit(unknown) if isinstance(unknown, str) else (
        unknown if unknown is not None else F.lit(None).cast("string"))
    return F.when(status.isNull(), F.lit(None).cast("string")).otherwise(
        F.coalesce(looked_up, fallback))


def is_alarm(status: str | Column, alarm_statuses=config.ALARM_STATUSES) -> Column:
    return F.coalesce(col_or(status).isin(*alarm_statuses), F.lit(False))


def three_band(x: str | Column, warn_above: float, danger_above: float) -> Column:
    x = col_or(x)
    return (F.when(x.isNull(), F.lit(None).cast("string"))
            .when(x > F.lit(danger_above), F.lit("danger"))
            .when(x > F.lit(warn_above), F.lit("warn"))
            .otherwise(F.lit("normal")))
