"""Constants of the remaining-useful-life (RUL) rules, as overridable defaults.

Every operator takes these as keyword defaults, so a deployment can pass its own
bands, limits or sensor lists without touching the code.
"""

from __future__ import annotations

from dataclasses import dataclass, field

# Raw telemetry columns, in the positional order of the run-to-failure text files:
# unit number, cycle, three operating settings and 21 sensor channels.
SETTING_COLUMNS = ("op_setting_1", "op_setting_2", "op_setting_3")
SENSOR_COLUMNS = tuple(f"sensor_{i}" for i in range(1, 22))
TELEMETRY_COLUMNS = ("unit_id", "cycle") + SETTING_COLUMNS + SENSOR_COLUMNS

# The 14 sensors a scoring request may carry, in feature order, with the healthy value
# a request takes when it omits one.
REQUEST_SENSOR_DEFAULTS = (
    ("sensor_2", 641.82),
    ("sensor_3", 1589.7),
    ("sensor_4", 1400.6),
    ("sensor_7", 553.75),
    ("sensor_8", 2388.1),
    ("sensor_9", 9046.2),
    ("sensor_11", 47.47),
    ("sensor_12", 521.66),
    ("sensor_13", 2388.0),
    ("sensor_14", 8138.6),
    ("sensor_15", 8.44),
    ("sensor_17", 392.0),
    ("sensor_20", 38.86),
    ("sensor_21", 23.42),
)
REQUEST_SENSORS = tuple(name for name, _ in REQUEST_SENSOR_DEFAULTS)


@dataclass(frozen=True)
class Indicator:
    """One wear indicator: score = clamp((x - low) / span, 0, 1), weighted into wear."""

    sensor: str
    low: float
    span: float
    weight: float
    default: float


# Wear indicators of the model-free estimate, in summation order (the order matters for
# bit-equal floating-point sums): sensor, low, span, weight, value used when absent.
HEURISTIC_INDICATORS = (
    Indicator("sensor_2", 640.0, 5.0, 0.3, 641.0),
    Indicator("sensor_3", 1580.0, 20.0, 0.3, 1589.0),
    Indicator("sensor_7", 550.0, 10.0, 0.2, 553.0),
    Indicator("sensor_4", 1390.0, 30.0, 0.2, 1400.0),
)
HEURISTIC_HORIZON = 200.0


@dataclass(frozen=True)
class Band:
    """A health band: applies when the RUL is strictly above ``above`` (None = catch-all)."""

    above: float | None
    status: str
    severity: str
    confidence: float
    tier: str
    verdict: str
    message: str


# Health bands from the healthiest down; the first band whose threshold the unrounded
# RUL exceeds (strictly) wins, the last band takes everything else.
HEALTH_BANDS = (
    Band(120.0, "NOMINAL", "low", 0.92, "nominal", "NO_ACTION",
         "Engine operating within normal parameters."),
    Band(60.0, "WATCH", "medium", 0.87, "nominal", "ROUTINE_INSPECTION",
         "Early wear detected; include in the next routine inspection."),
    Band(20.0, "WARNING", "high", 0.83, "warning", "SERVICE_WITHIN_24H",
         "Significant wear; schedule service within 24 hours."),
    Band(5.0, "CRITICAL", "critical", 0.79, "critical", "GROUND_NOW",
         "Failure approaching; remove the engine from service now."),
    Band(None, "FAILURE_IMMINENT", "emergency", 0.95, "critical", "EMERGENCY_SHUTDOWN",
         "Failure imminent; perform an emergency shutdown."),
)
ALARM_STATUSES = ("CRITICAL", "FAILURE_IMMINENT")
INITIAL_STATUS = "NOMINAL"

MAX_RUL = 300.0               # model output is clamped to [0, MAX_RUL]
MINUTES_PER_CYCLE = 2.5
DESIGN_LIFE_CYCLES = 300      # a life that reaches this cycle count is failed
RUL_CAP = 125                 # piecewise-linear label cap
MIN_SENSOR_STD = 0.01         # sensors with a sample deviation at or below this are dropped
HISTORY_LENGTH = 200          # predictions kept per unit
TREND_LENGTH = 60             # points behind the trend charts
TREND_SENSORS = ("sensor_2", "sensor_4", "sensor_9", "sensor_12")
TREND_WARNING_LINE = 60.0
TREND_CRITICAL_LINE = 20.0
EMPTY_RANGE_RUL = 200.0       # recent RUL range reported for a unit with no readings

# Life-indicator bands: (warn above, danger above).
LIFE_PCT_BANDS = (50.0, 80.0)
DEGRADATION_BANDS = (0.4, 0.7)


@dataclass(frozen=True)
class SensorLimit:
    sensor: str
    name: str
    unit: str
    baseline: float
    warn_at: float
    crit_at: float


# Default alert limits of the eight monitored sensors (the sensor_limits table overrides
# them in jobs): sensor, description, unit, healthy baseline, warning level, critical level.
DEFAULT_SENSOR_LIMITS = (
    SensorLimit("sensor_2", "LPC outlet temperature", "°R", 641.82, 644.0, 645.5),
    SensorLimit("sensor_3", "HPC outlet temperature", "°R", 1589.7, 1598.0, 1605.0),
    SensorLimit("sensor_4", "core speed", "rpm", 1400.6, 1415.0, 1422.0),
    SensorLimit("sensor_7", "LPT outlet temperature", "°R", 553.75, 558.0, 561.0),
    SensorLimit("sensor_9", "physical core speed", "rpm", 9046.2, 9055.0, 9060.0),
    SensorLimit("sensor_11", "HPC outlet pressure", "psia", 47.47, 48.2, 48.6),
    SensorLimit("sensor_12", "fuel flow ratio", "pps", 521.66, 524.0, 525.0),
    SensorLimit("sensor_15", "bypass ratio", "", 8.44, 8.7, 8.9),
)


@dataclass(frozen=True)
class Rule:
    """A maintenance rule. ``kind`` is 'any_grade', 'sensor_warn' or 'all_normal'."""

    code: str
    kind: str
    arg: str | None
    advice: str


# Maintenance recommendation rules, in output order.
RECOMMENDATION_RULES = (
    Rule("SHUT_DOWN", "any_grade", "CRITICAL",
         "Stop the engine and inspect it before the next run."),
    Rule("SCHEDULE_SERVICE", "any_grade", "WARNING",
         "Plan a maintenance visit for the sensors above their warning level."),
    Rule("CHECK_COMPRESSOR", "sensor_warn", "sensor_2",
         "Inspect compressor blades and seals."),
    Rule("CHECK_ROTOR", "sensor_warn", "sensor_4",
         "Check rotor bearings and balance."),
    Rule("CHECK_FUEL", "sensor_warn", "sensor_12",
         "Inspect fuel nozzles and combustion."),
    Rule("CHECK_TURBINE", "sensor_warn", "sensor_7",
         "Inspect turbine blade coatings."),
    Rule("CONTINUE", "all_normal", None,
         "Continue operation on the normal maintenance schedule."),
)


@dataclass(frozen=True)
class Recipe:
    """A training recipe: label cap, feature treatment and boosted-tree parameters."""

    name: str
    cap: int = RUL_CAP
    scaling: str = "minmax"          # 'minmax' or 'standard'
    interactions: bool = False
    trees: tuple[int, ...] = (200,)
    depths: tuple[int, ...] = (6,)
    rates: tuple[float, ...] = (0.1,)
    subsample: float = 1.0
    colsample: float = 1.0
    folds: int = 0                   # 0 = no cross-validation, fit the single combination
    task_rows: int = 100_000         # training rows per task of a fit
    seed: int = 42
    test_fraction: float = 0.2
    min_std: float = MIN_SENSOR_STD
    extra: dict = field(default_factory=dict)


RECIPES = {
    "tuned": Recipe("tuned", trees=(100, 200, 300), depths=(3, 5, 7),
                    rates=(0.01, 0.05, 0.1), folds=3),
    "fixed": Recipe("fixed", trees=(200,), depths=(6,), rates=(0.1,),
                    subsample=0.8, colsample=0.8),
    "deep": Recipe("deep", cap=130, scaling="standard", trees=(500,), depths=(8,),
                   rates=(0.03,), subsample=0.8, colsample=0.8),
    "interactions": Recipe("interactions", interactions=True, trees=(300,), depths=(5,),
                           rates=(0.05,), subsample=0.8, colsample=0.8),
}
