"""Property tests: the model-free RUL never rises when a wear sensor rises; labels stay
within 0 and the cap and never rise with the cycle; results ignore partitioning."""

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from wearwatch.functions.health import heuristic_rul, wear_score
from wearwatch.operators import labels as L

SENSORS = ["sensor_2", "sensor_3", "sensor_7", "sensor_4"]
value = st.one_of(st.none(), st.floats(min_value=-1e4, max_value=1e5, allow_nan=False))


@settings(max_examples=25, deadline=None)
@given(base=st.lists(value, min_size=4, max_size=4), which=st.integers(0, 3),
       bump=st.floats(min_value=0.0, max_value=1e3, allow_nan=False))
def test_rul_never_rises_with_a_sensor(spark, base, which, bump):
    higher = list(base)
    higher[which] = (base[which] if base[which] is not None else 0.0) + bump
    lower = list(base)
    lower[which] = base[which] if base[which] is not None else 0.0
    df = spark.createDataFrame([tuple(lower), tuple(higher)],
                               ", ".join(f"{s} DOUBLE" for s in SENSORS))
    lo, hi = [r[0] for r in df.select(heuristic_rul(wear_score())).collect()]
    assert hi <= lo + 1e-9


@settings(max_examples=10, deadline=None)
@given(cycles=st.lists(st.integers(1, 400), min_size=1, max_size=40),
       parts=st.integers(1, 5))
def test_labels_bounded_and_monotone(spark, cycles, parts):
    df = spark.createDataFrame([("f.txt", 1, c) for c in cycles],
                               "source_file STRING, unit_id BIGINT, cycle BIGINT").repartition(parts)
    rows = sorted((r.cycle, r.rul_capped) for r in L.label_rul(df).collect())
    assert all(0 <= r <= 125 for _, r in rows)
    assert all(a[1] >= b[1] for a, b in zip(rows, rows[1:]))
    assert len(rows) == len(cycles)
