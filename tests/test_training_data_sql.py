"""Jobs over raw run-to-failure lines against reference SQL run by DuckDB."""

import pytest

from tests.oracle import assert_same
from wearwatch.plans import training_data_jobs as J
from wearwatch.plans import training_data_sql as Q

CASES = [
    ("read_training_files", J.read_training_files, Q.READ_TRAINING_FILES_SQL),
    ("training_line_rejects", J.training_line_rejects, Q.TRAINING_LINE_REJECTS_SQL),
    ("empty_column_report", J.empty_column_report, Q.EMPTY_COLUMN_REPORT_SQL),
    ("dataset_profile", J.dataset_profile, Q.DATASET_PROFILE_SQL),
    ("unit_lifetimes", J.unit_lifetimes, Q.UNIT_LIFETIMES_SQL),
    ("label_rul", J.label_rul, Q.LABEL_RUL_SQL),
    ("label_range", J.label_range, Q.LABEL_RANGE_SQL),
    ("preview_rows", J.preview_rows, Q.PREVIEW_ROWS_SQL),
    ("sensor_stddev", J.sensor_stddev, Q.SENSOR_STDDEV_SQL),
    ("sensor_selection", J.sensor_selection, Q.SENSOR_SELECTION_SQL),
    ("sensor_traces", J.sensor_traces, Q.SENSOR_TRACES_SQL),
    ("train_test_split", J.train_test_split, Q.TRAIN_TEST_SPLIT_SQL),
    ("feature_vectors", J.feature_vectors, Q.FEATURE_VECTORS_SQL),
    ("minmax_scale", J.minmax_scale, Q.MINMAX_SCALE_SQL),
    ("standard_scale", J.standard_scale, Q.STANDARD_SCALE_SQL),
    ("interaction_features", J.interaction_features, Q.INTERACTION_FEATURES_SQL),
    ("actual_vs_predicted_heuristic", J.actual_vs_predicted_heuristic,
     Q.ACTUAL_VS_PREDICTED_HEURISTIC_SQL),
    ("heuristic_rul_accuracy", J.heuristic_rul_accuracy, Q.HEURISTIC_RUL_ACCURACY_SQL),
    ("fleet_life_statistics", J.fleet_life_statistics, Q.FLEET_LIFE_STATISTICS_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_matches_reference_sql(spark, request, folder, name, job, sql):
    tables = request.getfixturevalue(folder)
    df = job(spark, tables)
    assert_same(df, tables, sql, columns=df.columns)
