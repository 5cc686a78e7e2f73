"""Model training laws: accuracy bounds, exact tree truncation, bundle round trips, grid
ranking and the seeded split. Small tree counts keep these tests quick; the recipes'
own parameters are exercised by the registered jobs."""

import dataclasses
import math

import pytest
from pyspark.sql import functions as F

from wearwatch import config
from wearwatch.operators import features as FE
from wearwatch.operators import training as T
from wearwatch.plans import training_data_jobs as TD

SMALL = dataclasses.replace(config.RECIPES["fixed"], trees=(12,), depths=(3,), rates=(0.2,))


@pytest.fixture(scope="module")
def parsed(spark, sf001):
    return TD.parsed(spark, sf001)


@pytest.fixture(scope="module")
def fitted(parsed):
    return T.fit_recipe(parsed, SMALL)


def test_accuracy_laws(spark, fitted, parsed):
    n = parsed.count()
    row = T.summary_row(spark, fitted).collect()[0]
    assert row.n_train + row.n_test == n
    assert row.rmse >= row.mae >= 0 and row.r2 <= 1
    std = fitted.test.agg(F.stddev_pop("label")).collect()[0][0]
    assert row.rmse < std
    assert row.n_features == len(fitted.data.sensors) == 14


def test_validation_curve_ends_at_model_rmse(fitted):
    curve = T.validation_curve(fitted, every=4)
    assert [k for k, _ in curve] == [4, 8, 12]
    assert math.isclose(curve[-1][1], fitted.metrics["rmse"], rel_tol=1e-9)


def test_fit_does_not_depend_on_the_input_partitions(parsed, fitted):
    again = T.fit_recipe(parsed.repartition(7), SMALL)
    assert again.cached.rdd.getNumPartitions() == fitted.cached.rdd.getNumPartitions() > 1
    assert math.isclose(again.metrics["rmse"], fitted.metrics["rmse"], rel_tol=1e-9)


def test_truncated_boosting_equals_a_shorter_fit(parsed):
    plain = dataclasses.replace(SMALL, subsample=1.0, colsample=1.0)
    long = T.fit_recipe(parsed, plain, trees=10)
    short = T.fit_recipe(parsed, plain, trees=5)
    assert math.isclose(T.validation_curve(long, every=5)[0][1], short.metrics["rmse"],
                        rel_tol=1e-9)


def test_bundle_round_trip(spark, fitted, tmp_path):
    path = str(tmp_path / "bundle")
    manifest = T.save_bundle(spark, fitted, path)
    assert manifest["useful_sensors"] == fitted.data.sensors
    loaded = T.load_bundle(spark, path)
    assert loaded.loaded and loaded.manifest["rul_cap"] == 125
    before = {r.line_id: r.prediction for r in fitted.model.transform(fitted.test).collect()}
    after = {r.line_id: r.rul_raw for r in T.predict(loaded, fitted.test).collect()}
    assert before == after
    broken = T.load_bundle(spark, str(tmp_path / "missing"))
    assert not broken.loaded and broken.error


def test_importance_sums_to_one(fitted):
    imp = T.feature_importance(fitted)
    assert abs(sum(v for _, v, _ in imp) - 1.0) < 1e-9
    assert sorted(r for _, _, r in imp) == list(range(1, len(imp) + 1))
    assert all(v >= 0 for _, v, _ in imp)


GRID = dataclasses.replace(config.RECIPES["tuned"], trees=(4, 8), depths=(2, 3), rates=(0.2,))


def test_grid_ranks(parsed, tmp_path):
    table, best = T.grid_search(parsed, GRID, str(tmp_path / "folds"))
    assert len(table) == 4 and sum(r["is_best"] for r in table) == 1
    assert [r["rank"] for r in table] == [1, 2, 3, 4]
    errs = [r["mean_rmse"] for r in table]
    assert errs == sorted(errs)
    top = table[0]
    assert (best.params["trees"], best.params["depth"]) == (top["n_trees"], top["max_depth"])


def test_search_and_refit_label_the_rows_once(parsed, tmp_path, monkeypatch):
    calls = []
    monkeypatch.setattr(T.L, "label_rul", lambda *a, run=T.L.label_rul: calls.append(a) or run(*a))
    one = dataclasses.replace(GRID, trees=(2,), depths=(2,))
    T.grid_search(parsed, one, str(tmp_path / "folds"))[1].release()
    assert len(calls) == 1


def test_a_stopped_search_goes_on(spark, parsed, tmp_path, monkeypatch):
    path, data = str(tmp_path / "folds"), T.prepare(parsed, GRID)
    whole = T.search_settings(data, GRID, str(tmp_path / "other"))
    T.fold_errors(data, GRID, [(2, 0.2, 0), (2, 0.2, 1)]).write.parquet(path)
    asked = []
    monkeypatch.setattr(T, "fold_errors", lambda d, r, settings, run=T.fold_errors: (
        asked.extend(settings) or run(d, r, settings)))
    resumed = T.search_settings(data, GRID, path)
    assert asked == [(2, 0.2, 2), (3, 0.2, 0), (3, 0.2, 1), (3, 0.2, 2)]
    assert [r["mean_rmse"] for r in resumed] == pytest.approx([r["mean_rmse"] for r in whole])
    assert T.search_settings(data, GRID, path) == resumed and len(asked) == 4


def test_search_errors_are_close_to_a_distributed_fit(parsed):
    one = dataclasses.replace(GRID, trees=(15,))
    errors = T.fold_errors(T.prepare(parsed, one), one, [(3, 0.2, f) for f in range(3)]).toPandas()
    plain = dataclasses.replace(SMALL, subsample=1.0, colsample=1.0)
    fit = T.fit_recipe(parsed, plain, trees=15, depth=3, rate=0.2)
    assert errors["rmse"].mean() == pytest.approx(fit.metrics["rmse"], rel=0.15)


def test_more_rows_use_more_tasks(parsed):
    small = T.fit_recipe(parsed, dataclasses.replace(SMALL, trees=(1,), task_rows=500))
    assert small.cached.rdd.getNumPartitions() == -(-parsed.count() // 500)


def test_split_share_and_unit_holdout(spark, sf01):
    rows = TD.parsed(spark, sf01)
    share = rows.select((FE.split_column(0.2, 42) == "test").cast("int").alias("t")).agg(
        F.avg("t"), F.count("t")).collect()[0]
    assert share[1] >= 10_000 and 0.19 <= share[0] <= 0.21
    a = rows.select("line_id", FE.split_column(0.2, 42).alias("s"))
    b = rows.select("line_id", FE.split_column(0.2, 7).alias("s2"))
    assert a.join(b, "line_id").filter(F.col("s") != F.col("s2")).count() > 0
    by_unit = rows.select("source_file", "unit_id", FE.split_column(0.2, 42, "unit").alias("s"))
    mixed = by_unit.groupBy("source_file", "unit_id").agg(F.count_distinct("s").alias("n"))
    assert mixed.filter(F.col("n") > 1).count() == 0


def test_missing_bundle_falls_back_to_model_free_scores(spark, fitted, tmp_path):
    from wearwatch.operators.scoring import add_heuristic_scores

    df = fitted.test.limit(20)
    broken = T.load_bundle(spark, str(tmp_path / "nothing-here"))
    fallback = T.score(df, broken).select("line_id", "rul_raw", "model_active").collect()
    plain = add_heuristic_scores(df).select("line_id", "rul_raw").collect()
    assert sorted((r.line_id, r.rul_raw) for r in fallback) == sorted(
        (r.line_id, r.rul_raw) for r in plain)
    assert not any(r.model_active for r in fallback)
    path = str(tmp_path / "bundle")
    T.save_bundle(spark, fitted, path)
    modelled = T.score(df, T.load_bundle(spark, path)).collect()
    assert all(r.model_active for r in modelled)
    assert all(0.0 <= r.rul_cycles <= 300.0 for r in modelled)
