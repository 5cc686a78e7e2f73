"""Remaining-life models: metrics, training recipes, grid search, validation curve,
feature importance and model bundles.

Models are MLlib gradient-boosted regression trees (squared error), grown by
:mod:`wearwatch.operators.tree_fit`, in a pipeline of three stages: a ``SQLTransformer`` that fills
missing features and applies the fitted scaler, a ``VectorAssembler`` and the trees. A bundle is that
``PipelineModel`` plus a one-row JSON manifest, so loading needs no custom classes.
Training data stays distributed; only fitted statistics and metrics reach the driver.
"""

from __future__ import annotations

import json
import math
from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml import PipelineModel
from pyspark.ml.feature import SQLTransformer, VectorAssembler
from pyspark.ml.regression import GBTRegressor
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.storagelevel import StorageLevel

from wearwatch import config
from wearwatch.operators import features as FE
from wearwatch.operators import labels as L
from wearwatch.operators import profile as P
from wearwatch.operators.boosting import staged_errors
from wearwatch.operators.tree_fit import fit_trees, held_out_errors
from wearwatch.session import path_exists, ship_package

FEATURES = "features"
PREDICTION = "prediction"


def regression_metrics(df: DataFrame, label: str = "label", prediction: str = PREDICTION
                       ) -> DataFrame:
    """n, RMSE, MAE and R2 = 1 - SSE/SST in one aggregate; R2 is NULL when SST is 0."""
    e = F.col(label) - F.col(prediction)
    mse = F.avg(e * e)
    r2 = F.lit(1.0) - F.try_divide(mse, F.when(F.var_pop(label) == 0, None)
                                   .otherwise(F.var_pop(label)))
    return df.agg(F.count(F.lit(1)).cast("bigint").alias("n"), F.sqrt(mse).alias("rmse"),
                  F.avg(F.abs(e)).alias("mae"), r2.alias("r2"))


@dataclass
class PreparedData:
    """Labelled rows with their split and the feature treatment fitted on training rows."""

    rows: DataFrame          # line_id, source_file, unit_id, cycle, label, split, raw sensors
    sensors: list[str]       # kept sensors in input order
    feature_names: list[str]  # model inputs in order (sensors, then products)
    stats: dict
    scaling: str
    interactions: bool
    cap: int
    kept: DataFrame          # the frame that ``rows`` are selected from


def labelled(parsed: DataFrame, recipe: config.Recipe, by: str = "row") -> DataFrame:
    """Every row with its capped label, its side of the split and all sensors."""
    lab = L.label_rul(parsed, recipe.cap).withColumn(
        "split", FE.split_column(recipe.test_fraction, recipe.seed, by))
    return lab.select("line_id", "source_file", "unit_id", "cycle",
                      F.col("rul_capped").cast("double").alias("label"), "split", *config.SENSOR_COLUMNS)


def prepare(parsed: DataFrame, recipe: config.Recipe, by: str = "row",
            fit_on: str = "train") -> PreparedData:
    """Label, cap and split the rows; pick and scale the features on training rows
    (``fit_on='all'`` fits on every row)."""
    return treat(labelled(parsed, recipe, by), recipe, fit_on)


def treat(lab: DataFrame, recipe: config.Recipe, fit_on: str = "train") -> PreparedData:
    """Pick and scale the features of labelled rows."""
    fit_rows = lab.filter(F.col("split") == "train") if fit_on == "train" else lab
    kept = P.kept_sensors(fit_rows, min_std=recipe.min_std)
    names = FE.interaction_names(kept) if recipe.interactions else list(kept)
    if recipe.interactions:
        widened = fit_rows.select(*FE.interaction_columns(kept))
    else:
        widened = fit_rows.select(*kept)
    fit = FE.fit_minmax if recipe.scaling == "minmax" else FE.fit_standard
    stats = fit(widened, names) if names else {}
    keep = ["line_id", "source_file", "unit_id", "cycle", "label", "split", *kept]
    return PreparedData(lab.select(*keep), kept, names, stats, recipe.scaling,
                        recipe.interactions, recipe.cap, lab)


def _feature_sql(name: str) -> str:
    """SQL of one model input over raw columns: a sensor (NULL as 0.0) or a product."""
    def raw(c):
        return f"coalesce(CAST(`{c}` AS DOUBLE), 0D)"
    if "*" in name:
        a, b = name.split("*", 1)
        return f"({raw(a)} * {raw(b)})"
    return raw(name)


def feature_stage(data: PreparedData) -> SQLTransformer:
    """One SQL projection: missing sensors as 0.0, products if asked, then the fitted
    scaler; the scaled inputs are named ``f_<position>``."""
    scaled = []
    for i, c in enumerate(data.feature_names):
        a, b = data.stats[c]
        x = _feature_sql(c)
        if a is None or b is None or (data.scaling == "minmax" and a == b):
            scaled.append(f"0D AS `f_{i}`")
        elif data.scaling == "minmax":
            scaled.append(f"({x} - ({float(a)!r}D)) / ({float(b - a)!r}D) AS `f_{i}`")
        else:
            scaled.append(f"({x} - ({float(a)!r}D)) / ({float(b)!r}D) AS `f_{i}`")
    cols = ", ".join(scaled)
    return SQLTransformer(statement=f"SELECT *{', ' + cols if cols else ''} FROM __THIS__")


def gbt(trees: int, depth: int, rate: float, subsample: float = 1.0, colsample: float = 1.0,
        seed: int = 42) -> GBTRegressor:
    strategy = "all" if colsample >= 1.0 else repr(float(colsample))
    return GBTRegressor(featuresCol=FEATURES, labelCol="label", predictionCol=PREDICTION,
                        lossType="squared", maxIter=trees, maxDepth=depth, stepSize=rate,
                        subsamplingRate=subsample, featureSubsetStrategy=strategy, seed=seed,
                        maxBins=32)


def fit_pipeline(data: PreparedData, train: DataFrame, regressor: GBTRegressor, task_rows: int
                 ) -> PipelineModel:
    """Fit the trees to the training rows and put the feature stages before them."""
    names = [f"f_{i}" for i in range(len(data.feature_names))]
    stage = feature_stage(data)
    trees = fit_trees(stage.transform(train), names, regressor, task_rows)
    assembler = VectorAssembler(inputCols=names, outputCol=FEATURES, handleInvalid="keep")
    return PipelineModel(stages=[stage, assembler, trees])


@dataclass
class FitResult:
    model: PipelineModel
    data: PreparedData
    train: DataFrame
    test: DataFrame
    params: dict
    metrics: dict
    cached: DataFrame | None = None

    def release(self) -> None:
        """Drop the cached training rows once the result's frames are no longer needed."""
        if self.cached is not None:
            self.cached.unpersist()


MIN_FIT_PARTITIONS = 4


def _persist(df: DataFrame, n_rows: int, task_rows: int) -> DataFrame:
    """Persist ``n_rows`` training rows in a layout that depends on the rows and the recipe alone.

    Rows are spread by ``line_id`` and sorted by it: the same rows and ``task_rows`` give the same
    sums however the input was cut and however large the cluster is, and more rows use more tasks.
    """
    partitions = max(MIN_FIT_PARTITIONS, math.ceil(n_rows / task_rows))
    out = df.repartition(partitions, "line_id").sortWithinPartitions("line_id")
    out = out.persist(StorageLevel.MEMORY_AND_DISK)
    out.count()
    return out


def kept_data(parsed: DataFrame, recipe: config.Recipe, by: str = "row") -> PreparedData:
    """Prepared data over persisted rows: labels are joined once, and the fitted statistics, the
    searches, the trees and the metrics read the kept rows."""
    return treat(_persist(labelled(parsed, recipe, by), parsed.count(), recipe.task_rows), recipe)


def fit_recipe(parsed: DataFrame, recipe: config.Recipe, by: str = "row",
               trees: int | None = None, depth: int | None = None,
               rate: float | None = None) -> FitResult:
    """Fit one parameter combination of a recipe on its training rows and evaluate the
    unclamped predictions on the test rows."""
    return fit_kept(kept_data(parsed, recipe, by), recipe, trees, depth, rate)


def fit_kept(data: PreparedData, recipe: config.Recipe, trees: int | None = None,
             depth: int | None = None, rate: float | None = None) -> FitResult:
    """As :func:`fit_recipe`, over the rows of :func:`kept_data`."""
    train, test = (data.rows.filter(F.col("split") == side) for side in ("train", "test"))
    params = dict(trees=trees or recipe.trees[0], depth=depth or recipe.depths[0],
                  rate=rate or recipe.rates[0])
    model = fit_pipeline(data, train, gbt(params["trees"], params["depth"], params["rate"], recipe.subsample,
                                          recipe.colsample, recipe.seed), recipe.task_rows)
    metrics = regression_metrics(model.transform(test)).collect()[0].asDict()
    return FitResult(model, data, train, test, params, metrics, data.kept)


def summary_row(spark: SparkSession, res: FitResult, extra: dict | None = None) -> DataFrame:
    """The one-row accuracy report of a fitted recipe; ``extra`` maps more column names to
    (value, SQL type)."""
    counts = res.data.rows.groupBy().agg(
        F.count_if(F.col("split") == "train").cast("bigint").alias("n_train"),
        F.count_if(F.col("split") == "test").cast("bigint").alias("n_test")).collect()[0]
    values = [res.data.cap, len(res.data.feature_names), counts.n_train, counts.n_test,
              res.metrics["rmse"], res.metrics["mae"], res.metrics["r2"]]
    schema = ("rul_cap BIGINT, n_features BIGINT, n_train BIGINT, n_test BIGINT, rmse DOUBLE, "
              "mae DOUBLE, r2 DOUBLE")
    for name, (value, sql_type) in (extra or {}).items():
        values.append(value)
        schema += f", {name} {sql_type}"
    return spark.createDataFrame([tuple(values)], schema)


def validation_curve(res: FitResult, every: int = 20) -> list[tuple[int, float]]:
    """Holdout RMSE of the first k trees for k = every, 2 every, ..., all trees."""
    gbt_model = res.model.stages[-1]
    prepared = PipelineModel(stages=res.model.stages[:-1]).transform(res.test)
    mse = gbt_model.evaluateEachIteration(prepared, "squared")
    return [(k, math.sqrt(mse[k - 1])) for k in range(every, len(mse) + 1, every)]


def rank_importances(names: Sequence[str], values: Sequence[float]
                     ) -> list[tuple[str, float, int]]:
    """Importances normalised to sum 1, with rank 1 the most important (ties by order)."""
    total = sum(values)
    norm = [x / total if total > 0 else 1.0 / len(names) for x in values]
    order = sorted(range(len(names)), key=lambda i: (-norm[i], i))
    rank = {i: r + 1 for r, i in enumerate(order)}
    return [(names[i], float(norm[i]), rank[i]) for i in range(len(names))]


def feature_importance(res: FitResult) -> list[tuple[str, float, int]]:
    """Normalised importances of a fitted model's features."""
    return rank_importances(res.data.feature_names,
                            res.model.stages[-1].featureImportances.toArray().tolist())


SEARCH_COLUMNS = "max_depth BIGINT, learning_rate DOUBLE, fold BIGINT, n_trees BIGINT, rmse DOUBLE"


def many_rows(data: PreparedData, recipe: config.Recipe) -> bool:
    """Whether the training rows are too many for one task."""
    return data.rows.filter(F.col("split") == "train").count() > recipe.task_rows


def fold_errors(data: PreparedData, recipe: config.Recipe,
                settings: Sequence[tuple[int, float, int]], fold_seed: int = 7) -> DataFrame:
    """Held-out RMSE of each (depth, rate, fold) in ``settings`` for every tree count.

    Every setting is tried on all training rows: in one task of its own for up to ``recipe.task_rows``
    rows, else by many tasks that each keep a share of the rows. One fit with the largest tree
    count gives the errors of the smaller counts too, as trees are added one by one.
    """
    spark = data.rows.sparkSession
    ship_package(spark)
    train = data.rows.filter(F.col("split") == "train")
    names = [f"f_{i}" for i in range(len(data.feature_names))]
    rows = feature_stage(data).transform(
        train.withColumn("held_out", FE.fold_column(recipe.folds, fold_seed)))
    if many_rows(data, recipe):
        counts = sorted(recipe.trees)
        errors = held_out_errors(rows, names, settings, counts, recipe.task_rows)
        return spark.createDataFrame([(d, float(r), f, k, e) for (d, r, f), found in zip(settings, errors)
                                      for k, e in zip(counts, found)], SEARCH_COLUMNS)
    setting = F.explode(F.array(*(F.struct(F.lit(d).alias("depth"), F.lit(float(r)).alias("rate"),
                                           F.lit(f).alias("fold")) for d, r, f in settings)))
    rows = rows.select(setting.alias("setting"), "line_id", "held_out", "label", *names)
    trees, seen = recipe.trees, max(recipe.trees)

    def fit(table: pa.Table) -> pa.Table:
        table = table.sort_by("line_id")
        depth, rate, fold = table.column("setting")[0].as_py().values()
        x = np.stack([table.column(c).to_numpy() for c in names], axis=1)
        held_out = table.column("held_out").to_numpy() == fold
        errors = staged_errors(x, table.column("label").to_numpy(), held_out, seen, depth, rate)
        same = [[v] * len(trees) for v in (depth, rate, fold)]
        return pa.table([*same, list(trees), errors[np.array(trees) - 1]],
                        names=["max_depth", "learning_rate", "fold", "n_trees", "rmse"])

    # Many partitions, so that few settings share a task.
    spread = rows.repartition(8 * len(settings), "setting")
    return spread.groupBy("setting").applyInArrow(fit, SEARCH_COLUMNS)


def search_settings(data: PreparedData, recipe: config.Recipe, path: str) -> list[dict]:
    """k-fold cross-validation over trees x depth x rate; every combination by mean RMSE.

    Results are stored under ``path`` depth by depth, and stored ones are not computed again,
    so a search that was stopped goes on where it was. Ties go to fewer trees, then smaller
    depth, then smaller rate.
    """
    spark = data.rows.sparkSession

    def stored() -> DataFrame:
        if not path_exists(spark, f"{path}/_SUCCESS"):
            return spark.createDataFrame([], SEARCH_COLUMNS)
        return spark.read.schema(SEARCH_COLUMNS).parquet(path)

    known = {tuple(r) for r in stored().select("max_depth", "learning_rate", "fold").distinct().collect()}
    missing = [[(depth, r, f) for r in recipe.rates for f in range(recipe.folds) if (depth, r, f) not in known]
               for depth in recipe.depths]
    # Over many rows a search is a chain of short jobs; the chains of all depths fill the cluster together.
    with ThreadPoolExecutor(len(missing) if many_rows(data, recipe) else 1) as pool:
        for found in pool.map(lambda settings: fold_errors(data, recipe, settings), filter(None, missing)):
            found.write.mode("append").parquet(path)
    mean = stored().groupBy("n_trees", "max_depth", "learning_rate").agg(F.avg("rmse").alias("mean_rmse"))
    table = sorted((r.asDict() for r in mean.collect()), key=lambda x: (
        x["mean_rmse"], x["n_trees"], x["max_depth"], x["learning_rate"]))
    return [row | {"rank": i, "is_best": i == 1} for i, row in enumerate(table, 1)]


def grid_search(parsed: DataFrame, recipe: config.Recipe, path: str) -> tuple[list[dict], FitResult]:
    """Search the recipe's settings, stored under ``path``, and refit the best on all training rows."""
    data = kept_data(parsed, recipe)
    table = search_settings(data, recipe, path)
    best = table[0]
    return table, fit_kept(data, recipe, best["n_trees"], best["max_depth"], best["learning_rate"])


# ---- bundles ---------------------------------------------------------------------------

def save_bundle(spark: SparkSession, res: FitResult, path: str) -> dict:
    """Save the fitted pipeline and a manifest: ordered sensors, features, scaler, cap and
    metrics (RMSE and MAE to 2 places, R2 to 4)."""
    res.model.write().overwrite().save(f"{path}/model")
    manifest = {
        "useful_sensors": res.data.sensors,
        "feature_names": res.data.feature_names,
        "scaling": res.data.scaling,
        "interactions": res.data.interactions,
        "scaler": json.dumps({k: list(v) for k, v in res.data.stats.items()}),
        "rul_cap": res.data.cap,
        "rmse": _round_half_up(res.metrics["rmse"], 2),
        "mae": _round_half_up(res.metrics["mae"], 2),
        "r2": _round_half_up(res.metrics["r2"], 4),
        "n_trees": res.params["trees"], "max_depth": res.params["depth"],
        "learning_rate": float(res.params["rate"]),
    }
    spark.createDataFrame([manifest]).coalesce(1).write.mode("overwrite").json(f"{path}/manifest")
    return manifest


def _round_half_up(x, places):
    if x is None or (isinstance(x, float) and math.isnan(x)):
        return None
    scale = 10 ** places
    return math.floor(x * scale + 0.5) / scale


@dataclass
class Bundle:
    model: PipelineModel | None
    manifest: dict | None
    path: str
    error: str | None

    @property
    def loaded(self) -> bool:
        return self.model is not None


def load_bundle(spark: SparkSession, path: str | None) -> Bundle:
    """Load a bundle; a missing or broken one gives a Bundle with ``model=None`` and the
    error, which selects the model-free scorer. The manifest is optional."""
    if not path:
        return Bundle(None, None, "", "no bundle path given")
    try:
        model = PipelineModel.load(f"{path}/model")
    except Exception as exc:
        return Bundle(None, None, path, f"{type(exc).__name__}: {str(exc).splitlines()[0]}")
    try:
        manifest = spark.read.json(f"{path}/manifest").collect()[0].asDict()
    except Exception:
        manifest = None
    return Bundle(model, manifest, path, None)


def bundle_sensors(bundle: Bundle) -> list[str]:
    """Raw sensors the bundle's model reads, in its order."""
    if bundle.manifest and bundle.manifest.get("useful_sensors"):
        return list(bundle.manifest["useful_sensors"])
    raise ValueError(f"bundle at {bundle.path} has no sensor list in its manifest")


def predict(bundle: Bundle, df: DataFrame, sensors: Sequence[str] | None = None) -> DataFrame:
    """Append the model output as ``rul_raw``; sensors the input lacks count as 0.0."""
    need = list(sensors or bundle_sensors(bundle))
    missing = [s for s in need if s not in df.columns]
    src = df.withColumns({s: F.lit(None).cast("double") for s in missing}) if missing else df
    out = bundle.model.transform(src)
    drop = [c for c in out.columns if c.startswith("f_") and c[2:].isdigit()
            and c not in df.columns]
    drop += [FEATURES] if FEATURES not in df.columns else []
    out = out.withColumnRenamed(PREDICTION, "rul_raw").drop(*drop)
    if missing:
        out = out.drop(*missing)
    return out


def score(df: DataFrame, bundle: Bundle | None = None) -> DataFrame:
    """Score readings with the bundle's model when it loaded, else with the model-free
    estimate; ``model_active`` tells which one ran. Works on batch and streaming frames."""
    from wearwatch.operators import scoring as S

    if bundle is not None and bundle.loaded:
        return S.score_with_prediction(predict(bundle, df))
    return S.add_heuristic_scores(df)
