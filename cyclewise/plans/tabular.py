"""Tabular model jobs: linear, ridge, lasso, forest and boosted fits, tuning and training runs.

All jobs share one design: labelled readings split by engine, the 14 pruned
sensors unscaled as features, rows with a null or NaN feature left out of
fitting and scoring, and ``label = rul``. Test engines are never seen in
fitting or tuning.
"""

from __future__ import annotations

import itertools
import math
import time
from collections.abc import Callable
from dataclasses import asdict

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cyclewise.columns import PRUNED_SENSORS
from cyclewise.functions.metrics import metric_aggs
from cyclewise.models import linear, trees
from cyclewise.models.forest_search import ForestSettings, search_forests
from cyclewise.operators import splits
from cyclewise.plans.readings import engine_sides, labelled
from cyclewise.session import checkpointed, new_run_dir
from cyclewise.sources.tables import write_table

FEATURES = PRUNED_SENSORS
SEED = 42


def model_rows(spark: SparkSession, folder: str) -> DataFrame:
    """``unit, cycle, split, label`` and the pruned sensors of every labelled reading (checkpointed)."""
    lab = labelled(spark, folder, list(FEATURES))
    rows = splits.with_side(lab, engine_sides(spark, folder), "unit").select(
        "unit", "cycle", "split", F.col("rul").cast("double").alias("label"), *FEATURES)
    return checkpointed(rows)


def complete(rows: DataFrame) -> DataFrame:
    return linear.complete_rows(rows, FEATURES)


def train_test(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    rows = complete(model_rows(spark, folder))
    return rows.filter(F.col("split") == "train"), rows.filter(F.col("split") == "test")


def metrics_of(pred: DataFrame) -> dict:
    """rmse, mae, r2 and n of a table with ``label`` and ``prediction`` (one small aggregation)."""
    r = pred.agg(*metric_aggs()).collect()[0]
    return {"n": r["n"], "rmse": r["rmse"], "mae": r["mae"], "r2": r["r2"], "mse": r["mse"]}


def timed(work: Callable) -> tuple:
    """What ``work`` returns, and the seconds it took."""
    start = time.perf_counter()
    return work(), time.perf_counter() - start


# -- linear models -----------------------------------------------------------

def _fit_kind(spark, folder, kind, alpha=1.0) -> linear.LinearModel:
    train, _ = train_test(spark, folder)
    return linear.fit(train, FEATURES, "label", kind, alpha)


def fit_linear(spark: SparkSession, folder: str) -> DataFrame:
    return _fit_kind(spark, folder, "ols").terms(spark)


def fit_ridge(spark: SparkSession, folder: str) -> DataFrame:
    return _fit_kind(spark, folder, "ridge", 1.0).terms(spark)


def fit_lasso(spark: SparkSession, folder: str) -> DataFrame:
    return _fit_kind(spark, folder, "lasso", 1.0).terms(spark)


def predict_tabular(spark: SparkSession, folder: str) -> DataFrame:
    """Every labelled reading scored by the least squares model (null when a feature is missing)."""
    rows = model_rows(spark, folder)
    model = linear.fit(rows.filter(F.col("split") == "train"), FEATURES, "label", "ols")
    return rows.select("unit", "cycle", "split", "label", model.prediction().alias("prediction"))


def save_model(spark: SparkSession, folder: str) -> DataFrame:
    """Fit, save the model with its feature list, reload it, and score the test rows with the loaded copy."""
    train, test = train_test(spark, folder)
    model = linear.fit(train, FEATURES, "label", "ols")
    path = new_run_dir(spark, "linear_model")
    model.save(spark, path)
    loaded = linear.LinearModel.load(spark, path)
    return test.select("unit", "cycle", loaded.prediction().alias("prediction"))


def minimum_slice_run(spark: SparkSession, folder: str) -> DataFrame:
    """How well least squares predicts remaining life on engines it has never seen: one row of metrics."""
    rows = model_rows(spark, folder)
    ok = complete(rows)
    model = linear.fit(ok.filter(F.col("split") == "train"), FEATURES, "label", "ols")
    scored = ok.filter(F.col("split") == "test").withColumn("prediction", model.prediction())
    units = rows.filter(F.col("split") == "test").agg(F.count_distinct("unit").alias("test_units"))
    m = scored.agg(*metric_aggs())
    return units.join(m, how="inner").select(  # both sides are single-row aggregates
        F.col("test_units").cast("long").alias("test_units"), F.col("n").cast("long").alias("test_rows"),
        "rmse", "mae", "r2")


# -- trees -------------------------------------------------------------------

def fit_forest(spark: SparkSession, folder: str, trees_count: int = 100, max_depth: int = 20) -> DataFrame:
    train, test = train_test(spark, folder)
    model = trees.fit_forest(train, FEATURES, "label", trees_count, max_depth, seed=SEED)
    return trees.predict(model, test, FEATURES).select("unit", "cycle", "label", "prediction")


def feature_importance(spark: SparkSession, folder: str) -> DataFrame:
    train, _ = train_test(spark, folder)
    model = trees.fit_forest(train, FEATURES, "label", 100, 20, seed=SEED)
    imp = trees.importances(model, FEATURES)
    ranked = sorted(imp, key=lambda t: (-t[1], t[0]))
    rows = [(f, v, i + 1) for i, (f, v) in enumerate(ranked)]
    return spark.createDataFrame(rows, "feature string, importance double, rank int")


def validation_units(train: DataFrame, fraction: float = 0.2, seed=SEED) -> DataFrame:
    """The ``ceil(fraction * k)`` training units with the smallest ``(u, unit)``, held back for early stopping."""
    units = train.select("unit").distinct()
    sides = splits.holdout_split(units, ["unit"], fraction, seed)
    return sides.filter(F.col("split") == "test").select("unit")


def _boosted(spark, folder, **kw):
    train, test = train_test(spark, folder)
    held = validation_units(train)
    fit_rows = train.join(held, "unit", "left_anti")
    valid_rows = train.join(held, "unit", "left_semi")
    fitted = trees.fit_boosted(fit_rows, valid_rows, FEATURES, "label", **kw)
    pred = trees.predict(fitted.model, test, FEATURES)
    return pred.select("unit", "cycle", "label", "prediction",
                       F.lit(int(fitted.best_round)).cast("int").alias("best_round"))


def fit_boosted(spark: SparkSession, folder: str) -> DataFrame:
    """Squared-loss boosting, depth 5, rate 0.1, up to 100 rounds, patience 10 on validation error."""
    return _boosted(spark, folder, rounds=100, depth=5, learning_rate=0.1, patience=10, metric="squared")


# Slow boosting with row and feature sampling: up to 500 trees, rate 0.01, depth 7, MAE patience 20.
SAMPLED_BOOSTING = dict(rounds=500, depth=7, learning_rate=0.01, patience=20, metric="absolute", min_leaf=20,
                        row_fraction=0.8, feature_fraction="0.8", max_leaves=31, l1=0.1, l2=0.1)


def fit_boosted_sampled(spark: SparkSession, folder: str) -> DataFrame:
    """Slow boosting with row and feature sampling: up to 500 trees, rate 0.01, depth 7, MAE patience 20."""
    return _boosted(spark, folder, **SAMPLED_BOOSTING)


# -- tuning ------------------------------------------------------------------

def _folded(train: DataFrame, folds: int = 3) -> DataFrame:
    assigned = splits.kfold_assign(train, ["unit", "cycle"], folds, SEED)
    return train.join(assigned, ["unit", "cycle"])


def _penalty_search(spark, folder, kind: str, lo: float, hi: float, draws: int = 10) -> tuple[DataFrame, dict]:
    train, test = train_test(spark, folder)
    start = time.perf_counter()
    by_fold = linear.moments(_folded(train), FEATURES, "label", group="fold")
    rng = np.random.default_rng(SEED)
    alphas = [float(a) for a in np.exp(rng.uniform(math.log(lo), math.log(hi), draws))]
    cv = []
    for a in alphas:
        errs = []
        for f, val in by_fold.items():
            fit_m = linear.merge_all([m for g, m in by_fold.items() if g != f])
            model = linear.from_moments(fit_m, FEATURES, kind, a)
            errs.append(linear.validation_mse(val, model.intercept, np.array(model.coefficients)))
        cv.append(float(np.mean(errs)))
    best = int(np.argmin(cv))
    tuning_seconds = time.perf_counter() - start
    final, fit_seconds = timed(lambda: linear.from_moments(linear.merge_all(by_fold.values()), FEATURES, kind, alphas[best]))
    scored, score_seconds = timed(lambda: checkpointed(test.withColumn("prediction", final.prediction())))
    m = metrics_of(scored)
    rows = [(i + 1, alphas[i], cv[i], i == best, m["rmse"] if i == best else None) for i in range(draws)]
    table = spark.createDataFrame(rows, "candidate int, alpha double, cv_mse double, chosen boolean, test_rmse double")
    return table, {"params": {"alpha": alphas[best]}, "cv_mse": cv[best], **m, "model": final,
                   "tuning_seconds": tuning_seconds, "fit_seconds": fit_seconds, "score_seconds": score_seconds}


def tune_ridge(spark: SparkSession, folder: str) -> DataFrame:
    return _penalty_search(spark, folder, "ridge", 1e-3, 10.0)[0]


def tune_lasso(spark: SparkSession, folder: str) -> DataFrame:
    return _penalty_search(spark, folder, "lasso", 1e-4, 1.0)[0]


# The forest search grid: trees, depth (None = unlimited), minimum rows to split, minimum rows per leaf.
FOREST_GRID = {
    "trees": [50, 100, 200],
    "max_depth": [None, 10, 20, 30],
    "min_split": [2, 5, 10],
    "min_leaf": [1, 2, 4],
}


def forest_candidates(draws: int = 10, seed=SEED) -> list[ForestSettings]:
    grid = list(itertools.product(*FOREST_GRID.values()))
    picks = np.random.default_rng(seed).choice(len(grid), size=draws, replace=False)
    return [ForestSettings(**dict(zip(FOREST_GRID, grid[i]))) for i in picks]


def _forest_search(spark, folder, draws: int = 10, folds: int = 3) -> tuple[DataFrame, dict]:
    train, test = train_test(spark, folder)
    candidates = forest_candidates(draws)
    found = search_forests(_folded(train, folds), FEATURES, candidates, seed=SEED)
    scored, score_seconds = timed(lambda: checkpointed(found.model.predict(test)))
    m = metrics_of(scored)
    rows = [(i + 1, c.trees, c.max_depth, c.min_split, c.min_leaf, found.cv_mse[i], i == found.best,
             m["rmse"] if i == found.best else None) for i, c in enumerate(candidates)]
    table = spark.createDataFrame(rows, "candidate int, trees int, max_depth int, min_split int, min_leaf int, "
                                        "cv_mse double, chosen boolean, test_rmse double")
    params = {k: (float(v) if v is not None else None) for k, v in asdict(candidates[found.best]).items()}
    return table, {"params": params, "cv_mse": found.cv_mse[found.best], **m, "model": found.model,
                   "tuning_seconds": found.tuning_seconds, "fit_seconds": found.fit_seconds, "score_seconds": score_seconds}


def tune_forest(spark: SparkSession, folder: str) -> DataFrame:
    return _forest_search(spark, folder)[0]


# -- training runs -----------------------------------------------------------

def tabular_training_run(spark: SparkSession, folder: str) -> DataFrame:
    """Least squares, ridge, lasso and forest side by side on held-out engines.

    Writes the results table, each fitted model and the forest's feature importances.
    """
    train, test = train_test(spark, folder)
    run = new_run_dir(spark, "tabular_training")
    m = linear.moments(train, FEATURES, "label")[None]
    results = []
    for name, kind in [("linear_regression", "ols"), ("ridge", "ridge"), ("lasso", "lasso")]:
        model = linear.from_moments(m, FEATURES, kind, 1.0)
        model.save(spark, f"{run}/models/{name}")
        results.append((name, metrics_of(test.withColumn("prediction", model.prediction()))))
    forest = trees.fit_forest(train, FEATURES, "label", 100, 20, seed=SEED, path=f"{run}/models/random_forest")
    spark.createDataFrame(trees.importances(forest, FEATURES), "feature string, importance double").coalesce(
        1).write.parquet(f"{run}/importances")
    results.append(("random_forest", metrics_of(trees.predict(forest, test, FEATURES))))
    table = spark.createDataFrame([(n, r["rmse"], r["mae"], r["r2"]) for n, r in results],
                                  "model string, rmse double, mae double, r2 double")
    return write_table(table, f"{run}/results")


def tuned_searches(spark: SparkSession, folder: str) -> dict[str, dict]:
    """What each search chose: settings, errors, the refitted model and the seconds spent."""
    return {"random_forest": _forest_search(spark, folder)[1],
            "ridge": _penalty_search(spark, folder, "ridge", 1e-3, 10.0)[1],
            "lasso": _penalty_search(spark, folder, "lasso", 1e-4, 1.0)[1]}


def tuned_training_run(spark: SparkSession, folder: str) -> DataFrame:
    """Tune forest, ridge and lasso; report chosen settings and held-out metrics; save the chosen models.

    A run that was stopped in the forest search goes on with the parts that are still missing.
    """
    run = new_run_dir(spark, "tuned_training")
    out = []
    for name, best in tuned_searches(spark, folder).items():
        best["model"].save(spark, f"{run}/models/{name}")
        params = {k: v for k, v in best["params"].items() if v is not None}
        out.append((name, params, best["cv_mse"], best["rmse"], best["mae"], best["r2"]))
    table = spark.createDataFrame(out, "model string, params map<string,double>, cv_mse double, rmse double, "
                                       "mae double, r2 double")
    return write_table(table, f"{run}/results")


def model_costs(spark: SparkSession, folder: str) -> DataFrame:
    """Tuning, fit and scoring seconds of each tabular model beside its held-out metrics.

    Least squares has nothing to tune, so its tuning seconds are null. Forest seconds are those of all its Spark
    jobs, of which several run at once. They were measured when the jobs ran, also if a later search reuses
    their results. Scoring is timed as one full pass over the test rows.
    """
    train, test = train_test(spark, folder)
    n_test = test.count()
    model, fit_seconds = timed(lambda: linear.fit(train, FEATURES, "label", "ols"))
    scored, score_seconds = timed(lambda: checkpointed(test.withColumn("prediction", model.prediction())))
    plain = {**metrics_of(scored), "tuning_seconds": None, "fit_seconds": fit_seconds, "score_seconds": score_seconds}
    found = {"linear_regression": plain, **tuned_searches(spark, folder)}
    data = [(name, m["rmse"], m["mae"], m["r2"], m["tuning_seconds"], m["fit_seconds"], m["score_seconds"],
             m["score_seconds"] / max(n_test, 1)) for name, m in found.items()]
    return spark.createDataFrame(data, "model string, rmse double, mae double, r2 double, tuning_seconds double, "
                                       "fit_seconds double, score_seconds double, score_seconds_per_row double")
