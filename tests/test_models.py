"""Tree models, searches and splits on small tables."""

import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from cyclewise.functions.hashing import key_hash32
from cyclewise.operators.splits import holdout_split, three_way_split, within_first
from cyclewise.plans import readings, tabular


@pytest.fixture(scope="module")
def small_folder():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="module")
def waves(spark):
    return spark.range(400).select("id", (F.col("id") % 20).cast("double").alias("a"), (F.col("id") % 7).cast("double").alias("b")).withColumn(
        "label", F.col("a") * F.col("a") - 3 * F.col("b"))


def test_forest_search_chooses_the_single_lowest_candidate(spark, small_folder, monkeypatch):
    grid = {"trees": [2, 4], "max_depth": [2, 3], "min_split": [2], "min_leaf": [1, 2]}
    monkeypatch.setattr(tabular, "FOREST_GRID", grid)
    table, best = tabular._forest_search(spark, small_folder, draws=6, folds=2)
    rows = table.collect()
    chosen = [r for r in rows if r.chosen]
    assert len(rows) == 6 and len(chosen) == 1
    assert chosen[0].cv_mse == min(r.cv_mse for r in rows) == best["cv_mse"]
    assert [r.test_rmse is not None for r in rows] == [r.chosen for r in rows]


def test_costs_hold_tuning_fit_and_scoring_seconds(spark, small_folder, monkeypatch):
    monkeypatch.setattr(tabular, "FOREST_GRID", {"trees": [2, 4], "max_depth": [2, 3, 4], "min_split": [2], "min_leaf": [1, 2]})
    costs = {r.model: r for r in tabular.model_costs(spark, small_folder).collect()}
    assert set(costs) == {"linear_regression", "random_forest", "ridge", "lasso"}
    assert costs["linear_regression"].tuning_seconds is None
    assert all(r.tuning_seconds > 0 for name, r in costs.items() if name != "linear_regression")
    assert all(r.fit_seconds > 0 and r.score_seconds > 0 and r.rmse > 0 for r in costs.values())
    tuned = {r.model: r for r in tabular.tuned_training_run(spark, small_folder).collect()}
    assert set(tuned) == {"random_forest", "ridge", "lasso"}
    assert tuned["random_forest"].rmse == pytest.approx(costs["random_forest"].rmse)
    assert tuned["ridge"].cv_mse == pytest.approx(min(r.cv_mse for r in tabular.tune_ridge(spark, small_folder).collect()))


def test_held_out_rows_are_exactly_the_first_by_hash_and_key(spark):
    rows = spark.range(1000).select((F.col("id") % 40).alias("unit"), F.floor(F.col("id") / 40).alias("cycle"))
    hashed = rows.withColumn("_h", key_hash32(42, "unit", "cycle") % 50)  # many equal hashes
    want = [tuple(r) for r in hashed.orderBy("_h", "unit", "cycle").select("unit", "cycle").collect()]
    for count in (0, 1, 333, 1000):
        got = hashed.where(within_first(hashed, ["unit", "cycle"], count)).select("unit", "cycle").collect()
        assert sorted(map(tuple, got)) == sorted(want[:count])
    sizes = {r["split"]: r["count"] for r in three_way_split(rows, ["unit", "cycle"]).groupBy("split").count().collect()}
    assert sizes == {"train": 600, "validation": 200, "test": 200}
    assert holdout_split(rows.limit(0), ["unit", "cycle"]).count() == 0


def test_a_reloaded_model_predicts_the_same(spark, small_folder):
    loaded = tabular.save_model(spark, small_folder)
    scored = tabular.predict_tabular(spark, small_folder).withColumnRenamed("prediction", "original")
    both = loaded.join(scored, ["unit", "cycle"])
    assert both.count() == loaded.count() > 0
    assert both.where(F.abs(F.col("prediction") - F.col("original")) > 1e-9).count() == 0


def test_fleet_lifetimes_count_each_failed_engine_once(spark, small_folder):
    summary = readings.fleet_life_summary(spark, small_folder).collect()
    failed = readings.unit_lifetimes(spark, small_folder).where(F.col("unit") != readings.TEST_BENCH_UNIT)
    assert sum(r.n_failed for r in summary) == failed.count()
    assert sum(r.n_failed * r.mean_life for r in summary) == pytest.approx(failed.agg(F.sum("max_cycle")).first()[0])
    assert all(r.p25 <= r.p50 <= r.p75 for r in summary)
