"""Forecasts of life-value series with boosted trees, traced back to the values behind the largest errors."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cyclewise.models import linear, trees
from cyclewise.operators import scaling
from cyclewise.operators.ordering import global_rank
from cyclewise.operators.windows import series_windows
from cyclewise.plans import tabular
from cyclewise.plans.series import enriched_windows, series_dataset
from cyclewise.session import checkpointed, new_run_dir
from cyclewise.sources.series import clean_series
from cyclewise.sources.tables import read_table, write_table

KEYS = ["series_id", "pos"]
PAST_VALUES = 15
INPUTS = PAST_VALUES + 8
WORST = 5


def ranked_by_error(scored: DataFrame) -> DataFrame:
    """Number the windows from the largest error down, without bringing them together in one task."""
    return global_rank(scored, [F.desc("abs_error"), *KEYS], "error_rank")[0]


def boosted_series_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Predict the next value of every test window and rank the windows by error.

    Trees are fitted to the standardised target, and predictions are scaled
    back. Writes the dataset with both scalers, the model, the predictions and
    the five largest errors with their past values.
    """
    run = new_run_dir(spark, "series_forecast")
    data = series_dataset(spark, folder, run=f"{run}/data")
    target = scaling.fit_standard(data.where("split = 'train'"), ["label"])
    columns = [f"x{j + 1}" for j in range(INPUTS)]
    flat = data.select(*KEYS, "split", "label", "label_scaled", *[F.col("x")[j].alias(c) for j, c in enumerate(columns)])
    fitted = trees.fit_boosted(flat.where("split = 'train'"), flat.where("split = 'validation'"), columns, "label_scaled",
                               **tabular.SAMPLED_BOOSTING)
    fitted.model.save(f"{run}/model")
    scored = trees.predict(fitted.model, flat.where("split = 'test'"), columns)
    scored = scored.withColumn("prediction", target.unscaled("label", F.col("prediction"))).withColumn(
        "abs_error", F.abs(F.col("label") - F.col("prediction")))
    past = enriched_windows(spark, folder).select(*KEYS, F.slice("x", 1, PAST_VALUES).alias("inputs"))
    ranked = ranked_by_error(scored.join(past, KEYS).select(*KEYS, "inputs", "label", "prediction", "abs_error"))
    out = write_table(ranked, f"{run}/predictions")
    out.where(F.col("error_rank") <= WORST).coalesce(1).write.parquet(f"{run}/largest_errors")
    return out


def forecast_series_ahead(spark: SparkSession, folder: str, steps: int = 10, past: int = 10) -> DataFrame:
    """Forecast the ``steps`` values after the end of each series, none below zero, from its last ``past`` values.

    One least squares model serves all series. Missing values are skipped.
    Forecasts of a series whose last values include NaN or infinity are null.
    """
    clean = checkpointed(clean_series(read_table(spark, folder, "life_series").where("value is not null")))
    columns = [f"x{k}" for k in range(past)]
    windows = series_windows(clean, past).where(_all_finite("x") & _all_finite(F.array("label")))
    flat = windows.select("label", *[F.get("x", F.lit(k)).alias(c) for k, c in enumerate(columns)])
    last = clean.where(F.col("rank") > F.col("n") - past).groupBy("series_id").agg(
        F.sort_array(F.collect_list(F.struct("rank", "value")))["value"].alias("last")).where(F.size("last") == past)
    if flat.isEmpty():
        return last.select("series_id", F.explode(F.sequence(F.lit(1), F.lit(steps))).alias("step"), F.lit(None).cast("double").alias("forecast"))
    model = linear.fit(flat, columns, "label")

    def with_next(values: Column, step: Column) -> Column:
        place = F.size(values) - past
        value = sum((F.lit(w) * F.get(values, place + k) for k, w in enumerate(model.coefficients)), F.lit(model.intercept))
        return F.concat(values, F.array(F.greatest(value, F.lit(0.0))))

    ahead = F.slice(F.aggregate(F.sequence(F.lit(1), F.lit(steps)), F.col("last"), with_next), past + 1, steps)
    return last.select("series_id", _all_finite("last").alias("usable"), F.posexplode(ahead).alias("place", "value")).select(
        "series_id", (F.col("place") + 1).alias("step"), F.when(F.col("usable"), F.col("value")).alias("forecast"))


def _all_finite(values: str | Column) -> Column:
    return F.forall(values, lambda v: ~F.isnan(v) & (F.abs(v) < float("inf")))
