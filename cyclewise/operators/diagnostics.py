"""Model evaluation and error analysis over tables of predictions.

Predictions are rows ``model, unit, cycle, split, label, prediction``.
Scored rows count exact repeats once; evaluated rows are scored rows with a
non-null prediction, with residual ``e = label - prediction``. Every report
is a grouped aggregation per model (and split or bin); per-model statistics
needed by a second pass (histogram range, kernel bandwidth, label bins) are a
table with one row per model. It is saved once and, unless there are very many
models, sent to every task, so residuals are not shuffled by model.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cyclewise.functions.hashing import key_uniform
from cyclewise.functions.metrics import metric_aggs
from cyclewise.session import checkpointed

SCORE_KEYS = ["model", "unit", "cycle"]
# Statistics of more models than this are joined by a shuffle instead of a broadcast.
BROADCAST_MODELS = 100_000


def saved_statistics(per_model: DataFrame) -> DataFrame:
    """Compute a table of one row per model once, and mark it for broadcast if it is small."""
    saved = checkpointed(per_model)
    return F.broadcast(saved) if saved.count() <= BROADCAST_MODELS else saved


def scored_rows(scores: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """One row per ``(model, unit, cycle)``; exact repeats count once."""
    return scores.dropDuplicates(keys or SCORE_KEYS)


def evaluated(scored: DataFrame) -> DataFrame:
    e = F.col("label") - F.col("prediction")
    return scored.filter(F.col("prediction").isNotNull()).withColumn("e", e)


def model_metrics(scored: DataFrame, by: list[str] | None = None) -> DataFrame:
    """``model, split, n, n_missing, mse, rmse, mae, r2`` per model and split."""
    by = by or ["model", "split"]
    aggs = metric_aggs()
    return scored.groupBy(*by).agg(
        aggs[0], F.count_if(F.col("prediction").isNull()).alias("n_missing"), *aggs[1:]
    ).select(*by, "n", "n_missing", "mse", "rmse", "mae", "r2")


def score_coverage(scores: DataFrame) -> DataFrame:
    """Per model: distinct keys scored, expected keys absent, null predictions and repeated rows."""
    scored = scored_rows(scores)
    expected = scored.select("unit", "cycle").distinct().agg(F.count(F.lit(1))).scalar()
    raw = scores.groupBy("model").agg(F.count(F.lit(1)).alias("_raw"))
    per = scored.groupBy("model").agg(F.count(F.lit(1)).alias("n_scored"),
                                      F.count_if(F.col("prediction").isNull()).alias("n_null"))
    return per.join(raw, "model").select(
        "model", "n_scored", (expected - F.col("n_scored")).alias("n_absent"), "n_null",
        (F.col("_raw") - F.col("n_scored")).alias("n_repeat"))


def residuals(scored: DataFrame) -> DataFrame:
    e = F.col("label") - F.col("prediction")
    return scored.select("model", "unit", "cycle", "split", "label", "prediction",
                         e.alias("residual"), F.abs(e).alias("abs_error"))


def label_extent(scored: DataFrame) -> DataFrame:
    return scored.groupBy("model").agg(
        F.min("label").alias("min_label"), F.max("label").alias("max_label"),
        F.min("prediction").alias("min_prediction"), F.max("prediction").alias("max_prediction"))


def residual_histogram(scored: DataFrame, split: str = "test", bins: int = 30) -> DataFrame:
    """Residual counts in ``bins`` equal-width bins per model; the last bin is closed, empty bins count 0."""
    ev = evaluated(scored.filter(F.col("split") == split))
    rng = saved_statistics(ev.groupBy("model").agg(F.min("e").alias("lo"), F.max("e").alias("hi")).withColumn(
        "w", (F.col("hi") - F.col("lo")) / F.lit(float(bins))))
    b = F.when(F.col("hi") == F.col("lo"), F.lit(0)).otherwise(
        F.least(F.floor((F.col("e") - F.col("lo")) / F.col("w")), F.lit(bins - 1))).cast("int")
    counts = ev.join(rng, "model").groupBy("model", b.alias("bin")).agg(F.count(F.lit(1)).alias("count"))
    grid = rng.select("model", "lo", "w", F.explode(F.sequence(F.lit(0), F.lit(bins - 1))).alias("bin"))
    return grid.join(counts, ["model", "bin"], "left").select(
        "model", F.col("bin").cast("int").alias("bin"),
        (F.col("lo") + F.col("bin") * F.col("w")).alias("bin_lo"),
        (F.col("lo") + F.col("bin") * F.col("w") + F.col("w")).alias("bin_hi"),
        F.coalesce("count", F.lit(0)).cast("long").alias("count"))


def _kernel_sums(points: int):
    """Sum the kernels of a task's residuals at each grid point, one array per model."""
    def sums(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        totals: dict = {}
        for batch in batches:
            for (model, lo, hi, h), part in batch.groupby(["model", "lo", "hi", "h"]):
                x = lo + np.arange(points) * ((hi - lo) / (points - 1))
                for start in range(0, len(part), 4096):
                    away = (x - part["e"].to_numpy()[start : start + 4096, None]) / h
                    totals[model] = totals.get(model, 0.0) + np.exp(-0.5 * away * away).sum(axis=0)
        yield pd.DataFrame({"model": list(totals), "sums": list(totals.values())})

    return sums


def residual_density(scored: DataFrame, split: str = "test", points: int = 200, bins: int = 30) -> DataFrame:
    """Gaussian kernel density of residuals at ``points`` grid points per model, also scaled to counts.

    Bandwidth is ``stddev_samp(e) * n^(-1/5)``. Each task adds its residuals to
    one array per model, and only these arrays are shuffled.
    """
    ev = evaluated(scored.filter(F.col("split") == split))
    st = saved_statistics(
        ev.groupBy("model").agg(F.min("e").alias("lo"), F.max("e").alias("hi"),
                                F.count(F.lit(1)).alias("n"), F.stddev_samp("e").alias("sd"))
        .withColumn("h", F.col("sd") * F.pow(F.col("n").cast("double"), F.lit(-0.2)))
        .filter((F.col("n") >= 2) & (F.col("h") > 0)))
    parts = ev.join(st, "model").select("model", "lo", "hi", "h", "e").mapInPandas(_kernel_sums(points), "model string, sums array<double>")
    sums = parts.select("model", F.posexplode("sums").alias("point", "part")).groupBy("model", "point").agg(F.sum("part").alias("ksum"))
    norm = F.col("n") * F.col("h") * F.lit(math.sqrt(2.0 * math.pi))
    density = F.col("ksum") / norm
    return sums.join(st, "model").select(
        "model", F.col("point").cast("int").alias("point"),
        (F.col("lo") + F.col("point") * (F.col("hi") - F.col("lo")) / F.lit(float(points - 1))).alias("x"),
        density.alias("density"),
        (density * F.col("n") * (F.col("hi") - F.col("lo")) / F.lit(float(bins))).alias("expected_count"))


def error_by_label_range(scored: DataFrame, split: str = "test", bins: int = 4,
                         include_max: bool = False) -> DataFrame:
    """MAE per model in ``bins`` equal-width label bins; bins are half-open unless ``include_max``.

    Edges are evenly spaced from the smallest to the largest label (the last
    edge is the largest label itself); labels compare to the edges exactly.
    """
    ev = evaluated(scored.filter(F.col("split") == split))
    ext = ev.groupBy("model").agg(F.min("label").alias("lo"), F.max("label").alias("hi"))
    step = (F.col("hi") - F.col("lo")) / F.lit(float(bins))
    edges = [F.col("lo") + F.lit(float(k)) * step for k in range(bins)] + [F.col("hi")]
    ext = saved_statistics(ext.select("model", *[e.alias(f"_e{k}") for k, e in enumerate(edges)]))
    lab = F.col("label")
    which = None
    for k in range(1, bins + 1):
        upper = (lab <= F.col(f"_e{k}")) if (include_max and k == bins) else (lab < F.col(f"_e{k}"))
        cond = (lab >= F.col(f"_e{k - 1}")) & upper
        which = F.when(cond, F.lit(k)) if which is None else which.when(cond, F.lit(k))
    binned = ev.join(ext, "model").withColumn("bin", which).filter(F.col("bin").isNotNull())
    stats = binned.groupBy("model", "bin").agg(F.count(F.lit(1)).alias("n"), F.avg(F.abs("e")).alias("mae"))
    grid = ext.select("model", F.inline(F.array(*[
        F.struct(F.lit(k).alias("bin"), F.col(f"_e{k - 1}").alias("edge_lo"), F.col(f"_e{k}").alias("edge_hi"))
        for k in range(1, bins + 1)])))
    label_text = F.concat_ws("-", F.bround("edge_lo", 0).cast("long").cast("string"),
                             F.bround("edge_hi", 0).cast("long").cast("string"))
    return grid.join(stats, ["model", "bin"], "left").select(
        "model", F.col("bin").cast("int").alias("bin"), "edge_lo", "edge_hi", label_text.alias("bin_label"),
        F.coalesce("n", F.lit(0)).cast("long").alias("n"), "mae")


def rank_models(metrics: DataFrame) -> DataFrame:
    """Add ``rank``: 1 for the highest r2, null r2 last, ties by model name (one row per model)."""
    w = Window.orderBy(F.col("r2").desc_nulls_last(), F.col("model"))
    return metrics.withColumn("rank", F.row_number().over(w).cast("int"))


def best_model(metrics_test: DataFrame) -> DataFrame:
    return metrics_test.orderBy(F.col("r2").desc_nulls_last(), F.col("model")).limit(1)


def worst_predictions(scored: DataFrame, best: DataFrame, k: int = 5, split: str = "test") -> DataFrame:
    """The ``k`` evaluated rows of the chosen model with the largest absolute error."""
    ev = evaluated(scored.filter(F.col("split") == split)).join(best.select("model"), "model", "left_semi")
    top = ev.withColumn("abs_error", F.abs("e")).orderBy(
        F.col("abs_error").desc(), F.col("unit"), F.col("cycle")).limit(k)
    w = Window.orderBy(F.col("abs_error").desc(), F.col("unit"), F.col("cycle"))
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "model", "unit", "cycle",
                      "label", "prediction", "abs_error")


def prediction_sample(scored: DataFrame, k: int = 100, split: str = "validation", seed=42) -> DataFrame:
    """A repeatable sample of ``k`` rows per model, ordered by a key hash.

    ``row_number() <= k`` lets Spark keep only the top ``k`` rows per model in
    each task before the shuffle, so a model with many rows costs no more
    than ``k`` rows per task.
    """
    rows = scored.filter(F.col("split") == split).withColumn("_u", key_uniform(seed, "unit", "cycle"))
    w = Window.partitionBy("model").orderBy("_u", "unit", "cycle")
    return rows.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= k).select(
        "model", F.col("rank").cast("int").alias("rank"), "unit", "cycle", "label", "prediction")


def actual_vs_predicted(scored: DataFrame) -> DataFrame:
    """One row per ``(unit, cycle)``: the label beside a map of every model's prediction."""
    return scored.groupBy("unit", "cycle").agg(
        F.min("split").alias("split"), F.min("label").alias("label"),
        F.map_from_entries(F.array_sort(F.collect_list(F.struct("model", "prediction")))).alias("predictions"))
