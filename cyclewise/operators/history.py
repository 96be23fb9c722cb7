"""Training histories: per-epoch curves, early stopping and learning-rate plateaus.

A history is a long table ``run_id, model, epoch, split, metric, value,
logged_at``. Runs restarted after a stop re-log a tail of epochs; the clean
log keeps, per ``(run_id, epoch, split, metric)``, the row logged last, with
exact repeats counted once.

Rules that walk a run's epochs in order (early stopping, plateau halving) are
evaluated per run; a run holds at most its epoch limit of rows, so a group is
bounded by the training configuration, not by the data size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

HISTORY_KEYS = ["run_id", "epoch", "split", "metric"]


def clean_log(history: DataFrame) -> DataFrame:
    """One row per ``(run_id, epoch, split, metric)``: the latest logged value, and ``relogged``."""
    copies_once = history.dropDuplicates(["run_id", "split", "metric", "logged_at"])
    return copies_once.groupBy(*HISTORY_KEYS).agg(
        F.max_by(F.struct("value", "model"), "logged_at").alias("_w"),
        (F.count_distinct("logged_at") > 1).alias("relogged"),
    ).select(*HISTORY_KEYS, F.col("_w.model").alias("model"), F.col("_w.value").alias("value"), "relogged")


def _pick(split: str, metric: str):
    return F.max(F.when((F.col("split") == split) & (F.col("metric") == metric), F.col("value")))


def epoch_curves(clean: DataFrame) -> DataFrame:
    """One row per run and epoch with train / validation loss and MAE, and ``restarted``."""
    return clean.groupBy("run_id", "epoch").agg(
        F.min("model").alias("model"),
        _pick("train", "loss").alias("train_loss"),
        _pick("validation", "loss").alias("validation_loss"),
        _pick("train", "mae").alias("train_mae"),
        _pick("validation", "mae").alias("validation_mae"),
        F.bool_or("relogged").alias("restarted"),
    ).select("run_id", F.col("epoch").cast("int").alias("epoch"), "model", "train_loss", "validation_loss",
             "train_mae", "validation_mae", "restarted")


def validation_losses(clean: DataFrame) -> DataFrame:
    return clean.filter((F.col("split") == "validation") & (F.col("metric") == "loss")).select(
        "run_id", "model", "epoch", F.col("value").alias("loss"))


def early_stop_points(clean: DataFrame, patience: int = 10) -> DataFrame:
    """Per run: where early stopping with ``patience`` stops and which epoch it keeps.

    An epoch improves when its loss is strictly below every earlier loss (NaN
    never improves). Stopping happens at the first epoch ``patience`` epochs
    after the latest improvement (counting from before epoch 1 when none has
    improved yet), or at the last logged epoch.
    """
    vl = validation_losses(clean)
    run = Window.partitionBy("run_id").orderBy("epoch")
    before = run.rowsBetween(Window.unboundedPreceding, -1)
    upto = run.rowsBetween(Window.unboundedPreceding, 0)
    ok = F.when(~F.isnan("loss"), F.col("loss"))
    prev_best = F.min(ok).over(before)
    improves = ok.isNotNull() & (prev_best.isNull() | (F.col("loss") < prev_best))
    flagged = vl.withColumn("improves", improves)
    flagged = flagged.withColumn("_last_imp", F.coalesce(
        F.max(F.when(F.col("improves"), F.col("epoch"))).over(upto), F.lit(0)))
    per_run = flagged.groupBy("run_id").agg(
        F.min("model").alias("model"),
        F.max("epoch").alias("last_epoch"),
        F.min(F.when(F.col("epoch") - F.col("_last_imp") >= F.lit(patience), F.col("epoch"))).alias("_stop"),
    ).withColumn("stop_epoch", F.coalesce("_stop", "last_epoch"))
    best = flagged.join(per_run.select("run_id", "stop_epoch"), "run_id").filter(
        F.col("improves") & (F.col("epoch") <= F.col("stop_epoch"))).groupBy("run_id").agg(
        F.max_by("loss", "epoch").alias("best_loss"), F.max("epoch").alias("best_epoch"))
    return per_run.join(best, "run_id", "left").select(
        "run_id", "model", F.col("last_epoch").cast("int").alias("last_epoch"),
        F.col("stop_epoch").cast("int").alias("stop_epoch"), F.col("best_epoch").cast("int").alias("best_epoch"),
        "best_loss")


def plateau_changes(clean: DataFrame, patience: int = 5, factor: float = 0.5, start_rate: float = 0.001,
                    min_delta: float = 1e-4) -> DataFrame:
    """Epochs at which a plateau rule multiplies the learning rate by ``factor``, with the new rate.

    The rule carries state from epoch to epoch (best loss, epochs waited,
    current rate), so it is a fold over each run's epochs in order, written
    with Spark's ``aggregate`` higher-order function.
    """
    vl = validation_losses(clean)
    epochs = vl.groupBy("run_id").agg(F.array_sort(F.collect_list(F.struct("epoch", "loss"))).alias("_e"))
    init = F.struct(F.lit(float("inf")).alias("best"), F.lit(0).alias("wait"), F.lit(float(start_rate)).alias("lr"),
                    F.array().cast("array<struct<epoch:int,learning_rate:double>>").alias("changes"))

    def step(acc, x):
        loss = x["loss"]
        better = ~F.isnan(loss) & (loss < acc["best"] - F.lit(min_delta))
        wait = F.when(better, F.lit(0)).otherwise(acc["wait"] + 1)
        hit = ~better & (wait >= F.lit(patience))
        new_lr = F.when(hit, acc["lr"] * F.lit(factor)).otherwise(acc["lr"])
        change = F.struct(x["epoch"].cast("int").alias("epoch"), new_lr.alias("learning_rate"))
        return F.struct(
            F.when(better, loss).otherwise(acc["best"]).alias("best"),
            F.when(hit, F.lit(0)).otherwise(wait).alias("wait"),
            new_lr.alias("lr"),
            F.when(hit, F.concat(acc["changes"], F.array(change))).otherwise(acc["changes"]).alias("changes"),
        )

    folded = epochs.select("run_id", F.aggregate("_e", init, step).alias("_s"))
    return folded.select("run_id", F.inline("_s.changes")).select(
        "run_id", F.col("epoch").cast("int").alias("epoch"), "learning_rate")


def run_summaries(clean: DataFrame) -> DataFrame:
    """Per run: epochs logged, restarts, final and best losses and whether any value is NaN."""
    curves = epoch_curves(clean)
    vl_ok = F.when(~F.isnan("validation_loss"), F.col("validation_loss"))
    per = curves.groupBy("run_id").agg(
        F.min("model").alias("model"),
        F.count(F.lit(1)).cast("int").alias("epochs"),
        F.max("epoch").cast("int").alias("last_epoch"),
        F.max(F.col("restarted").cast("int")).cast("int").alias("restarts"),
        F.max_by("train_loss", "epoch").alias("final_train_loss"),
        F.max_by("validation_loss", "epoch").alias("final_validation_loss"),
        F.min(vl_ok).alias("min_validation_loss"),
    )
    nan_runs = clean.groupBy("run_id").agg(F.bool_or(F.isnan("value")).alias("diverged"))
    return per.join(nan_runs, "run_id").select(
        "run_id", "model", "epochs", "last_epoch", "restarts", "final_train_loss", "final_validation_loss",
        "min_validation_loss", "diverged")


def compare_presets(stops: DataFrame) -> DataFrame:
    """Per model preset: run count and mean / smallest best loss and mean best epoch."""
    has = F.col("best_loss").isNotNull()
    return stops.groupBy("model").agg(
        F.count(F.lit(1)).alias("runs"),
        F.avg(F.when(has, F.col("best_loss"))).alias("mean_best_loss"),
        F.min(F.when(has, F.col("best_loss"))).alias("min_best_loss"),
        F.avg(F.when(has, F.col("best_epoch"))).alias("mean_best_epoch"),
    )
