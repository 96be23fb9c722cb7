"""Jobs over training logs: epoch curves, early-stop points, plateau schedules and run summaries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cyclewise.operators import history as H
from cyclewise.sources.tables import read_table


def clean(spark: SparkSession, folder: str) -> DataFrame:
    return H.clean_log(read_table(spark, folder, "fit_history"))


def training_history(spark: SparkSession, folder: str) -> DataFrame:
    return H.epoch_curves(clean(spark, folder))


def early_stop_point(spark: SparkSession, folder: str, patience: int = 10) -> DataFrame:
    return H.early_stop_points(clean(spark, folder), patience)


def plateau_schedule(spark: SparkSession, folder: str) -> DataFrame:
    return H.plateau_changes(clean(spark, folder))


def run_summary(spark: SparkSession, folder: str) -> DataFrame:
    return H.run_summaries(clean(spark, folder))


def model_history_compare(spark: SparkSession, folder: str) -> DataFrame:
    return H.compare_presets(H.early_stop_points(clean(spark, folder), 10))


# -- reference SQL -----------------------------------------------------------
# What the jobs above return, as SQL over the landed ``fit_history`` table.

CLEAN_CTE = """copies_once AS (SELECT DISTINCT ON (run_id, split, metric, logged_at) * FROM fit_history),
clean AS (
  SELECT run_id, epoch, split, metric, arg_max(model, logged_at) AS model, arg_max(value, logged_at) AS value,
         count(DISTINCT logged_at) > 1 AS relogged
  FROM copies_once GROUP BY run_id, epoch, split, metric
)"""

CURVES_SELECT = """SELECT run_id, epoch::INTEGER AS epoch, min(model) AS model,
       max(value) FILTER (WHERE split = 'train' AND metric = 'loss') AS train_loss,
       max(value) FILTER (WHERE split = 'validation' AND metric = 'loss') AS validation_loss,
       max(value) FILTER (WHERE split = 'train' AND metric = 'mae') AS train_mae,
       max(value) FILTER (WHERE split = 'validation' AND metric = 'mae') AS validation_mae,
       bool_or(relogged) AS restarted
FROM clean GROUP BY run_id, epoch"""

TRAINING_HISTORY_SQL = f"WITH {CLEAN_CTE} {CURVES_SELECT}"

STOP_CTE = CLEAN_CTE + """,
vl AS (SELECT run_id, model, epoch, value AS loss FROM clean WHERE split = 'validation' AND metric = 'loss'),
flagged AS (
  SELECT *, NOT isnan(loss) AND (prev_best IS NULL OR loss < prev_best) AS improves
  FROM (SELECT *, min(CASE WHEN isnan(loss) THEN NULL ELSE loss END) OVER (
          PARTITION BY run_id ORDER BY epoch ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prev_best
        FROM vl)
),
marked AS (
  SELECT *, coalesce(max(CASE WHEN improves THEN epoch END) OVER (
           PARTITION BY run_id ORDER BY epoch ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), 0) AS last_imp
  FROM flagged
),
runs AS (
  SELECT run_id, min(model) AS model, max(epoch) AS last_epoch,
         coalesce(min(CASE WHEN epoch - last_imp >= {patience} THEN epoch END), max(epoch)) AS stop_epoch
  FROM marked GROUP BY run_id
),
best AS (
  SELECT m.run_id, max(m.epoch) AS best_epoch, arg_max(m.loss, m.epoch) AS best_loss
  FROM marked m JOIN runs r USING (run_id) WHERE m.improves AND m.epoch <= r.stop_epoch GROUP BY m.run_id
),
stops AS (
  SELECT r.run_id, r.model, r.last_epoch::INTEGER AS last_epoch, r.stop_epoch::INTEGER AS stop_epoch,
         b.best_epoch::INTEGER AS best_epoch, b.best_loss
  FROM runs r LEFT JOIN best b USING (run_id)
)"""

EARLY_STOP_POINT_SQL = f"WITH {STOP_CTE.replace('{patience}', '10')} SELECT * FROM stops"

MODEL_HISTORY_COMPARE_SQL = f"""WITH {STOP_CTE.replace('{patience}', '10')}
SELECT model, count(*)::BIGINT AS runs, avg(best_loss) AS mean_best_loss, min(best_loss) AS min_best_loss,
       avg(best_epoch) FILTER (WHERE best_loss IS NOT NULL) AS mean_best_epoch
FROM stops GROUP BY model"""

RUN_SUMMARY_SQL = f"""WITH {CLEAN_CTE},
curves AS ({CURVES_SELECT}),
per AS (
  SELECT run_id, min(model) AS model, count(*)::INTEGER AS epochs, max(epoch)::INTEGER AS last_epoch,
         max(restarted::INTEGER)::INTEGER AS restarts,
         arg_max(train_loss, epoch) AS final_train_loss, arg_max(validation_loss, epoch) AS final_validation_loss,
         min(CASE WHEN isnan(validation_loss) THEN NULL ELSE validation_loss END) AS min_validation_loss
  FROM curves GROUP BY run_id
),
nan_runs AS (SELECT run_id, bool_or(isnan(value)) AS diverged FROM clean GROUP BY run_id)
SELECT p.*, n.diverged FROM per p JOIN nan_runs n USING (run_id)"""
