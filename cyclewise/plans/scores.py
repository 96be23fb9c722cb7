"""Jobs over stored model scores: metrics, coverage, residual analyses and leaderboards."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cyclewise.functions.bands import band_end, band_end_sql, band_start, band_start_sql
from cyclewise.operators import diagnostics as D
from cyclewise.session import new_run_dir
from cyclewise.sources.tables import read_table, write_table


def scored(spark: SparkSession, folder: str) -> DataFrame:
    return D.scored_rows(read_table(spark, folder, "model_scores"))


def model_metrics(spark: SparkSession, folder: str) -> DataFrame:
    return D.model_metrics(scored(spark, folder))


def score_coverage(spark: SparkSession, folder: str) -> DataFrame:
    return D.score_coverage(read_table(spark, folder, "model_scores"))


def residuals(spark: SparkSession, folder: str) -> DataFrame:
    return D.residuals(scored(spark, folder))


def label_extent(spark: SparkSession, folder: str) -> DataFrame:
    return D.label_extent(scored(spark, folder))


def residual_histogram(spark: SparkSession, folder: str, split: str = "test", bins: int = 30) -> DataFrame:
    return D.residual_histogram(scored(spark, folder), split, bins)


def residual_density(spark: SparkSession, folder: str) -> DataFrame:
    return D.residual_density(scored(spark, folder))


def error_by_label_range(spark: SparkSession, folder: str, include_max: bool = False) -> DataFrame:
    return D.error_by_label_range(scored(spark, folder), include_max=include_max)


def test_metrics(spark: SparkSession, folder: str) -> DataFrame:
    return model_metrics(spark, folder).filter(F.col("split") == "test")


def best_model(spark: SparkSession, folder: str) -> DataFrame:
    return D.best_model(test_metrics(spark, folder)).select("model", "r2", "rmse", "mae", "n")


def worst_predictions(spark: SparkSession, folder: str, k: int = 5) -> DataFrame:
    sc = scored(spark, folder)
    best = D.best_model(D.model_metrics(sc).filter(F.col("split") == "test"))
    return D.worst_predictions(sc, best, k)


def prediction_sample(spark: SparkSession, folder: str, k: int = 100) -> DataFrame:
    return D.prediction_sample(scored(spark, folder), k)


def actual_vs_predicted(spark: SparkSession, folder: str) -> DataFrame:
    return D.actual_vs_predicted(scored(spark, folder))


def append_results(spark: SparkSession, folder: str) -> DataFrame:
    """Store validation metrics as a results table, append test metrics by column name, return the table."""
    metrics = model_metrics(spark, folder)
    path = new_run_dir(spark, "results")
    stored = metrics.filter(F.col("split") == "validation").select("model", "split", "rmse", "mae", "r2")
    stored.write.mode("errorifexists").parquet(path)
    new_rows = metrics.filter(F.col("split") == "test").select("model", "split", "rmse", "mae", "r2", "n")
    existing = spark.read.parquet(path)
    appended = existing.unionByName(new_rows, allowMissingColumns=True)
    # Write only the new rows, with the union's columns, beside the stored ones.
    appended.filter(F.col("split") == "test").select(
        "model", "split", "rmse", "mae", "r2", "n").write.mode("append").parquet(path)
    return spark.read.option("mergeSchema", "true").parquet(path).select("model", "split", "rmse", "mae", "r2", "n")


def model_report(spark: SparkSession, folder: str) -> DataFrame:
    """Leaderboard of stored models on the test split, with each model's largest error; written as a table."""
    sc = scored(spark, folder)
    metrics = D.model_metrics(sc).filter(F.col("split") == "test")
    worst = D.evaluated(sc.filter(F.col("split") == "test")).groupBy("model").agg(
        F.max(F.abs("e")).alias("max_abs_error"))
    board = D.rank_models(metrics.join(worst, "model", "left")).select(
        "model", "rank", (F.col("rank") == 1).alias("is_best"), "n", "rmse", "mae", "r2", "max_abs_error")
    return write_table(board, new_run_dir(spark, "model_report"))


def rul_calibration(spark: SparkSession, folder: str) -> DataFrame:
    """Per stored model, split and true-remaining-life band: how far predictions sit above or below the truth.

    ``mean_error`` is the mean of ``prediction - label`` (positive: the model
    predicts more life than is left), ``over_share`` the share of predictions
    above the label. Rows with a null prediction are not evaluated. Bands are
    25 cycles wide; the last holds every label of 200 cycles or more.
    """
    rows = D.evaluated(scored(spark, folder)).withColumn("band_start", band_start(F.col("label")))
    err = F.col("prediction") - F.col("label")
    return (rows.groupBy("model", "split", "band_start")
            .agg(F.count(F.lit(1)).alias("n"), F.avg(err).alias("mean_error"), F.avg(F.abs(err)).alias("mean_abs_error"),
                 F.avg((F.col("prediction") > F.col("label")).cast("double")).alias("over_share"))
            .select("model", "split", "band_start", band_end(F.col("band_start")).alias("band_end"), "n",
                    "mean_error", "mean_abs_error", "over_share"))


# -- reference SQL -----------------------------------------------------------
# What the jobs above return, as SQL over the landed ``model_scores`` table.

SCORED_CTE = """scored AS (SELECT DISTINCT ON (model, unit, cycle) * FROM model_scores),
evaluated AS (SELECT *, label - prediction AS e FROM scored WHERE prediction IS NOT NULL)"""

METRICS_CTE = SCORED_CTE + """,
label_means AS (SELECT model, split, avg(label) AS lm FROM evaluated GROUP BY model, split),
metrics AS (
  SELECT s.model, s.split,
         count(s.prediction)::BIGINT AS n,
         count_if(s.prediction IS NULL)::BIGINT AS n_missing,
         avg((s.label - s.prediction) * (s.label - s.prediction)) AS mse,
         sqrt(avg((s.label - s.prediction) * (s.label - s.prediction))) AS rmse,
         avg(abs(s.label - s.prediction)) AS mae,
         1 - sum((s.label - s.prediction) * (s.label - s.prediction))
             / nullif(sum(CASE WHEN s.prediction IS NOT NULL THEN (s.label - m.lm) * (s.label - m.lm) END), 0)
           AS r2
  FROM scored s LEFT JOIN label_means m USING (model, split)
  GROUP BY s.model, s.split
)"""

MODEL_METRICS_SQL = f"WITH {METRICS_CTE} SELECT * FROM metrics"

SCORE_COVERAGE_SQL = f"""WITH {SCORED_CTE},
expected AS (SELECT count(*) AS k FROM (SELECT DISTINCT unit, cycle FROM scored)),
raw AS (SELECT model, count(*) AS raw_rows FROM model_scores GROUP BY model)
SELECT s.model, count(*)::BIGINT AS n_scored, (any_value(expected.k) - count(*))::BIGINT AS n_absent,
       count_if(s.prediction IS NULL)::BIGINT AS n_null, (any_value(raw.raw_rows) - count(*))::BIGINT AS n_repeat
FROM scored s JOIN raw USING (model), expected
GROUP BY s.model"""

RESIDUALS_SQL = f"""WITH {SCORED_CTE}
SELECT model, unit, cycle, split, label, prediction, label - prediction AS residual,
       abs(label - prediction) AS abs_error
FROM scored"""

LABEL_EXTENT_SQL = f"""WITH {SCORED_CTE}
SELECT model, min(label) AS min_label, max(label) AS max_label, min(prediction) AS min_prediction,
       max(prediction) AS max_prediction
FROM scored GROUP BY model"""

RESIDUAL_HISTOGRAM_SQL = f"""WITH {SCORED_CTE},
ev AS (SELECT * FROM evaluated WHERE split = 'test'),
rng AS (SELECT model, min(e) AS lo, max(e) AS hi, (max(e) - min(e)) / 30.0 AS w FROM ev GROUP BY model),
binned AS (
  SELECT ev.model,
         CASE WHEN r.hi = r.lo THEN 0 ELSE least(floor((ev.e - r.lo) / r.w), 29) END::INTEGER AS bin
  FROM ev JOIN rng r USING (model)
),
counts AS (SELECT model, bin, count(*) AS c FROM binned GROUP BY model, bin),
grid AS (SELECT model, lo, w, unnest(range(0, 30))::INTEGER AS bin FROM rng)
SELECT g.model, g.bin, g.lo + g.bin * g.w AS bin_lo, g.lo + g.bin * g.w + g.w AS bin_hi,
       coalesce(c.c, 0)::BIGINT AS count
FROM grid g LEFT JOIN counts c USING (model, bin)"""

RESIDUAL_DENSITY_SQL = f"""WITH {SCORED_CTE},
ev AS (SELECT * FROM evaluated WHERE split = 'test'),
st AS (
  SELECT model, min(e) AS lo, max(e) AS hi, count(*) AS n, stddev_samp(e) * pow(count(*)::DOUBLE, -0.2) AS h
  FROM ev GROUP BY model HAVING count(*) >= 2 AND stddev_samp(e) * pow(count(*)::DOUBLE, -0.2) > 0
),
grid AS (SELECT model, lo, hi, n, h, unnest(range(0, 200)) AS point FROM st),
sums AS (
  SELECT g.model, g.point,
         sum(exp(-0.5 * (((g.lo + g.point * ((g.hi - g.lo) / 199.0)) - ev.e) / g.h)
                      * (((g.lo + g.point * ((g.hi - g.lo) / 199.0)) - ev.e) / g.h))) AS ksum
  FROM grid g JOIN ev USING (model) GROUP BY g.model, g.point
)
SELECT s.model, s.point::INTEGER AS point, st.lo + s.point * (st.hi - st.lo) / 199.0 AS x,
       s.ksum / (st.n * st.h * sqrt(2 * pi())) AS density,
       s.ksum / (st.n * st.h * sqrt(2 * pi())) * st.n * (st.hi - st.lo) / 30.0 AS expected_count
FROM sums s JOIN st USING (model)"""

ERROR_BY_LABEL_RANGE_SQL = f"""WITH {SCORED_CTE},
ev AS (SELECT * FROM evaluated WHERE split = 'test'),
ext AS (SELECT model, min(label) AS lo, max(label) AS hi, (max(label) - min(label)) / 4.0 AS step
        FROM ev GROUP BY model),
bins AS (
  SELECT model, k AS bin, lo + (k - 1) * step AS edge_lo, CASE WHEN k = 4 THEN hi ELSE lo + k * step END AS edge_hi
  FROM ext, (SELECT unnest(range(1, 5)) AS k)
),
stats AS (
  SELECT b.model, b.bin, count(ev.e) AS n, avg(abs(ev.e)) AS mae
  FROM bins b JOIN ev ON ev.model = b.model AND ev.label >= b.edge_lo AND ev.label < b.edge_hi
  GROUP BY b.model, b.bin
)
SELECT b.model, b.bin::INTEGER AS bin, b.edge_lo, b.edge_hi,
       round_even(b.edge_lo, 0)::BIGINT::VARCHAR || '-' || round_even(b.edge_hi, 0)::BIGINT::VARCHAR AS bin_label,
       coalesce(s.n, 0)::BIGINT AS n, s.mae
FROM bins b LEFT JOIN stats s USING (model, bin)"""

BEST_MODEL_SQL = f"""WITH {METRICS_CTE}
SELECT model, r2, rmse, mae, n FROM metrics WHERE split = 'test' ORDER BY r2 DESC NULLS LAST, model LIMIT 1"""

WORST_PREDICTIONS_SQL = f"""WITH {METRICS_CTE},
best AS (SELECT model FROM metrics WHERE split = 'test' ORDER BY r2 DESC NULLS LAST, model LIMIT 1),
top AS (
  SELECT ev.model, ev.unit, ev.cycle, ev.label, ev.prediction, abs(ev.e) AS abs_error
  FROM evaluated ev JOIN best USING (model) WHERE ev.split = 'test'
  ORDER BY abs_error DESC, unit, cycle LIMIT 5
)
SELECT (row_number() OVER (ORDER BY abs_error DESC, unit, cycle))::INTEGER AS rank, model, unit, cycle, label,
       prediction, abs_error
FROM top"""

PREDICTION_SAMPLE_SQL = f"""WITH {SCORED_CTE},
ranked AS (
  SELECT model, unit, cycle, label, prediction,
         row_number() OVER (PARTITION BY model ORDER BY
           ('0x' || substr(md5(concat_ws(':', '42', unit, cycle)), 1, 8))::UBIGINT, unit, cycle) AS rank
  FROM scored WHERE split = 'validation'
)
SELECT model, rank::INTEGER AS rank, unit, cycle, label, prediction FROM ranked WHERE rank <= 100"""

ACTUAL_VS_PREDICTED_SQL = f"""WITH {SCORED_CTE}
SELECT unit, cycle, min(split) AS split, min(label) AS label,
       map_from_entries(list(struct_pack(k := model, v := prediction) ORDER BY model)) AS predictions
FROM scored GROUP BY unit, cycle"""

APPEND_RESULTS_SQL = f"""WITH {METRICS_CTE}
SELECT model, split, rmse, mae, r2, NULL::BIGINT AS n FROM metrics WHERE split = 'validation'
UNION ALL
SELECT model, split, rmse, mae, r2, n FROM metrics WHERE split = 'test'"""

MODEL_REPORT_SQL = f"""WITH {METRICS_CTE},
worst AS (SELECT model, max(abs(e)) AS max_abs_error FROM evaluated WHERE split = 'test' GROUP BY model),
ranked AS (
  SELECT m.model, (row_number() OVER (ORDER BY m.r2 DESC NULLS LAST, m.model))::INTEGER AS rank, m.n, m.rmse,
         m.mae, m.r2, w.max_abs_error
  FROM metrics m LEFT JOIN worst w USING (model) WHERE m.split = 'test'
)
SELECT model, rank, rank = 1 AS is_best, n, rmse, mae, r2, max_abs_error FROM ranked"""


RUL_CALIBRATION_SQL = f"""WITH {SCORED_CTE},
banded AS (SELECT model, split, label, prediction, {band_start_sql("label")} AS band_start FROM scored
           WHERE prediction IS NOT NULL)
SELECT model, split, band_start, {band_end_sql("band_start")} AS band_end,
       count(*) AS n, avg(prediction - label) AS mean_error, avg(abs(prediction - label)) AS mean_abs_error,
       avg(CASE WHEN prediction > label THEN 1.0 ELSE 0.0 END) AS over_share
FROM banded GROUP BY model, split, band_start"""
