"""Jobs over life-value series: cleaning, windows, scaling and the forecasting dataset."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cyclewise.operators import scaling, splits
from cyclewise.operators.windows import enriched_windows as build_enriched
from cyclewise.operators.windows import series_windows as build_windows
from cyclewise.session import checkpointed, new_run_dir
from cyclewise.sources.series import clean_series, read_series_text, text_lines
from cyclewise.sources.tables import read_table, write_table

WINDOW_KEYS = ["series_id", "pos"]


def clean_life_series(spark: SparkSession, folder: str) -> DataFrame:
    return clean_series(read_table(spark, folder, "life_series"))


def ingest_series_text(spark: SparkSession, files: str, names: DataFrame) -> DataFrame:
    """Read series from text files and write them as a table, with the lines that hold no number in a table beside it."""
    run = new_run_dir(spark, "series_text")
    text_lines(spark, files).where("value is null and line != ''").select("file", "line").write.parquet(f"{run}/rejected")
    return write_table(read_series_text(spark, files, names), f"{run}/series")


def series_windows(spark: SparkSession, folder: str, length: int = 10) -> DataFrame:
    return build_windows(clean_life_series(spark, folder), length)


def enriched_windows(spark: SparkSession, folder: str, length: int = 15) -> DataFrame:
    return build_enriched(clean_life_series(spark, folder), length)


def minmax_pooled(spark: SparkSession, folder: str, length: int = 10) -> DataFrame:
    w = checkpointed(series_windows(spark, folder, length))
    lo, hi = scaling.fit_pooled_minmax(w)
    return w.select("series_id", "pos", F.transform("x", lambda v: scaling.pooled_minmax(lo, hi, v)).alias("x"),
                    scaling.pooled_minmax(lo, hi, F.col("label")).alias("label"))


def standard_scale_windows(spark: SparkSession, folder: str, length: int = 10) -> DataFrame:
    w = checkpointed(series_windows(spark, folder, length))
    means, sds = scaling.fit_positional_standard(w, length)
    return w.select("series_id", "pos", scaling.positional_standard(F.col("x"), means, sds).alias("x"), "label")


def three_way_split(spark: SparkSession, folder: str) -> DataFrame:
    return splits.three_way_split(enriched_windows(spark, folder), WINDOW_KEYS)


def series_dataset(spark: SparkSession, folder: str, length: int = 15, write: bool = True,
                   run: str | None = None) -> DataFrame:
    """Enriched windows with a 60/20/20 split, inputs and target standardised on training windows.

    Writes both scalers and the dataset when ``write`` is set, under ``run``
    or a new run folder.
    """
    w = checkpointed(enriched_windows(spark, folder, length))
    sides = splits.three_way_split(w, WINDOW_KEYS)
    data = checkpointed(w.join(sides.select(*WINDOW_KEYS, "split"), WINDOW_KEYS))
    train = data.filter(F.col("split") == "train")
    width = length + 8
    means, sds = scaling.fit_positional_standard(train, width)
    target = scaling.fit_standard(train, ["label"])
    out = data.select(
        "series_id", "pos", "split", scaling.positional_standard(F.col("x"), means, sds).alias("x"), "label",
        target.scaled("label").alias("label_scaled"))
    if not write:
        return out
    run = run or new_run_dir(spark, "series_dataset")
    x_stats = spark.createDataFrame(
        [(f"x{j + 1}", float(means[j]), float(sds[j]), None) for j in range(width)], scaling.STATS_SCHEMA)
    x_stats.coalesce(1).write.mode("errorifexists").parquet(f"{run}/input_scaler")
    target.save(spark, f"{run}/target_scaler")
    return write_table(out, f"{run}/dataset", partition_by=["split"]).select(
        "series_id", "pos", "split", "x", "label", "label_scaled")


# -- reference SQL -----------------------------------------------------------
# What the jobs above return, as SQL over the landed ``life_series`` table.

CLEAN_CTE = """clean AS (
  SELECT series_id, pos, value, row_number() OVER (PARTITION BY series_id ORDER BY pos) AS rank,
         count(*) OVER (PARTITION BY series_id) AS n
  FROM (SELECT DISTINCT ON (series_id, pos) series_id, pos, value FROM life_series)
)"""

CLEAN_LIFE_SERIES_SQL = f"WITH {CLEAN_CTE} SELECT series_id, pos, value, rank, n FROM clean"


def _windows_cte(length: int) -> str:
    frame = f"PARTITION BY series_id ORDER BY pos ROWS BETWEEN {length} PRECEDING AND 1 PRECEDING"
    return CLEAN_CTE + f""",
framed AS (
  SELECT series_id, pos, value, list(value) OVER ({frame}) AS x, count(*) OVER ({frame}) AS rows_in,
         count(value) OVER ({frame}) AS values_in
  FROM clean
),
windows AS (
  SELECT series_id, pos, x, value AS label FROM framed
  WHERE rows_in = {length} AND values_in = {length} AND value IS NOT NULL
)"""


SERIES_WINDOWS_SQL = f"WITH {_windows_cte(10)} SELECT series_id, pos, x, label FROM windows"

THREE_WAY_SPLIT_SQL = f"""WITH {_windows_cte(15)},
hashed AS (
  SELECT series_id, pos,
         ('0x' || substr(md5(concat_ws(':', '42', series_id, pos)), 1, 8))::UBIGINT / 4294967296.0 AS u
  FROM windows
),
ranked AS (SELECT *, row_number() OVER (ORDER BY u, series_id, pos) AS r, count(*) OVER () AS n FROM hashed)
SELECT series_id, pos, u,
       CASE WHEN r <= ceil(0.5 * ceil(0.4 * n)) THEN 'test' WHEN r <= ceil(0.4 * n) THEN 'validation'
            ELSE 'train' END AS split
FROM ranked"""
