"""Jobs over landed engine readings: curation, labels, profiles, splits and scaling."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cyclewise.columns import MEASUREMENTS, PRUNED_SENSORS
from cyclewise.functions.bands import band_end, band_end_sql, band_start, band_start_sql
from cyclewise.operators import profiling, splits
from cyclewise.operators.curate import curate_columns, curate_readings
from cyclewise.operators.labels import label_rul, unit_lifetime
from cyclewise.operators.ordering import global_rank, rank_within
from cyclewise.operators.scaling import fit_minmax, fit_standard
from cyclewise.session import checkpointed, new_run_dir
from cyclewise.sources.tables import read_table, write_table

TEST_BENCH_UNIT = 6950000017


def curated(spark: SparkSession, folder: str, columns: list[str] | None = None) -> DataFrame:
    """Curated readings: one current row per ``(unit, cycle)``, all columns or ``unit, cycle`` and ``columns``."""
    landed = read_table(spark, folder, "engine_cycles")
    return curate_readings(landed) if columns is None else curate_columns(landed, columns)


def labelled(spark: SparkSession, folder: str, columns: list[str] | None = None) -> DataFrame:
    """Curated readings with ``rul``, in the labelled-table column order (or only ``columns`` beside the keys).

    Curation keeps every cycle of an engine, so last cycles come straight from the landed rows.
    """
    labels = label_rul(curated(spark, folder, columns), source=read_table(spark, folder, "engine_cycles"))
    return labels.select("unit", "cycle", "rul", *(columns or ["fleet", *MEASUREMENTS]))


def engine_sides(spark: SparkSession, folder: str) -> DataFrame:
    """``unit, u, split, n_rows``: a fifth of the engines held out as test."""
    return splits.group_split(read_table(spark, folder, "engine_cycles").select("unit", "cycle").distinct())


def labelled_with_split(spark: SparkSession, folder: str) -> DataFrame:
    lab = labelled(spark, folder)
    return splits.with_side(lab, engine_sides(spark, folder), "unit")


# -- queries -----------------------------------------------------------------

def curated_readings(spark: SparkSession, folder: str) -> DataFrame:
    """Write and return the curated readings table keyed by unit and cycle."""
    out = new_run_dir(spark, "curated_readings")
    return write_table(curated(spark, folder).sortWithinPartitions("unit", "cycle"), out)


def reading_quality(spark: SparkSession, folder: str) -> DataFrame:
    return profiling.quality_by_fleet(curated(spark, folder))


def null_columns(spark: SparkSession, folder: str) -> DataFrame:
    return profiling.null_profile(curated(spark, folder))


def preview_readings(spark: SparkSession, folder: str, n: int = 5) -> DataFrame:
    cur = curated(spark, folder)
    return cur.orderBy("unit", "cycle").limit(n).select("unit", "cycle", "fleet", *MEASUREMENTS)


def unit_lifetimes(spark: SparkSession, folder: str) -> DataFrame:
    return unit_lifetime(curated(spark, folder, ["fleet"])).select("unit", "fleet", "min_cycle", "max_cycle", "n_rows")


def fleet_life_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Lifetimes of failed engines by fleet: count, mean, spread and quartiles. An engine counts in its last reading's fleet."""
    last = curated(spark, folder, ["fleet"]).where(F.col("unit") != TEST_BENCH_UNIT).groupBy("unit").agg(
        F.max(F.struct("cycle", "fleet")).alias("last"))
    life = F.col("last.cycle")
    return last.groupBy(F.col("last.fleet").alias("fleet")).agg(
        F.count("*").alias("n_failed"), F.avg(life).alias("mean_life"), F.stddev_pop(life).alias("sd_life"),
        *[F.percentile(life, q / 100).alias(f"p{q}") for q in (25, 50, 75)])


def labelled_readings(spark: SparkSession, folder: str) -> DataFrame:
    """Write and return the labelled readings table."""
    out = new_run_dir(spark, "labelled_readings")
    return write_table(labelled(spark, folder), out)


def feature_columns(spark: SparkSession, folder: str) -> DataFrame:
    return profiling.feature_sets(labelled(spark, folder))


def low_variance_columns(spark: SparkSession, folder: str, threshold: float = 0.0) -> DataFrame:
    return profiling.variance_profile(curated(spark, folder), threshold=threshold)


def unit_history(spark: SparkSession, folder: str, unit: int = TEST_BENCH_UNIT) -> DataFrame:
    lab = labelled(spark, folder).filter(F.col("unit") == F.lit(unit))
    return lab.orderBy("cycle").select("cycle", "rul", *MEASUREMENTS)


def holdout_rows(spark: SparkSession, folder: str) -> DataFrame:
    return splits.holdout_split(labelled(spark, folder), ["unit", "cycle"])


def engine_split(spark: SparkSession, folder: str) -> DataFrame:
    return engine_sides(spark, folder)


def tail_validation_split(spark: SparkSession, folder: str, length: int = 20) -> DataFrame:
    """Label rows of 20-step windows of training engines; the last fifth in (unit, cycle) order validates."""
    cur = curated(spark, folder).select("unit", "cycle")
    train_units = engine_sides(spark, folder).filter(F.col("split") == "train").select("unit")
    rows = cur.join(train_units, "unit", "left_semi")
    ranked, _ = global_rank(rows, ["unit", "cycle"], rank_col="_g")
    windows = rank_within(ranked, ["unit"], "_g").filter(F.col("rn") > length).select("unit", "cycle")
    return splits.tail_split(windows, ["unit", "cycle"])


def kfold_rows(spark: SparkSession, folder: str, folds: int = 3) -> DataFrame:
    train = holdout_rows(spark, folder).filter(F.col("split") == "train").select("unit", "cycle")
    return splits.kfold_assign(train, ["unit", "cycle"], folds)


def minmax_scaled(spark: SparkSession, folder: str) -> DataFrame:
    lab = labelled(spark, folder)
    scaler = fit_minmax(lab, MEASUREMENTS)
    return scaler.transform(lab).select("unit", "cycle", "rul", *MEASUREMENTS)


def standardised_from_train(spark: SparkSession, folder: str) -> DataFrame:
    lab = labelled_with_split(spark, folder).select("unit", "cycle", "split", "rul", *PRUNED_SENSORS)
    lab = checkpointed(lab)
    scaler = fit_standard(lab.filter(F.col("split") == "train"), PRUNED_SENSORS)
    return scaler.transform(lab)


def saved_scaler(spark: SparkSession, folder: str) -> DataFrame:
    """Fit the pruned-sensor and label scaler on training engines, write it, and return it read back."""
    lab = labelled_with_split(spark, folder).filter(F.col("split") == "train")
    lab = lab.withColumn("rul", F.col("rul").cast("double"))
    scaler = fit_standard(lab, PRUNED_SENSORS + ["rul"])
    path = new_run_dir(spark, "scaler")
    scaler.save(spark, path)
    return spark.read.parquet(path)


def scaled_target(spark: SparkSession, folder: str) -> DataFrame:
    lab = checkpointed(labelled_with_split(spark, folder).select("unit", "cycle", "split", "rul"))
    scaler = fit_standard(lab.filter(F.col("split") == "train").withColumn("rul", F.col("rul").cast("double")),
                          ["rul"])
    return lab.withColumn("rul_scaled", scaler.scaled("rul", F.col("rul").cast("double")))


def training_table(spark: SparkSession, folder: str) -> DataFrame:
    """Labelled readings with the engine split, min-max scaled with statistics of training engines.

    Writes the training table and the scaler statistics used.
    """
    lab = labelled_with_split(spark, folder).select("unit", "cycle", "split", "rul", *MEASUREMENTS)
    lab = checkpointed(lab)
    scaler = fit_minmax(lab.filter(F.col("split") == "train"), MEASUREMENTS)
    run = new_run_dir(spark, "training_table")
    scaler.save(spark, f"{run}/scaler")
    return write_table(scaler.transform(lab), f"{run}/table")


def sensor_drift_by_fleet(spark: SparkSession, folder: str) -> DataFrame:
    """Per fleet, remaining-life band and pruned sensor: the mean reading, to compare degradation signatures.

    Means skip missing and NaN readings (``n`` counts the readings used); a
    sensor a fleet never reports has a null mean. Bands are 25 cycles of
    remaining life wide; the last holds every reading with 200 or more left.
    One grouped aggregate with partial aggregation, then one row per sensor.
    """
    lab = labelled(spark, folder, ["fleet", *PRUNED_SENSORS]).withColumn("band_start", band_start(F.col("rul")))
    aggs = []
    for s in PRUNED_SENSORS:
        v = F.when(~F.isnan(F.col(s)), F.col(s))
        aggs += [F.count(v).alias(f"n_{s}"), F.avg(v).alias(f"mean_{s}")]
    per_band = lab.groupBy("fleet", "band_start").agg(*aggs)
    entries = F.array(*[F.struct(F.lit(s).alias("sensor"), F.col(f"n_{s}").alias("n"), F.col(f"mean_{s}").alias("mean"))
                        for s in PRUNED_SENSORS])
    return per_band.select("fleet", "band_start", band_end(F.col("band_start")).alias("band_end"),
                           F.inline(entries))


# -- reference SQL -----------------------------------------------------------
# Plain SQL statements of what the jobs above return, over the landed tables
# registered as views under their own names. Tests run them in DuckDB and
# compare their rows with the Spark jobs.

MEASUREMENT_LIST = ", ".join(MEASUREMENTS)

CURATED_CTE = f"""curated AS (
  SELECT unit, cycle, upper(trim(fleet)) AS fleet, reading_id, recorded_at, ingested_at,
         {MEASUREMENT_LIST}, source_file
  FROM engine_cycles
  QUALIFY row_number() OVER (PARTITION BY unit, cycle ORDER BY ingested_at DESC, reading_id DESC) = 1
)"""

LABELLED_CTE = CURATED_CTE + f""",
labelled AS (
  SELECT unit, cycle, max(cycle) OVER (PARTITION BY unit) - cycle AS rul, fleet, {MEASUREMENT_LIST}
  FROM curated
)"""

SIDES_CTE = LABELLED_CTE + """,
units AS (
  SELECT unit, count(*) AS n_rows,
         ('0x' || substr(md5(concat_ws(':', '42', unit)), 1, 8))::UBIGINT / 4294967296.0 AS u
  FROM curated GROUP BY unit
),
sides AS (
  SELECT unit, u, n_rows,
         CASE WHEN row_number() OVER (ORDER BY u, unit) <= ceil(0.2 * count(*) OVER ()) THEN 'test' ELSE 'train' END
           AS split
  FROM units
)"""

CURATED_READINGS_SQL = f"WITH {CURATED_CTE} SELECT * FROM curated"

READING_QUALITY_SQL = f"""WITH {CURATED_CTE},
cells AS (
  SELECT fleet, column_name, value
  FROM curated UNPIVOT INCLUDE NULLS (value FOR column_name IN ({MEASUREMENT_LIST}))
)
SELECT fleet, column_name, count(*)::BIGINT AS rows,
       count_if(value IS NULL)::BIGINT AS nulls, count_if(coalesce(isnan(value), false))::BIGINT AS nans
FROM cells GROUP BY fleet, column_name"""

DROP_NULL_COLUMNS_SQL = f"""WITH {CURATED_CTE},
cells AS (
  SELECT column_name, value
  FROM curated UNPIVOT INCLUDE NULLS (value FOR column_name IN ({MEASUREMENT_LIST}))
),
positions AS (SELECT * FROM (VALUES {", ".join(f"('{c}', {i + 1})" for i, c in enumerate(MEASUREMENTS))})
              AS t(column_name, position))
SELECT c.column_name, p.position::INTEGER AS position,
       count_if(value IS NULL OR isnan(value))::BIGINT AS missing,
       count_if(value IS NULL OR isnan(value)) = 0 AS kept
FROM cells c JOIN positions p USING (column_name)
GROUP BY c.column_name, p.position"""

DROP_LOW_VARIANCE_SQL = f"""WITH {CURATED_CTE},
cells AS (
  SELECT column_name, CASE WHEN isnan(value) THEN NULL ELSE value END AS v
  FROM curated UNPIVOT INCLUDE NULLS (value FOR column_name IN ({MEASUREMENT_LIST}))
)
SELECT column_name, count(v)::BIGINT AS n, var_pop(v) AS variance, coalesce(var_pop(v) > 0, false) AS kept
FROM cells GROUP BY column_name"""

PREVIEW_READINGS_SQL = f"""WITH {CURATED_CTE}
SELECT unit, cycle, fleet, {MEASUREMENT_LIST} FROM curated ORDER BY unit, cycle LIMIT 5"""

UNIT_LIFETIME_SQL = f"""WITH {CURATED_CTE}
SELECT unit, arg_max(fleet, cycle) AS fleet, min(cycle) AS min_cycle, max(cycle) AS max_cycle,
       count(*)::BIGINT AS n_rows
FROM curated GROUP BY unit"""

LABEL_RUL_SQL = f"WITH {LABELLED_CTE} SELECT * FROM labelled"

UNIT_HISTORY_SQL = f"""WITH {LABELLED_CTE}
SELECT cycle, rul, {MEASUREMENT_LIST} FROM labelled WHERE unit = {TEST_BENCH_UNIT} ORDER BY cycle"""

HOLDOUT_SPLIT_SQL = f"""WITH {LABELLED_CTE},
hashed AS (
  SELECT unit, cycle,
         ('0x' || substr(md5(concat_ws(':', '42', unit, cycle)), 1, 8))::UBIGINT / 4294967296.0 AS u
  FROM labelled
)
SELECT unit, cycle, u,
       CASE WHEN row_number() OVER (ORDER BY u, unit, cycle) <= ceil(0.2 * count(*) OVER ()) THEN 'test'
            ELSE 'train' END AS split
FROM hashed"""

GROUP_SPLIT_SQL = f"WITH {SIDES_CTE} SELECT unit, u, split, n_rows FROM sides"

TAIL_SPLIT_SQL = f"""WITH {SIDES_CTE},
numbered AS (
  SELECT c.unit, c.cycle, row_number() OVER (PARTITION BY c.unit ORDER BY c.cycle) AS rn
  FROM curated c JOIN sides s ON c.unit = s.unit AND s.split = 'train'
),
windows AS (SELECT unit, cycle FROM numbered WHERE rn > 20)
SELECT unit, cycle,
       CASE WHEN row_number() OVER (ORDER BY unit, cycle) <= floor(0.8 * count(*) OVER ()) THEN 'fit'
            ELSE 'validation' END AS split
FROM windows"""

KFOLD_ASSIGN_SQL = f"""WITH held AS ({HOLDOUT_SPLIT_SQL}),
train AS (
  SELECT unit, cycle,
         ('0x' || substr(md5(concat_ws(':', 'fold:42', unit, cycle)), 1, 8))::UBIGINT AS h
  FROM held WHERE split = 'train'
)
SELECT unit, cycle, ((row_number() OVER (ORDER BY h, unit, cycle) - 1) % 3)::INTEGER AS fold FROM train"""


def _minmax_expr(c: str, stats: str) -> str:
    return (f"CASE WHEN {c} IS NULL THEN NULL WHEN isnan({c}) THEN {c} "
            f"WHEN {stats}.hi_{c} = {stats}.lo_{c} THEN 0.0 "
            f"ELSE ({c} - {stats}.lo_{c}) / ({stats}.hi_{c} - {stats}.lo_{c}) END AS {c}")


def _valid(c: str) -> str:
    return f"CASE WHEN isnan({c}) THEN NULL ELSE {c} END"


MINMAX_SCALE_SQL = f"""WITH {LABELLED_CTE},
stats AS (SELECT {", ".join(f"min({_valid(c)}) AS lo_{c}, max({_valid(c)}) AS hi_{c}" for c in MEASUREMENTS)}
          FROM labelled)
SELECT unit, cycle, rul, {", ".join(_minmax_expr(c, "stats") for c in MEASUREMENTS)}
FROM labelled, stats"""

PREPARE_TRAINING_TABLE_SQL = f"""WITH {SIDES_CTE},
rows AS (SELECT l.*, s.split FROM labelled l JOIN sides s USING (unit)),
stats AS (SELECT {", ".join(f"min({_valid(c)}) AS lo_{c}, max({_valid(c)}) AS hi_{c}" for c in MEASUREMENTS)}
          FROM rows WHERE split = 'train')
SELECT unit, cycle, split, rul, {", ".join(_minmax_expr(c, "stats") for c in MEASUREMENTS)}
FROM rows, stats"""


def _standard_expr(c: str) -> str:
    return (f"CASE WHEN {c} IS NULL THEN NULL WHEN isnan({c}) THEN {c} "
            f"ELSE ({c} - m_{c}) / CASE WHEN coalesce(s_{c}, 0) = 0 THEN 1.0 ELSE s_{c} END END AS {c}")


SCALE_FROM_TRAIN_SQL = f"""WITH {SIDES_CTE},
rows AS (SELECT l.*, s.split FROM labelled l JOIN sides s USING (unit)),
stats AS (SELECT {", ".join(f"avg({_valid(c)}) AS m_{c}, stddev_pop({_valid(c)}) AS s_{c}" for c in PRUNED_SENSORS)}
          FROM rows WHERE split = 'train')
SELECT unit, cycle, split, rul, {", ".join(_standard_expr(c) for c in PRUNED_SENSORS)}
FROM rows, stats"""

SAVE_SCALER_SQL = f"""WITH {SIDES_CTE},
rows AS (SELECT l.*, l.rul::DOUBLE AS rul_d FROM labelled l JOIN sides s USING (unit) WHERE s.split = 'train'),
cells AS (
  SELECT column_name, CASE WHEN isnan(value) THEN NULL ELSE value END AS v
  FROM (SELECT {", ".join(PRUNED_SENSORS)}, rul_d AS rul FROM rows)
  UNPIVOT INCLUDE NULLS (value FOR column_name IN ({", ".join(PRUNED_SENSORS)}, rul))
)
SELECT column_name, avg(v) AS "offset",
       CASE WHEN coalesce(stddev_pop(v), 0) = 0 THEN 1.0 ELSE stddev_pop(v) END AS scale, count(v)::BIGINT AS n
FROM cells GROUP BY column_name"""

SCALE_TARGET_SQL = f"""WITH {SIDES_CTE},
rows AS (SELECT l.unit, l.cycle, s.split, l.rul FROM labelled l JOIN sides s USING (unit)),
stats AS (SELECT avg(rul::DOUBLE) AS m, stddev_pop(rul::DOUBLE) AS s FROM rows WHERE split = 'train')
SELECT unit, cycle, split, rul, (rul - m) / CASE WHEN coalesce(s, 0) = 0 THEN 1.0 ELSE s END AS rul_scaled
FROM rows, stats"""

SENSOR_DRIFT_BY_FLEET_SQL = f"""WITH {LABELLED_CTE},
longs AS ({" UNION ALL ".join(
    f"SELECT fleet, {band_start_sql('rul')} AS band_start, '{s}' AS sensor, "
    f"CASE WHEN NOT isnan({s}) THEN {s} END AS v FROM labelled" for s in PRUNED_SENSORS)})
SELECT fleet, band_start, {band_end_sql("band_start")} AS band_end, sensor, count(v) AS n, avg(v) AS mean
FROM longs GROUP BY fleet, band_start, sensor"""
