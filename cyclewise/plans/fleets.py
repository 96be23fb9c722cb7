"""Jobs over whole fleets: engines still in service beside those that have failed, and fleets compared with each other."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cyclewise.columns import PRUNED_SENSORS
from cyclewise.functions.metrics import metric_aggs
from cyclewise.models import linear
from cyclewise.operators import splits
from cyclewise.operators.curate import curate_columns
from cyclewise.plans.readings import TEST_BENCH_UNIT, labelled
from cyclewise.session import checkpointed, new_run_dir
from cyclewise.sources.tables import read_table, write_table

#: The pruned sensors that every fleet reports.
FEATURES = [c for c in PRUNED_SENSORS if c != "sensor7"]
#: A least squares fit needs as many rows as it has coefficients.
LEAST_ROWS = len(FEATURES) + 1


def current_readings(spark: SparkSession, folder: str, columns: list[str]) -> DataFrame:
    """Curated readings of all engines with ``columns``, their engine's ``last_cycle`` and whether it is still ``running``.

    Running engines are those of ``running_cycles`` and the test-bench engine; all others failed at their last cycle.
    """
    failed = read_table(spark, folder, "engine_cycles").withColumn("running", F.col("unit") == TEST_BENCH_UNIT)
    landed = failed.unionByName(read_table(spark, folder, "running_cycles").withColumn("running", F.lit(True)))
    engines = landed.groupBy("unit").agg(F.max("cycle").alias("last_cycle"), F.max("running").alias("running"))
    return curate_columns(landed, columns).join(engines, "unit")


def fit_on_failed(readings: DataFrame) -> linear.LinearModel:
    """Least squares of remaining life on the complete readings of failed engines."""
    failed = readings.where(~F.col("running")).withColumn("label", F.col("last_cycle") - F.col("cycle"))
    return linear.fit(failed, FEATURES, "label")


def life_left(model: linear.LinearModel) -> Column:
    """The model's estimate, at least 0; null without a complete reading."""
    return F.when(model.prediction().isNotNull(), F.greatest(model.prediction(), F.lit(0.0)))


def unit_rul_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Remaining life of every running engine at its last complete reading; null for an engine that has none.

    Writes the model with its feature list and the forecast table.
    """
    run = new_run_dir(spark, "unit_rul_forecast")
    readings = checkpointed(current_readings(spark, folder, FEATURES))
    model = fit_on_failed(readings)
    model.save(spark, f"{run}/model")
    complete = F.when(linear.is_complete(FEATURES), F.struct("cycle", *FEATURES))
    latest = readings.where("running").groupBy("unit").agg(F.max(complete).alias("latest")).select("unit", "latest.*")
    return write_table(latest.select("unit", "cycle", life_left(model).alias("rul_estimate")), f"{run}/forecast")


def fleet_transfer_run(spark: SparkSession, folder: str) -> DataFrame:
    """Train on each fleet alone and score the held-out engines of every fleet: one row for each pair of fleets.

    One pass sums the moments of all fleets, and one pass over the held-out readings applies all models.
    """
    rows = labelled(spark, folder, ["fleet", *FEATURES]).where(F.col("unit") != TEST_BENCH_UNIT)
    units = rows.groupBy("unit").agg(F.max_by("fleet", "cycle").alias("fleet"))
    sides = splits.holdout_split(units, ["unit"]).join(units, "unit").select("unit", "split", "fleet")
    rows = checkpointed(linear.complete_rows(rows.drop("fleet"), FEATURES).join(sides, "unit").withColumn("label", F.col("rul").cast("double")))
    found = linear.moments(rows.where("split = 'train'"), FEATURES, "label", group="fleet")
    models = {fleet: linear.from_moments(m, FEATURES, "ols") for fleet, m in sorted(found.items()) if m.n >= LEAST_ROWS}
    scores = [F.struct(F.lit(fleet).alias("train_fleet"), model.prediction().alias("prediction")) for fleet, model in models.items()]
    scores = F.array(*scores) if scores else F.lit(None).cast("array<struct<train_fleet:string,prediction:double>>")
    scored = rows.where("split = 'test'").select(F.col("fleet").alias("test_fleet"), "label", F.inline(scores))
    table = scored.groupBy("train_fleet", "test_fleet").agg(*metric_aggs()).drop("mse")
    return write_table(table, f"{new_run_dir(spark, 'fleet_transfer')}/results")


def fleet_survival(spark: SparkSession, folder: str) -> DataFrame:
    """Share of each fleet's engines that outlasts each cycle at which one failed, counting running engines while they were observed.

    Readings are reduced to one row per engine, and engines to one row per fleet and cycle, before anything is put in order.
    """
    engines = current_readings(spark, folder, ["fleet"]).where((F.col("unit") != TEST_BENCH_UNIT) & (F.col("cycle") == F.col("last_cycle")))
    ends = engines.groupBy("fleet", "cycle").agg(F.count("*").alias("n"), F.count_if(~F.col("running")).alias("n_failed"))
    later = Window.partitionBy("fleet").orderBy(F.desc("cycle"))
    earlier = Window.partitionBy("fleet").orderBy("cycle")
    survived = F.product(1 - F.col("n_failed") / F.col("at_risk")).over(earlier)
    return ends.withColumn("at_risk", F.sum("n").over(later)).where("n_failed > 0").select(
        "fleet", "cycle", "at_risk", "n_failed", survived.alias("survival"))


# -- reference SQL -----------------------------------------------------------

FLEET_SURVIVAL_SQL = f"""WITH landed AS (
  SELECT unit, cycle, fleet, ingested_at, reading_id, false AS running FROM engine_cycles
  UNION ALL SELECT unit, cycle, fleet, ingested_at, reading_id, true FROM running_cycles
),
engines AS (
  SELECT unit, max(cycle) AS last, bool_or(running) AS running,
         upper(trim(arg_max(fleet, (cycle, ingested_at, reading_id)))) AS fleet
  FROM landed WHERE unit <> {TEST_BENCH_UNIT} GROUP BY unit
),
failures AS (SELECT fleet, last AS cycle, count(*) AS n_failed FROM engines WHERE NOT running GROUP BY fleet, last),
risks AS (
  SELECT f.fleet, f.cycle, f.n_failed, count(*) AS at_risk
  FROM failures f JOIN engines e ON e.fleet = f.fleet AND e.last >= f.cycle GROUP BY ALL
)
SELECT fleet, cycle, at_risk, n_failed,
       product(1 - n_failed / at_risk) OVER (PARTITION BY fleet ORDER BY cycle) AS survival
FROM risks"""
