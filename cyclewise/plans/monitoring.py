"""Jobs that watch a remaining-life model over time: how it would have done month by month, and how its inputs move."""

from __future__ import annotations

from functools import reduce
from operator import add

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cyclewise.functions.metrics import metric_aggs
from cyclewise.models import linear
from cyclewise.operators.curate import curate_columns, measurement_columns
from cyclewise.operators.ordering import DEFAULT_BLOCK_ROWS, global_rank
from cyclewise.plans.fleets import FEATURES, LEAST_ROWS
from cyclewise.plans.readings import TEST_BENCH_UNIT
from cyclewise.session import checkpointed, new_run_dir
from cyclewise.sources.tables import read_table, write_table


def backtest_monthly_run(spark: SparkSession, folder: str) -> DataFrame:
    """Refit least squares every month on the engines that had failed by then, and score it on that month's readings.

    An engine teaches from the first month that begins after its last reading
    was recorded and had arrived. The readings are summed once, by that month;
    a month's model then follows from the sums of all months up to it.
    """
    landed = read_table(spark, folder, "engine_cycles").where(F.col("unit") != TEST_BENCH_UNIT)
    readings = checkpointed(curate_columns(landed, ["recorded_at", "ingested_at", *FEATURES]))
    known = F.greatest(F.max("recorded_at"), F.max("ingested_at"))
    engines = readings.groupBy("unit").agg(F.add_months(F.trunc(known, "month"), 1).alias("known_from"), F.max("cycle").alias("last_cycle"))
    # Kept, as four steps read it and would each join all readings with their engines again.
    complete = checkpointed(linear.complete_rows(readings, FEATURES).join(engines, "unit").select(
        "unit", "known_from", F.trunc("recorded_at", "month").alias("month"), (F.col("last_cycle") - F.col("cycle")).alias("rul"), *FEATURES))

    sums = linear.moments(complete, FEATURES, "rul", group="known_from")
    units = {r.known_from: r.n for r in complete.groupBy("known_from").agg(F.count_distinct("unit").alias("n")).collect()}
    models = []
    for month in sorted(r.month for r in complete.select("month").distinct().collect()):
        past = [m for m in sums if m <= month]
        total = linear.merge_all(sums[m] for m in past) if past else None
        if total and total.n >= LEAST_ROWS:
            model = linear.from_moments(total, FEATURES, "ols")
            models.append((month, sum(units[m] for m in past), model.intercept, model.coefficients))
    table = spark.createDataFrame(models, "month date, train_units long, intercept double, weights array<double>")

    # One model per calendar month, so this table stays small.
    scored = complete.join(F.broadcast(table), "month").select(
        "month", "train_units", F.col("rul").cast("double").alias("label"),
        reduce(add, [F.col("weights")[i] * F.col(f) for i, f in enumerate(FEATURES)], F.col("intercept")).alias("prediction"))
    results = scored.groupBy("month", "train_units").agg(*metric_aggs()).drop("mse")
    return write_table(results, f"{new_run_dir(spark, 'backtest_monthly')}/results")


def largest_share_gap(tallies: DataFrame, group: list[str], value: str, a: str, b: str,
                      block_rows: int = DEFAULT_BLOCK_ROWS) -> DataFrame:
    """Largest difference between the cumulative shares of two samples, per group.

    ``tallies`` has one row per group and distinct ``value``, with how often
    the value occurs in each sample (columns ``a`` and ``b``). Returns the
    group with both totals and ``gap``, null where a sample is empty. Values
    are summed in blocks of ``block_rows``, so no task holds a whole group.
    """
    ranked, _ = global_rank(tallies, [*group, value])
    ranked = ranked.withColumn("_block", F.floor((F.col("rank") - 1) / block_rows))
    blocks = ranked.groupBy(*group, "_block").agg(F.sum(a).alias("_a"), F.sum(b).alias("_b"))
    before = Window.partitionBy(*group).orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.partitionBy(*group)
    blocks = blocks.select(
        *group, "_block",
        *[F.coalesce(F.sum(c).over(before), F.lit(0)).alias(f"{c}_before") for c in ("_a", "_b")],
        *[F.sum(c).over(whole).alias(f"{c}_total") for c in ("_a", "_b")])
    inside = Window.partitionBy(*group, "_block").orderBy("rank")
    share = {c: F.try_divide(F.col(f"{c}_before") + F.sum(name).over(inside), F.col(f"{c}_total")) for c, name in (("_a", a), ("_b", b))}
    gaps = ranked.join(blocks, [*group, "_block"]).withColumn("_gap", F.abs(share["_a"] - share["_b"]))
    return gaps.groupBy(*group).agg(F.max("_a_total").alias(a), F.max("_b_total").alias(b), F.max("_gap").alias("gap"))


def input_drift(spark: SparkSession, folder: str) -> DataFrame:
    """How far the readings of running engines have moved from those that models are fitted on, per fleet and measured column.

    ``drift`` is the two-sample Kolmogorov-Smirnov distance. A column that only
    one table has counts as missing in the other.
    """
    tables = {"n_fitted": read_table(spark, folder, "engine_cycles"), "n_running": read_table(spark, folder, "running_cycles")}
    measured = list(dict.fromkeys(c for table in tables.values() for c in measurement_columns(table)))

    def values(side: str) -> DataFrame:
        table = tables[side]
        table = table.withColumns({c: F.lit(None).cast("double") for c in measured if c not in table.columns})
        current = curate_columns(table, ["fleet", *measured]).select("fleet", *[F.col(c).cast("double").alias(c) for c in measured])
        return current.unpivot("fleet", measured, "column_name", "value").select(
            "fleet", "column_name", F.when(~F.isnan("value"), F.col("value")).alias("value"),
            *[F.when(F.col("value").isNotNull() & ~F.isnan("value"), int(side == s)).otherwise(0).alias(s) for s in tables])

    tallies = values("n_fitted").unionByName(values("n_running")).groupBy("column_name", "fleet", "value").agg(
        *[F.sum(s).alias(s) for s in tables])
    return largest_share_gap(tallies, ["column_name", "fleet"], "value", "n_fitted", "n_running").select(
        "fleet", "column_name", "n_fitted", "n_running", F.col("gap").alias("drift"))
