"""Unit lifetimes and remaining-useful-life labels.

The label assumes every unit ran to failure: a unit's last recorded cycle is
its failure, and ``rul = last cycle - cycle`` (0 on the last row, never
capped). A unit that has not failed is labelled the same way.

The last cycle is a grouped aggregate joined back to the readings rather than
a window over each unit, so a unit holding a large share of the rows is
reduced map-side and its join partition can be split by adaptive execution.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def unit_lifetime(readings: DataFrame, unit: str = "unit", cycle: str = "cycle",
                  fleet: str | None = "fleet") -> DataFrame:
    """One row per unit: ``min_cycle``, ``max_cycle``, ``n_rows`` and the fleet at ``max_cycle``."""
    aggs = [
        F.min(cycle).alias("min_cycle"),
        F.max(cycle).alias("max_cycle"),
        F.count(F.lit(1)).alias("n_rows"),
    ]
    if fleet:
        aggs.insert(0, F.max_by(fleet, cycle).alias("fleet"))
    return readings.groupBy(unit).agg(*aggs)


def label_rul(readings: DataFrame, group: list[str] | None = None, cycle: str = "cycle",
              label: str = "rul", source: DataFrame | None = None) -> DataFrame:
    """Add ``rul``: cycles left until the group's largest cycle.

    ``group`` is the engine key, ``['unit']`` by default; uploads whose unit
    numbers restart per file use ``['file_path', 'unit']``. The largest cycles
    are taken from ``source`` when given: a table with the same groups and
    cycles that is cheaper to read twice than ``readings``.
    """
    group = group or ["unit"]
    last = (readings if source is None else source).groupBy(*group).agg(F.max(cycle).alias("_last_cycle"))
    return (
        readings.join(last, group)
        .withColumn(label, F.col("_last_cycle") - F.col(cycle))
        .drop("_last_cycle")
    )
