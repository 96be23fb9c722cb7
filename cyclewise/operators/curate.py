"""Curation of landed readings: one current row per engine cycle.

Landed readings arrive with exact re-deliveries, corrected re-sends and late
rows. The current reading of a ``(unit, cycle)`` is the one with the latest
``ingested_at``, and among equal ``ingested_at`` the larger ``reading_id``.
The rule is a maximum, so it does not depend on row order or batching, and
the same merge serves batch curation, batch-by-batch upserts and streams.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cyclewise.columns import CURATED_COLUMNS, KEYS


def normalised_fleet(col: str | Column = "fleet") -> Column:
    """Fleet code trimmed of surrounding white space and upper-cased."""
    c = F.col(col) if isinstance(col, str) else col
    return F.upper(F.trim(c, F.lit(" \t\n\r\v\f")))


def latest_per_key(df: DataFrame, keys: list[str], order: list[str], columns: list[str]) -> DataFrame:
    """Keep, per key, the row that is largest under ``order`` (a tie-free order).

    A single grouped ``max_by`` with partial aggregation: each task reduces
    its rows before the shuffle, and a key's group is only its own copies.
    """
    payload = [c for c in columns if c not in keys]
    winner = F.max_by(F.struct(*payload), F.struct(*order)).alias("_w")
    return df.groupBy(*keys).agg(winner).select(*keys, *[F.col(f"_w.{c}").alias(c) for c in payload])


def curate_readings(landed: DataFrame) -> DataFrame:
    """One current reading per ``(unit, cycle)`` with the fleet code normalised.

    Null and NaN readings pass through unchanged; nothing is dropped for bad
    values, lateness or gaps in cycle.
    """
    prepared = landed.select(*[normalised_fleet().alias("fleet") if c == "fleet" else F.col(c)
                               for c in CURATED_COLUMNS])
    curated = latest_per_key(prepared, KEYS, ["ingested_at", "reading_id"], CURATED_COLUMNS)
    return curated.select(*CURATED_COLUMNS)


def curate_columns(landed: DataFrame, columns: list[str]) -> DataFrame:
    """``unit, cycle`` and ``columns`` of the current reading of each ``(unit, cycle)``.

    The same winners as :func:`curate_readings`; carrying only the needed
    columns through the grouping lets the scan read only those.
    """
    order = ["ingested_at", "reading_id"]
    wanted = [c for c in columns if c not in KEYS]
    prepared = landed.select(*KEYS, *order, *[normalised_fleet().alias("fleet") if c == "fleet" else F.col(c)
                                             for c in wanted if c not in order])
    return latest_per_key(prepared, KEYS, order, KEYS + wanted).select(*KEYS, *wanted)


def measurement_columns(df: DataFrame, prefixes: tuple[str, ...] = ("op", "sensor")) -> list[str]:
    """The columns of ``df`` whose name starts with one of ``prefixes``, so that new sensors are covered."""
    return [c for c in df.columns if c.startswith(prefixes)]
