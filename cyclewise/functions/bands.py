"""Remaining-life bands: fixed-width bins of a cycle count, the last one open-ended."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Bands are 25 cycles wide; every life of 200 cycles or more falls in the last band.
BAND_WIDTH = 25
LAST_BAND_START = 200


def band_start(value: Column, width: int = BAND_WIDTH, last: int = LAST_BAND_START) -> Column:
    """First cycle count of the band holding ``value``."""
    return F.least(F.floor(value / F.lit(width)) * F.lit(width), F.lit(last)).cast("long")


def band_end(start: Column, width: int = BAND_WIDTH, last: int = LAST_BAND_START) -> Column:
    """Exclusive end of the band starting at ``start``; null for the open last band."""
    return F.when(start < F.lit(last), start + F.lit(width)).cast("long")


def band_start_sql(value: str, width: int = BAND_WIDTH, last: int = LAST_BAND_START) -> str:
    """:func:`band_start` as an SQL expression over the column ``value``."""
    return f"least(floor({value} / {width}) * {width}, {last})::BIGINT"


def band_end_sql(start: str, width: int = BAND_WIDTH, last: int = LAST_BAND_START) -> str:
    """:func:`band_end` as an SQL expression over the column ``start``."""
    return f"CASE WHEN {start} < {last} THEN {start} + {width} END"
