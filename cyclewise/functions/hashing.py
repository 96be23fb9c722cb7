"""Repeatable pseudo-random numbers from row keys.

``u`` is the md5 of the text ``'seed:key1:key2...'`` with integers in plain
decimal; its first 8 hex digits, read as an unsigned 32-bit number and divided
by 2^32, give a value in [0, 1). It depends only on the key and the seed, so a
split is the same under any row order, partitioning or rerun.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

TWO_POW_32 = 4294967296.0


def key_text(seed, *cols: str | Column) -> Column:
    """The text ``'seed:c1:c2...'`` that the hash is taken of."""
    parts = [F.lit(str(seed))] + [F.col(c) if isinstance(c, str) else c for c in cols]
    return F.concat_ws(":", *[p.cast("string") for p in parts])


def key_hash32(seed, *cols: str | Column) -> Column:
    """First 8 hex digits of ``md5('seed:cols')`` as a non-negative long below 2^32."""
    return F.conv(F.substring(F.md5(key_text(seed, *cols)), 1, 8), 16, 10).cast("long")


def key_uniform(seed, *cols: str | Column) -> Column:
    """``key_hash32 / 2^32``: a repeatable uniform number in [0, 1)."""
    return key_hash32(seed, *cols).cast("double") / F.lit(TWO_POW_32)
