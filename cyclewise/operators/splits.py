"""Repeatable train / validation / test splits.

Every split orders rows by a seeded key hash ``u`` (see
:mod:`cyclewise.functions.hashing`) and takes exact counts from the bottom of
that order: ``ceil(fraction * n)`` rows with the smallest ``(u, key)`` are held
out. The last row held out is found by counting rows per range of hashes, so
rows are neither sorted nor shuffled. Folds and tails need the place of every row and
use :func:`cyclewise.operators.ordering.global_rank`. No result depends on row
order or partitioning.
"""

from __future__ import annotations

import math
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cyclewise.functions.hashing import key_hash32, TWO_POW_32
from cyclewise.operators.ordering import global_rank
from cyclewise.session import checkpointed

DEFAULT_SEED = 42


def hash_ranked(df: DataFrame, keys: list[str], seed=DEFAULT_SEED) -> tuple[DataFrame, int]:
    """Rows of ``keys`` with ``u`` and their exact rank by ``(u, keys)``; also the row count."""
    hashed = df.select(*keys).withColumn("_h", key_hash32(seed, *keys))
    ranked, n = global_rank(hashed, ["_h", *keys], rank_col="_rank")
    return ranked.withColumn("u", F.col("_h").cast("double") / F.lit(TWO_POW_32)).drop("_h"), n


def within_first(hashed: DataFrame, keys: list[str], count: int) -> Column:
    """Condition that holds for the first ``count`` rows of ``hashed`` by ``(_h, keys)``; keys are unique.

    Rows are counted by the upper half of the hash, then by the lower half
    within the range that holds the cut. Only rows that share one hash are sorted.
    """
    if count <= 0:
        return F.lit(False)
    rows, left = hashed, count
    for bits in (16, 0):
        part = F.shiftright("_h", bits)
        for found, n in sorted(map(tuple, rows.groupBy(part).count().collect())):
            if left <= n:
                break
            left -= n
        rows = rows.where(part == found)
    last = rows.orderBy(*keys).limit(left).collect()[-1]
    key = F.struct(*keys) <= F.struct(*[F.lit(last[k]).cast(hashed.schema[k].dataType).alias(k) for k in keys])
    return (F.col("_h") < last["_h"]) | ((F.col("_h") == last["_h"]) & key)


def _hashed(df: DataFrame, keys: list[str], seed) -> tuple[DataFrame, int]:
    rows = checkpointed(df.select(*keys).withColumn("_h", key_hash32(seed, *keys)))
    return rows, rows.count()


def holdout_split(df: DataFrame, keys: list[str], fraction: float = 0.2, seed=DEFAULT_SEED,
                  held_out: str = "test", kept: str = "train") -> DataFrame:
    """``keys, u, split``: the ``ceil(fraction * n)`` lowest-ranked rows are held out."""
    rows, n = _hashed(df, keys, seed)
    cut = within_first(rows, keys, math.ceil(Fraction(str(fraction)) * n))
    return rows.select(*keys, (F.col("_h") / F.lit(TWO_POW_32)).alias("u"),
                       F.when(cut, held_out).otherwise(kept).alias("split"))


def group_split(readings: DataFrame, group: str = "unit", fraction: float = 0.2, seed=DEFAULT_SEED) -> DataFrame:
    """Hold out a fraction of the groups (engines): ``unit, u, split, n_rows``.

    No group has rows on both sides of the split.
    """
    groups = readings.groupBy(group).agg(F.count(F.lit(1)).alias("n_rows"))
    sides = holdout_split(groups, [group], fraction, seed)
    return sides.join(groups, group).select(group, "u", "split", "n_rows")


def three_way_split(df: DataFrame, keys: list[str], seed=DEFAULT_SEED, held_fraction: float = 0.4) -> DataFrame:
    """``keys, u, split`` of about 60 / 20 / 20 percent train / validation / test.

    With ``h = ceil(0.4 n)`` held-out rows, ranks up to ``ceil(h / 2)`` are
    test and the other held-out ranks validation.
    """
    rows, n = _hashed(df, keys, seed)
    h = math.ceil(Fraction(str(held_fraction)) * n)
    t = math.ceil(Fraction(1, 2) * h)
    split = F.when(within_first(rows, keys, t), "test").when(within_first(rows, keys, h), "validation").otherwise("train")
    return rows.select(*keys, (F.col("_h") / F.lit(TWO_POW_32)).alias("u"), split.alias("split"))


def kfold_assign(df: DataFrame, keys: list[str], folds: int = 3, seed=DEFAULT_SEED) -> DataFrame:
    """``keys, fold``: folds ``0..folds-1`` dealt round-robin in the order of a fold-specific hash.

    The hash is salted differently from the holdout split, so fold
    membership is not tied to it; dealing by rank keeps folds within one row
    of each other and non-empty whenever there are at least ``folds`` rows.
    """
    ranked, _ = hash_ranked(df, keys, f"fold:{seed}")
    return ranked.select(*keys, F.pmod(F.col("_rank") - F.lit(1), F.lit(folds)).cast("int").alias("fold"))


def tail_split(df: DataFrame, order: list[str], fraction: float = 0.2,
               kept: str = "fit", held_out: str = "validation") -> DataFrame:
    """``order, split``: the last ``fraction`` of rows in ``order`` (unshuffled) is held out.

    With ``m`` rows the first ``floor((1 - fraction) m)`` are kept.
    """
    ranked, m = global_rank(df.select(*order), order, rank_col="_rank")
    cut = math.floor((1 - Fraction(str(fraction))) * m)
    split = F.when(F.col("_rank") <= F.lit(cut), F.lit(kept)).otherwise(F.lit(held_out))
    return ranked.select(*order, split.alias("split"))


def with_side(df: DataFrame, sides: DataFrame, on: list[str] | str = "unit") -> DataFrame:
    """Attach each row's ``split`` from a table of sides keyed by ``on``."""
    on = [on] if isinstance(on, str) else on
    return df.join(sides.select(*on, "split"), on)
