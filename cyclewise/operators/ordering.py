"""Exact ordering primitives that stay balanced when one key is huge.

A single engine (or series, or file) may hold a large share of all rows, so
no operator here puts a whole key into one task:

* :func:`global_rank` gives every row its exact 1-based rank in a total order.
  Rows are range-partitioned on the order columns (a hot key is split across
  partitions because the order includes its cycle), numbered inside each
  partition, and offset by the row counts of the partitions before it. Only
  one count per partition reaches the driver.
* :func:`rank_within` turns a global rank into a 1-based rank inside a group
  with one partial aggregate and a join.
* :func:`blocked_frames` lays rows out in blocks of consecutive ranks, with the
  last ``length`` rows of each block copied into the next, so that a window of
  the ``length`` preceding rows can be evaluated per ``(group, block)``. Each
  window partition holds at most ``block_rows + length`` rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cyclewise.session import work_root

_ROW_BITS = 33
_ROW_MASK = (1 << _ROW_BITS) - 1

DEFAULT_BLOCK_ROWS = 4096


def _order_exprs(order: list[str | Column]) -> list[Column]:
    return [F.col(c) if isinstance(c, str) else c for c in order]


def global_rank(df: DataFrame, order: list[str | Column], rank_col: str = "rank",
                num_partitions: int | None = None) -> tuple[DataFrame, int]:
    """Add the exact 1-based rank of each row under ``order``; return it with the row count.

    ``order`` must be a total order (it ends in a unique key), so ranks are
    ``1..n`` without ties or gaps. The numbered rows are checkpointed, so a
    lost executor recomputes nothing that could renumber them.
    """
    spark = df.sparkSession
    work_root(spark)
    parts = num_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    cols = _order_exprs(order)
    laid = (
        df.repartitionByRange(parts, *cols)
        .sortWithinPartitions(*cols)
        .withColumn("_rid", F.monotonically_increasing_id())
        .checkpoint(eager=True)
    )
    counts = (
        laid.groupBy(F.shiftright("_rid", _ROW_BITS).alias("_pid"))
        .agg(F.count(F.lit(1)).alias("_n"))
        .collect()
    )
    offsets, running = [], 0
    for row in sorted(counts, key=lambda r: r["_pid"]):
        offsets.append((int(row["_pid"]), running))
        running += int(row["_n"])
    offset_df = spark.createDataFrame(offsets or [(0, 0)], "_pid long, _off long")
    ranked = (
        laid.withColumn("_pid", F.shiftright("_rid", _ROW_BITS))
        .join(F.broadcast(offset_df), "_pid")
        .withColumn(rank_col, F.col("_off") + F.col("_rid").bitwiseAND(F.lit(_ROW_MASK)) + F.lit(1))
        .drop("_pid", "_off", "_rid")
    )
    return ranked, running


def rank_within(ranked: DataFrame, group: list[str], rank_col: str = "rank", out_col: str = "rn",
                count_col: str | None = None) -> DataFrame:
    """Turn a global rank (ordered by ``group`` first) into a 1-based rank inside each group."""
    aggs = [F.min(rank_col).alias("_first")]
    if count_col:
        aggs.append(F.count(F.lit(1)).alias(count_col))
    firsts = ranked.groupBy(*group).agg(*aggs)
    return (
        ranked.join(firsts, group)
        .withColumn(out_col, F.col(rank_col) - F.col("_first") + F.lit(1))
        .drop("_first")
    )


def blocked_frames(ranked: DataFrame, rank_col: str, length: int,
                   block_rows: int = DEFAULT_BLOCK_ROWS) -> DataFrame:
    """Assign rows to rank blocks and copy each block's last ``length`` rows into the next.

    Adds ``_blk`` and ``_halo``; windows over ``partitionBy(group, _blk)``
    ordered by the rank see their full preceding frame, and rows with
    ``_halo`` true must be dropped after the window is evaluated.
    """
    if block_rows < length:
        raise ValueError("block_rows must be at least the window length")
    r0 = F.col(rank_col) - F.lit(1)
    blk = F.floor(r0 / F.lit(block_rows)).cast("long")
    native = ranked.withColumn("_blk", blk).withColumn("_halo", F.lit(False))
    halo = (
        ranked.filter(F.pmod(r0, F.lit(block_rows)) >= F.lit(block_rows - length))
        .withColumn("_blk", blk + F.lit(1))
        .withColumn("_halo", F.lit(True))
    )
    return native.unionByName(halo)


def preceding_frame(group: list[str], rank_col: str, length: int):
    """Window of the ``length`` rows before the current one, inside a group and block."""
    return Window.partitionBy(*group, "_blk").orderBy(rank_col).rowsBetween(-length, -1)


def rows_window(group: list[str], rank_col: str):
    """Unbounded window inside a group and block, for ``lag`` and ``lead``."""
    return Window.partitionBy(*group, "_blk").orderBy(rank_col)
