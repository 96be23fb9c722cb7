"""Steps that several corpus operators share: written intermediate tables and bounded pre-filters."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cyclewise.session import new_run_dir
from cyclewise.sources.tables import write_table

FILTER_WORDS = 1 << 18
BATCH_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 4 << 20


def in_small_batches(spark: SparkSession) -> None:
    """From now on, rows go to Python in batches of about ``BATCH_BYTES`` at most, unless the session sets a size of its own.

    Each batch is held several times, by Spark and by Python. Long texts and
    shingle sets would otherwise take hundreds of megabytes in every executor.
    """
    if spark.conf.get(BATCH_KEY, None) is None:
        spark.conf.set(BATCH_KEY, str(BATCH_BYTES))


def written(table: DataFrame, name: str) -> DataFrame:
    """Write ``table`` to a fresh folder of the shared work root and read it back, which cuts its lineage."""
    return write_table(table, new_run_dir(table.sparkSession, name))


def possible_members(table: DataFrame, keys: DataFrame, column: str) -> DataFrame:
    """Add ``_possible``: false only if the row's ``column`` is certainly not among ``keys``.

    The keys are folded into a bitmap of ``64 * FILTER_WORDS`` bits. That is
    all that is broadcast, however many keys there are. More keys only let
    more rows through, so a join on the exact key has to follow.
    """
    bit = F.pmod(F.hash(column), F.lit(64 * FILTER_WORDS))
    bitmap = (
        keys.select(bit.alias("_bit"))
        .groupBy((F.col("_bit") / 64).cast("int").alias("_word"))
        .agg(F.bit_or(F.expr("shiftleft(1L, _bit % 64)")).alias("_bits"))
    )
    return (
        table.withColumn("_bit", bit)
        .withColumn("_word", (F.col("_bit") / 64).cast("int"))
        .join(F.broadcast(bitmap), "_word", "left")
        .withColumn("_possible", F.expr("coalesce(_bits & shiftleft(1L, _bit % 64), 0L) != 0"))
        .drop("_bit", "_word", "_bits")
    )
