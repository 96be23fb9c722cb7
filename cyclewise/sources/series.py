"""Life-value series: one number per position, as exported from one-number-per-line files.

A clean series has one value per ``(series_id, pos)``: exact repeated rows
count once, null values are kept, and ``rank`` numbers the distinct positions
``1..n`` in ascending order so that gaps in ``pos`` close up.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cyclewise.operators.ordering import global_rank, rank_within
from cyclewise.session import checkpointed


def clean_series(raw: DataFrame, group: str = "series_id", pos: str = "pos", value: str = "value") -> DataFrame:
    """``series_id, pos, value, rank, n`` with repeats removed."""
    distinct = raw.groupBy(group, pos).agg(F.first(value, ignorenulls=True).alias(value))
    ranked, _ = global_rank(distinct, [group, pos], rank_col="_grank")
    return rank_within(ranked, [group], "_grank", out_col="rank", count_col="n").select(
        group, pos, value, "rank", "n")


def text_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every line below ``folder`` as a number, with its place: ``folder`` (name of the file's own folder), ``file``, ``block``, ``line``, ``value``.

    ``value`` is null for a line that holds no number. White space around a number doesn't matter.
    """
    lines = spark.read.option("recursiveFileLookup", "true").text(folder)
    path = F.col("_metadata.file_path")
    trimmed = F.trim("value", F.lit(" \t\r\n\f\v"))
    return lines.select(F.element_at(F.split(path, "/"), -2).alias("folder"), path.alias("file"),
                        F.col("_metadata.file_block_start").alias("block"), trimmed.alias("line"), trimmed.try_cast("double").alias("value"))


def number_values(lines: DataFrame) -> DataFrame:
    """Number the values of each folder's files from 1, in line order: ``folder, pos, value``.

    A large file is read by many tasks, one per block. Within a block, rows are numbered as they are
    read; a small table of counts per block then gives the numbers before it. No file is read whole and no value is sorted or
    shuffled by series. Lines without a number take up no position. Files of one folder follow each other by name.
    """
    read = checkpointed(lines.where("value is not null").select("folder", "file", "block", F.monotonically_increasing_id().alias("_row"), "value"))
    blocks = read.groupBy("folder", "file", "block").agg(F.min("_row").alias("_first"), F.count("*").alias("_n"))
    earlier = Window.partitionBy("folder").orderBy("file", "block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = blocks.withColumn("_before", F.coalesce(F.sum("_n").over(earlier), F.lit(0)))
    return read.join(blocks, ["folder", "file", "block"]).select(
        "folder", (F.col("_row") - F.col("_first") + F.col("_before") + 1).alias("pos"), "value")


def read_series_text(spark: SparkSession, folder: str, names: DataFrame) -> DataFrame:
    """Series from text files of one number per line: ``series_id, pos, value``.

    Each series has a folder of its own below ``folder``. ``names`` lists these folders' names as ``folder`` with
    their ``series_id``, so ids may hold any characters.
    """
    return number_values(text_lines(spark, folder)).join(names, "folder").select("series_id", "pos", "value")
