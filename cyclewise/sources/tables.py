"""Landed Parquet tables and table sinks.

Tables live as ``<folder>/<name>.parquet``. Reads go through Spark's Parquet
source, so column pruning and filters reach the scan. Results are written as
Parquet under a fresh folder and read back, which both persists them and cuts
the lineage of later steps.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None,
                mode: str = "errorifexists", options: dict[str, str] | None = None) -> DataFrame:
    """Write ``df`` as Parquet at ``path`` and return the table read back."""
    writer = df.write.mode(mode).options(**(options or {}))
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return df.sparkSession.read.parquet(path)


def write_csv_report(df: DataFrame, path: str) -> None:
    """Write a small report table as one headed CSV file for people to read."""
    df.coalesce(1).write.mode("errorifexists").option("header", True).csv(path)


def remove_own_folder(spark: SparkSession, path: str) -> None:
    """Delete a folder that the caller has written in this run and that nothing reads any more."""
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(spark._jsc.hadoopConfiguration()).delete(folder, True)
