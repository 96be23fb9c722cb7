"""Zipped sensor exports to lines of text.

Archives arrive as a binary-file listing (``path, content``), as Spark's
``binaryFile`` source gives them. Opening a zip is the one step Spark has no
operator for, so a small ``mapInPandas`` helper runs on the executors: for
each archive it emits one row per member whose last path part matches
``train_*.txt`` (case-insensitive) with the member's whole text, or a single
marker row when the archive cannot be opened. Splitting members into lines
and parsing them stays in Spark (see :mod:`cyclewise.sources.text_logs`).
"""

from __future__ import annotations

import fnmatch
import io
import sys
import zipfile
import zlib
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cyclewise.session import ship_with_tasks

MEMBER_SCHEMA = "path string, member string, text string, unreadable boolean"
MEMBER_COLUMNS = ["path", "member", "text", "unreadable"]
#: What opening or testing a cut, damaged, encrypted or null archive can raise.
UNREADABLE = (zipfile.BadZipFile, zipfile.LargeZipFile, zlib.error, EOFError, OSError, ValueError, KeyError, RuntimeError,
              NotImplementedError, TypeError)

# File names inside an archive that hold sensor logs.
MEMBER_PATTERN = "train_*.txt"


def _is_sensor_member(name: str) -> bool:
    base = name.rsplit("/", 1)[-1]
    return bool(base) and fnmatch.fnmatch(base.lower(), MEMBER_PATTERN)


def _open_members(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Yield one member at a time. An archive is tested as a whole first, so a damaged one gives no rows."""
    for batch in batches:
        for path, content in zip(batch["path"], batch["content"]):
            try:
                archive = zipfile.ZipFile(io.BytesIO(bytes(content)))
                damaged = archive.testzip() is not None
            except UNREADABLE:
                damaged = True
            if damaged:
                yield pd.DataFrame([(path, None, None, True)], columns=MEMBER_COLUMNS)
                continue
            for info in archive.infolist():
                if not info.is_dir() and _is_sensor_member(info.filename):
                    text = archive.read(info).decode("utf-8", errors="replace")
                    yield pd.DataFrame([(path, info.filename, text, False)], columns=MEMBER_COLUMNS)


def archive_members(archives: DataFrame) -> DataFrame:
    """``path, member, text, unreadable`` for every sensor member of every archive."""
    ship_with_tasks(sys.modules[__name__])
    return archives.select("path", "content").mapInPandas(_open_members, MEMBER_SCHEMA)


def member_lines(members: DataFrame) -> DataFrame:
    """``path, member, line_no, line``: member text split at line feeds, numbered from 1."""
    return members.filter(~F.col("unreadable")).select(
        "path", "member", F.posexplode(F.split("text", "\n")).alias("_pos", "line")
    ).select("path", "member", (F.col("_pos") + F.lit(1)).cast("long").alias("line_no"), "line")


def read_binary_archives(spark: SparkSession, folder: str, glob: str = "*.zip") -> DataFrame:
    """List zip files under ``folder`` at any depth with Spark's binary-file source."""
    return (spark.read.format("binaryFile").option("recursiveFileLookup", "true")
            .option("pathGlobFilter", glob).load(folder))
