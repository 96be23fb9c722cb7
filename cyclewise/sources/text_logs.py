"""Headerless, whitespace-separated sensor text to typed readings.

Each physical line is one reading: unit, cycle, three settings and up to 21
sensors, in that field order. The parser is a projection over a table of
lines (``file, line_no, line``), so it applies equally to text files read
with ``spark.read.text`` and to lines unpacked from archives:

* one trailing carriage return is dropped, outer spaces and tabs are ignored
  and fields are split on runs of spaces and tabs;
* lines that are empty or only white space give no reading;
* a file's width ``W`` is its largest field count; fields map by position and
  sensors past ``W`` are null;
* a line is malformed when its field count is not ``W``, when ``W`` exceeds 26
  or when a field is not a plain decimal number (unit and cycle must be
  whole). All value columns of a malformed line are null.

The width is a grouped aggregate joined back to the lines, so a very large
file is reduced map-side rather than gathered into one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cyclewise.columns import TEXT_FIELDS

MAX_FIELDS = len(TEXT_FIELDS)

# A plain decimal number: optional sign, digits with an optional fraction, optional exponent.
NUMBER_PATTERN = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\z"
# A whole number: optional sign and digits.
WHOLE_PATTERN = r"^[+-]?[0-9]+\z"
# One carriage return at the very end of a line, and outer spaces and tabs.
CR_AT_END = "\r\\z"
OUTER_BLANKS = "^[ \t]+|[ \t]+\\z"
# Empty or only spaces, tabs and carriage returns.
BLANK_PATTERN = "^[ \t\r]*\\z"


def is_blank(line: str | Column = "line") -> Column:
    c = F.col(line) if isinstance(line, str) else line
    return c.rlike(BLANK_PATTERN)


def tokens(line: str | Column = "line") -> Column:
    c = F.col(line) if isinstance(line, str) else line
    stripped = F.regexp_replace(F.regexp_replace(c, CR_AT_END, ""), OUTER_BLANKS, "")
    return F.split(stripped, "[ \t]+")


def parse_lines(lines: DataFrame, file_keys: list[str], line_no: str = "line_no", line: str = "line",
                keep_text: bool = False) -> DataFrame:
    """Typed readings of every non-blank line, keyed by ``file_keys`` and ``line_no``, with ``malformed``."""
    present = lines.filter(~is_blank(line)).select(*file_keys, line_no, line, tokens(line).alias("_t"))
    present = present.withColumn("_n", F.size("_t"))
    widths = present.groupBy(*file_keys).agg(F.max("_n").alias("_w"))
    t = F.col("_t")
    valid_fields = F.forall(t, lambda v: v.rlike(NUMBER_PATTERN))
    whole_keys = F.coalesce(F.get(t, 0).rlike(WHOLE_PATTERN) & F.get(t, 1).rlike(WHOLE_PATTERN), F.lit(False))
    malformed = (F.col("_n") != F.col("_w")) | (F.col("_w") > F.lit(MAX_FIELDS)) | ~valid_fields | ~whole_keys
    parsed = present.join(widths, file_keys).withColumn("malformed", malformed)
    values = []
    for i, name in enumerate(TEXT_FIELDS):
        kind = "long" if name in ("unit", "cycle") else "double"
        v = F.get(t, i).try_cast(kind)
        values.append(F.when(~F.col("malformed"), v).cast(kind).alias(name))
    out = [*file_keys, F.col(line_no).cast("long").alias(line_no), *values, "malformed"]
    if keep_text:
        out.append(line)
    return parsed.select(*out)


def quarantine(parsed_with_text: DataFrame, file_keys: list[str], line_no: str = "line_no",
               line: str = "line") -> DataFrame:
    """The malformed lines with their file, line number and text."""
    return parsed_with_text.filter("malformed").select(*file_keys, line_no, line)
