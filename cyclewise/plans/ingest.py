"""Jobs that turn raw uploads into readings: text lines, zip archives and file discovery."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cyclewise.columns import MEASUREMENTS
from cyclewise.operators.curate import latest_per_key
from cyclewise.operators.labels import label_rul
from cyclewise.session import checkpointed, new_run_dir
from cyclewise.sources import archives, text_logs
from cyclewise.sources.tables import read_table, write_table

READING_COLUMNS = ["unit", "cycle", *MEASUREMENTS]

# Last path part of an uploaded sensor file: train_*.txt in any letter case.
SENSOR_FILE_PATTERN = r"(?i)^train_.*\.txt$"


def _parse_and_store(lines: DataFrame, file_keys: list[str], name: str) -> DataFrame:
    """Parse lines, write the readings and the quarantined malformed lines, return the readings."""
    spark = lines.sparkSession
    run = new_run_dir(spark, name)
    parsed = checkpointed(text_logs.parse_lines(lines, file_keys, keep_text=True))
    text_logs.quarantine(parsed, file_keys).write.mode("errorifexists").parquet(f"{run}/quarantine")
    readings = parsed.drop("line")
    return write_table(readings, f"{run}/readings")


def ingest_sensor_text(spark: SparkSession, folder: str) -> DataFrame:
    """Typed readings of every non-blank uploaded line, keyed by file path and line number."""
    lines = read_table(spark, folder, "log_lines")
    return _parse_and_store(lines, ["file_path"], "ingest_sensor_text")


def ingest_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Typed readings of every sensor member of every zip archive; unreadable archives are listed."""
    run = new_run_dir(spark, "ingest_archives")
    members = checkpointed(archives.archive_members(read_table(spark, folder, "log_archives")))
    members.filter("unreadable").select("path").write.mode("errorifexists").parquet(f"{run}/unreadable")
    lines = archives.member_lines(members)
    parsed = text_logs.parse_lines(lines, ["path", "member"])
    return write_table(parsed, f"{run}/readings")


def discover_log_files(spark: SparkSession, folder: str) -> DataFrame:
    """Every uploaded sensor file at any depth with its name, depth and line counts."""
    lines = read_table(spark, folder, "log_lines")
    name = F.element_at(F.split("file_path", "/"), -1)
    files = lines.filter(name.rlike(SENSOR_FILE_PATTERN))
    return files.groupBy("file_path").agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.count_if(text_logs.is_blank("line")).alias("n_blank"),
    ).select(
        "file_path", name.alias("file_name"), (F.size(F.split("file_path", "/")) - 1).cast("int").alias("depth"),
        "n_lines", "n_blank", F.col("file_path").contains("/retry/").alias("is_retry"))


def ingest_to_labelled_run(spark: SparkSession, folder: str) -> DataFrame:
    """Parse uploads, quarantine bad lines, key engines by file and label remaining life."""
    run = new_run_dir(spark, "ingest_to_labelled")
    lines = read_table(spark, folder, "log_lines")
    parsed = checkpointed(text_logs.parse_lines(lines, ["file_path"], keep_text=True))
    text_logs.quarantine(parsed, ["file_path"]).write.mode("errorifexists").parquet(f"{run}/quarantine")
    good = parsed.filter(~F.col("malformed"))
    engine = ["file_path", "unit"]
    # A cycle logged on several lines of one engine: the last line wins.
    latest = latest_per_key(good, engine + ["cycle"], ["line_no"], ["file_path", "unit", "cycle", "line_no",
                                                                       *MEASUREMENTS])
    labelled = label_rul(latest, group=engine).select("file_path", "unit", "cycle", "rul", *MEASUREMENTS)
    return write_table(labelled, f"{run}/labelled")


def one_of_each_engine(readings: DataFrame, engine: list[str]) -> DataFrame:
    """Keep one engine of those with the same cycles and measurements: the one whose key ``engine`` sorts first.

    Engines are compared by their number of readings and two sums of 64-bit hashes of them, so no engine is gathered in one place.
    """
    # Spark's hashes skip null, so which values are missing is hashed as well.
    content = ["cycle", *MEASUREMENTS, *[F.col(c).isNull() for c in MEASUREMENTS]]
    digests = [F.xxhash64(F.lit(seed), *content).cast("decimal(38,0)") for seed in (1, 2)]
    engines = readings.groupBy(*engine).agg(F.count("*").alias("n"), *[F.sum(d).alias(f"digest{i}") for i, d in enumerate(digests)])
    kept = engines.groupBy("n", "digest0", "digest1").agg(F.min(F.struct(*engine)).alias("engine")).select("engine.*")
    return readings.join(kept, engine, "left_semi")


def consolidate_uploads(spark: SparkSession, folder: str) -> DataFrame:
    """Merge text uploads and zipped exports into one labelled table that holds each engine once, however often it was sent."""
    texts = text_logs.parse_lines(read_table(spark, folder, "log_lines"), ["file_path"])
    texts = texts.withColumnRenamed("file_path", "path").withColumn("member", F.lit(""))
    members = checkpointed(archives.archive_members(read_table(spark, folder, "log_archives")))
    zipped = text_logs.parse_lines(archives.member_lines(members), ["path", "member"])
    engine = ["path", "member", "unit"]
    good = texts.unionByName(zipped).where(~F.col("malformed"))
    latest = checkpointed(latest_per_key(good, [*engine, "cycle"], ["line_no"], [*engine, "cycle", *MEASUREMENTS]))
    labelled = label_rul(one_of_each_engine(latest, engine), group=engine).select(*engine, "cycle", "rul", *MEASUREMENTS)
    return write_table(labelled, f"{new_run_dir(spark, 'consolidate_uploads')}/labelled")


# -- reference SQL -----------------------------------------------------------
# What the jobs above return, as SQL over the landed ``log_lines`` table. The
# patterns are the parser's own, so both sides read the same lines alike.


def _sql_text(s: str) -> str:
    return "'" + s.replace("'", "''") + "'"


_TOKENS = (f"string_split_regex(regexp_replace(regexp_replace(line, {_sql_text(text_logs.CR_AT_END)}, ''), "
           f"{_sql_text(text_logs.OUTER_BLANKS)}, '', 'g'), '[ \t]+')")


def _value(i: int, name: str) -> str:
    kind = "BIGINT" if name in ("unit", "cycle") else "DOUBLE"
    return f"CASE WHEN NOT malformed THEN TRY_CAST(t[{i + 1}] AS {kind}) END AS {name}"


PARSED_CTE = f"""present AS (
  SELECT file_path, line_no, line, {_TOKENS} AS t
  FROM log_lines WHERE NOT regexp_matches(line, {_sql_text(text_logs.BLANK_PATTERN)})
),
widths AS (SELECT *, len(t) AS n, max(len(t)) OVER (PARTITION BY file_path) AS w FROM present),
parsed AS (
  SELECT file_path, line_no, t,
         n <> w OR w > {text_logs.MAX_FIELDS}
           OR NOT list_bool_and(list_transform(t, lambda x: regexp_matches(x, {_sql_text(text_logs.NUMBER_PATTERN)})))
           OR NOT coalesce(regexp_matches(t[1], {_sql_text(text_logs.WHOLE_PATTERN)})
                           AND regexp_matches(t[2], {_sql_text(text_logs.WHOLE_PATTERN)}), false) AS malformed
  FROM widths
),
readings AS (
  SELECT file_path, line_no::BIGINT AS line_no, {", ".join(_value(i, n) for i, n in enumerate(text_logs.TEXT_FIELDS))},
         malformed
  FROM parsed
)"""

INGEST_SENSOR_TEXT_SQL = f"WITH {PARSED_CTE} SELECT * FROM readings"

INGEST_TO_LABELLED_SQL = f"""WITH {PARSED_CTE},
latest AS (
  SELECT * FROM readings WHERE NOT malformed
  QUALIFY row_number() OVER (PARTITION BY file_path, unit, cycle ORDER BY line_no DESC) = 1
)
SELECT file_path, unit, cycle, max(cycle) OVER (PARTITION BY file_path, unit) - cycle AS rul,
       {", ".join(MEASUREMENTS)}
FROM latest"""

DISCOVER_LOG_FILES_SQL = f"""SELECT file_path, regexp_extract(file_path, '[^/]*$') AS file_name,
       (length(file_path) - length(replace(file_path, '/', '')))::INTEGER AS depth,
       count(*)::BIGINT AS n_lines,
       count_if(regexp_matches(line, {_sql_text(text_logs.BLANK_PATTERN)}))::BIGINT AS n_blank,
       contains(file_path, '/retry/') AS is_retry
FROM log_lines
WHERE regexp_matches(regexp_extract(file_path, '[^/]*$'), {_sql_text(SENSOR_FILE_PATTERN)})
GROUP BY file_path"""
