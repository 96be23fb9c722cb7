"""Incremental jobs: batch-by-batch upserts and Structured Streaming over landed readings.

All three keep a table keyed by ``(unit, cycle)`` in a :class:`KeyedStore`,
where a later ``ingested_at`` (then a larger ``reading_id``) wins. Because
that rule is a maximum, late rows of any delay and corrections that arrive
after the first reading are merged correctly in whatever order batches
come, and replaying a batch after a failure changes nothing.
"""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cyclewise.columns import CURATED_COLUMNS, PRUNED_SENSORS
from cyclewise.models import linear
from cyclewise.operators.curate import normalised_fleet
from cyclewise.plans.tabular import model_rows
from cyclewise.session import new_run_dir
from cyclewise.sources.tables import read_table
from cyclewise.streaming.keyed_store import KeyedStore

KEYS = ["unit", "cycle"]
ORDER = ["ingested_at", "reading_id"]
#: Days of landed readings that one job merges and commits.
DAYS_PER_JOB = 92
FILES_PER_BATCH = 100
SCORE_COLUMNS = ["unit", "cycle", "ingested_at", "reading_id", "prediction"]


def _prepared(landed: DataFrame) -> DataFrame:
    return landed.select(*[normalised_fleet().alias("fleet") if c == "fleet" else F.col(c) for c in CURATED_COLUMNS])


def readings_store(spark: SparkSession, root: str) -> KeyedStore:
    return KeyedStore(spark, root, KEYS, ORDER, CURATED_COLUMNS)


def _day_start(day: int):
    """Midnight of a day counted from 1970-01-01, as a timestamp without time zone (folded to a literal)."""
    text = (datetime.date(1970, 1, 1) + datetime.timedelta(days=int(day))).isoformat()
    return F.to_timestamp_ntz(F.lit(f"{text} 00:00:00"))


def merge_batches(spark: SparkSession, landed: DataFrame, store: KeyedStore, days_per_job: int = DAYS_PER_JOB) -> DataFrame:
    """Upsert landed readings day by day (by ``ingested_at``), skipping days that have not grown since their commit.

    Each job takes ``days_per_job`` days, reads only its range of
    ``ingested_at`` (pushed down to the scan) and commits each day as its own
    batch, so a restart resumes after the last committed job. A day that gained
    rows is merged again, which replays its old rows harmlessly.
    """
    day = F.datediff(F.to_date("ingested_at"), F.lit("1970-01-01")).cast("long")
    sizes = {int(r["batch_day"]): int(r["n"])
             for r in landed.groupBy(day.alias("batch_day")).agg(F.count(F.lit(1)).alias("n")).collect()}
    done = store.done_batches()
    pending = sorted(d for d, n in sizes.items() if done.get(d) != n)
    for start in range(0, len(pending), days_per_job):
        chunk = pending[start:start + days_per_job]
        in_range = (F.col("ingested_at") >= _day_start(chunk[0])) & (F.col("ingested_at") < _day_start(chunk[-1] + 1))
        rows = _prepared(landed.filter(in_range)).withColumn("batch_day", day)
        if len(chunk) < chunk[-1] - chunk[0] + 1:
            rows = rows.filter(F.col("batch_day").isin(chunk))
        store.upsert(rows, batch_col="batch_day", batches=chunk, sizes=sizes)
    store.compact()
    return store.table()


def merge_readings_batches(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert the landed readings into a curated table batch by batch; return the final table."""
    store = readings_store(spark, new_run_dir(spark, "merged_readings"))
    return merge_batches(spark, read_table(spark, folder, "engine_cycles"), store).select(*CURATED_COLUMNS)


def landed_stream(spark: SparkSession, folder: str, name: str = "engine_cycles", files_per_trigger: int = FILES_PER_BATCH):
    """The landed table read as a file stream: new files of its folder arrive as batches.

    The path is a pattern that only the table matches, as a stream takes a plain path for a folder
    and the table may be a single file.
    """
    schema = read_table(spark, folder, name).schema
    return (spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_trigger)
            .parquet(f"{folder.rstrip('/')}/{name}[.]parquet"))


def run_stream(stream: DataFrame, on_batch, checkpoint: str) -> None:
    """Drain everything available through ``on_batch(df, epoch)``, with progress checkpointed."""
    query = (stream.writeStream.foreachBatch(on_batch).option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start())
    query.awaitTermination()


def stream_curate(stream: DataFrame, store: KeyedStore, checkpoint: str) -> DataFrame:
    def upsert(batch: DataFrame, epoch: int) -> None:
        store.upsert(_prepared(batch), batch_id=epoch)

    run_stream(stream, upsert, checkpoint)
    store.compact()
    return store.table()


def stream_curate_readings(spark: SparkSession, folder: str) -> DataFrame:
    """Keep the curated readings current from the landed readings read as a stream."""
    run = new_run_dir(spark, "stream_curated")
    store = readings_store(spark, f"{run}/table")
    return stream_curate(landed_stream(spark, folder), store, f"{run}/_progress").select(*CURATED_COLUMNS)


def stream_score(stream: DataFrame, model: linear.LinearModel, store: KeyedStore, checkpoint: str) -> DataFrame:
    def upsert(batch: DataFrame, epoch: int) -> None:
        scored = batch.select("unit", "cycle", "ingested_at", "reading_id", model.prediction().alias("prediction"))
        store.upsert(scored, batch_id=epoch)

    run_stream(stream, upsert, checkpoint)
    store.compact()
    return store.table()


def stream_score_readings(spark: SparkSession, folder: str) -> DataFrame:
    """Score readings as they land with a least squares model fitted once on the batch table."""
    rows = model_rows(spark, folder)
    model = linear.fit(rows.filter(F.col("split") == "train"), PRUNED_SENSORS, "label", "ols")
    run = new_run_dir(spark, "stream_scores")
    store = KeyedStore(spark, f"{run}/table", KEYS, ORDER, SCORE_COLUMNS)
    out = stream_score(landed_stream(spark, folder), model, store, f"{run}/_progress")
    return out.select("unit", "cycle", "ingested_at", "prediction")
