"""A keyed table kept current by idempotent batch upserts.

The table holds one row per key; a new row replaces the stored one when it is
larger under a fixed order (for readings: later ``ingested_at``, then larger
``reading_id``). That rule is a maximum, so merging is associative,
commutative and idempotent, and the store is written merge-on-read:

* ``deltas/batch=<id>/attempt=<uuid>/``: each upsert writes the batch's own
  winners per key under a fresh attempt folder;
* ``commits/``: one row per committed attempt (batch id, attempt path,
  commit time). An attempt counts only once its commit row exists, so a job
  stopped mid-batch leaves an uncommitted attempt that readers ignore;
* ``bases/<uuid>/``: compactions. Each records which attempts it covers, so
  a batch that is committed later is read whatever its number.

Re-running a batch adds a second committed attempt with the same rows, which
changes nothing; a restart asks :meth:`KeyedStore.done_batches` and skips
them. Nothing is ever deleted, so no reader sees a half-written table.
"""

from __future__ import annotations

import time
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cyclewise.operators.curate import latest_per_key

COMMIT_SCHEMA = "batch long, kind string, path string, base string, n_rows long, committed_ms long"


class KeyedStore:
    def __init__(self, spark: SparkSession, root: str, keys: list[str], order: list[str], columns: list[str]):
        self.spark = spark
        self.root = root.rstrip("/")
        self.keys = keys
        self.order = order
        self.columns = columns

    # -- commit log ----------------------------------------------------------

    def _commits(self) -> DataFrame | None:
        try:
            return self.spark.read.schema(COMMIT_SCHEMA).parquet(f"{self.root}/commits")
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            return None

    def _commit(self, rows: list[tuple]) -> None:
        now = int(time.time() * 1000)
        data = [(*row, now) for row in rows]
        self.spark.createDataFrame(data, COMMIT_SCHEMA).coalesce(1).write.mode("append").parquet(
            f"{self.root}/commits")

    def done_batches(self) -> dict[int, int | None]:
        """Committed batches with the most landed rows that a commit of each recorded (null if none did)."""
        commits = self._commits()
        if commits is None:
            return {}
        rows = commits.filter(F.col("kind") == "delta").groupBy("batch").agg(F.max("n_rows").alias("n_rows"))
        return {r["batch"]: r["n_rows"] for r in rows.collect()}

    # -- writes ----------------------------------------------------------------

    def upsert(self, rows: DataFrame, batch_col: str | None = None, batch_id: int | None = None,
               batches: list[int] | None = None, sizes: dict[int, int] | None = None) -> None:
        """Merge rows into the store as one or more batches.

        With ``batch_col``, every distinct value is its own batch (written in
        one job, committed together; ``batches`` lists them when the caller
        knows them); otherwise all rows form ``batch_id``. ``sizes`` are the
        batches' landed rows, recorded so that a later run can see growth.
        """
        attempt = uuid.uuid4().hex[:12]
        path = f"{self.root}/deltas/attempt={attempt}"
        part = [batch_col] if batch_col else []
        if batch_col:
            # Contiguous ranges of (batch, key): each batch is written by one task, or by a few when it is
            # large, instead of every task writing a small file into every batch folder. The range layout
            # also serves the grouping below, so it adds no shuffle.
            parts = int(self.spark.conf.get("spark.sql.shuffle.partitions"))
            rows = rows.repartitionByRange(parts, batch_col, *self.keys)
        winners = latest_per_key(rows, part + self.keys, self.order, part + self.columns)
        if not batch_col:
            winners = winners.withColumn("_batch", F.lit(int(batch_id)).cast("long"))
            batch_col = "_batch"
        winners = winners.withColumnRenamed(batch_col, "batch")
        winners.write.mode("errorifexists").partitionBy("batch").parquet(path)
        if batch_id is not None:
            batches = [int(batch_id)]
        elif batches is None:
            batches = [r["batch"] for r in self.spark.read.parquet(path).select("batch").distinct().collect()]
        sizes = sizes or {}
        self._commit([(int(b), "delta", f"{path}/batch={b}", None, sizes.get(b)) for b in sorted(batches)])

    def compact(self) -> None:
        """Write the merged table as a new base and record the attempts it covers."""
        commits = self._commits()
        if commits is None:
            return
        log = commits.collect()
        path = f"{self.root}/bases/{uuid.uuid4().hex[:12]}"
        self._merged(log).write.mode("errorifexists").parquet(path)
        covered = {(r["batch"], r["path"]) for r in log if r["kind"] == "delta"}
        self._commit([(-1, "base", path, path, None)] + [(b, "covered", p, path, None) for b, p in sorted(covered)])

    # -- reads -----------------------------------------------------------------

    def table(self) -> DataFrame:
        """The current table: the latest base merged with every committed attempt that it does not cover."""
        commits = self._commits()
        if commits is None:
            raise RuntimeError(f"no committed batches under {self.root}")
        return self._merged(commits.collect())

    def _merged(self, log: list) -> DataFrame:
        bases = sorted((r["committed_ms"], r["path"]) for r in log if r["kind"] == "base")
        base = bases[-1][1] if bases else None
        covered = {r["path"] for r in log if r["kind"] == "covered" and r["base"] == base}
        deltas = sorted({r["path"] for r in log if r["kind"] == "delta"} - covered)
        parts = [self.spark.read.parquet(base).select(*self.columns)] if base else []
        if deltas:  # one scan over all attempts, however many there are
            parts.append(self.spark.read.option("basePath", f"{self.root}/deltas").parquet(*deltas).select(*self.columns))
        if not parts:
            raise RuntimeError(f"no committed batches under {self.root}")
        if not deltas:  # a base holds one row per key
            return parts[0]
        merged = parts[0] if len(parts) == 1 else parts[0].unionByName(parts[1])
        return latest_per_key(merged, self.keys, self.order, self.columns).select(*self.columns)
