"""Spark session defaults and the shared work folder.

Jobs write intermediate and result tables under a shared folder so that they
survive the loss of an executor and so that lineage can be cut. The folder is
``cyclewise.work.dir`` when set, otherwise ``spark.checkpoint.dir``. On a
cluster one of them must name shared storage. Only when neither is set (a
local session, as in tests) does the library pick a fresh temporary folder
and register it as the checkpoint folder.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

WORK_DIR_KEY = "cyclewise.work.dir"


def build_session(master: str = "local[*]", shuffle_partitions: int = 8, app_name: str = "cyclewise") -> SparkSession:
    """Create or return a session with adaptive execution and the UI off."""
    return (
        SparkSession.builder.master(master)
        .appName(app_name)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", "8g")
        .getOrCreate()
    )


def _checkpoint_dir(spark: SparkSession) -> str | None:
    jdir = spark.sparkContext._jsc.sc().getCheckpointDir()
    if jdir.isDefined():
        return jdir.get()
    return spark.conf.get("spark.checkpoint.dir", None)


def work_root(spark: SparkSession) -> str:
    """Return the shared folder for tables this library writes."""
    root = spark.conf.get(WORK_DIR_KEY, None)
    if root:
        _ensure_checkpoint_dir(spark, root)
        return root
    ckpt = _checkpoint_dir(spark)
    if ckpt:
        if not spark.sparkContext._jsc.sc().getCheckpointDir().isDefined():
            spark.sparkContext.setCheckpointDir(ckpt)
        return ckpt.rstrip("/") + "/cyclewise"
    if spark.sparkContext.master.split("[")[0] != "local":
        raise ValueError(f"a cluster needs a shared work folder: set {WORK_DIR_KEY} or spark.checkpoint.dir")
    # Local session with nothing configured: take a fresh private folder.
    root = tempfile.mkdtemp(prefix="cyclewise-")
    spark.conf.set(WORK_DIR_KEY, root)
    _ensure_checkpoint_dir(spark, root)
    return root


def lasting_root(spark: SparkSession) -> str:
    """Return the shared folder that a later session with the same settings finds again.

    Spark gives every session a checkpoint folder of its own below ``spark.checkpoint.dir``, which :func:`work_root` uses.
    """
    shared = spark.conf.get("spark.checkpoint.dir", None)
    if spark.conf.get(WORK_DIR_KEY, None) or not shared:
        return work_root(spark).rstrip("/")
    return shared.rstrip("/") + "/cyclewise"


def _ensure_checkpoint_dir(spark: SparkSession, root: str) -> None:
    if not spark.sparkContext._jsc.sc().getCheckpointDir().isDefined():
        spark.sparkContext.setCheckpointDir(os.path.join(root, "_checkpoints"))


def checkpointed(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the shared checkpoint folder and cut its lineage.

    Later stages then re-read the saved partitions instead of recomputing the
    plan, also when an executor is lost.
    """
    work_root(df.sparkSession)
    return df.checkpoint(eager=True)


def new_run_dir(spark: SparkSession, name: str) -> str:
    """Return a fresh, unique folder path under the work root for one job run."""
    return f"{work_root(spark).rstrip('/')}/{name}/run-{uuid.uuid4().hex[:12]}"


def ship_with_tasks(module) -> None:
    """Send ``module``'s functions to executors by value.

    Executors then run them without the package being installed on their
    Python path. Only modules that run code inside tasks call this.
    """
    from pyspark import cloudpickle

    cloudpickle.register_pickle_by_value(module)
