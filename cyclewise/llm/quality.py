"""Text quality scores from random Fourier features, ridge regression and isotonic calibration.

Each text is reduced to a few statistics, once. A fixed random projection with
cosines turns them into features whose inner products approximate a Gaussian
kernel. Ridge regression on these needs only sums of products, which every
partition adds up for itself. A monotone step function, fitted on labelled
rows that the regression did not see, turns its output into a probability.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType

from cyclewise.llm.spot_signatures import ANCHORS
from cyclewise.llm.storage import in_small_batches, written
from cyclewise.llm.words import text_bytes, word_hashes

#: At most this many labelled rows are used for fitting, chosen by a hash of the key.
FIT_ROWS = 200_000
FEATURES = 384
PENALTY = 1e-3
THRESHOLD = 0.3
SEED = 7
_FIT_PARTS = 16
_TEXTS_AT_ONCE = 1000
_CLASSES = [b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"abcdefghijklmnopqrstuvwxyz", b"0123456789", b" \t", b"\n", b".,;:", b"!?",
            b"|<>{}[]()=+*/\\_#@&%$^~`", bytes(range(128, 256))]
STATISTICS = len(_CLASSES) + 8


def _share_distinct(values: np.ndarray) -> float:
    return len(np.unique(values)) / len(values) if len(values) else 1.0


def statistics_of(texts: pa.Array) -> np.ndarray:
    """One row of statistics per text: shares of character classes, length, word lengths and kinds of repetition."""
    data, offsets = text_bytes(texts)
    size = np.maximum(np.diff(offsets), 1)
    columns = []
    for members in _CLASSES:
        table = np.zeros(256, bool)
        table[list(members)] = True
        columns.append(np.diff(np.r_[0, np.cumsum(table[data])][offsets]) / size)
    words, starts = word_hashes(texts)
    count = np.maximum(np.diff(starts), 1)
    anchors = np.unique(word_hashes(pa.array(ANCHORS))[0])
    known = anchors[np.minimum(np.searchsorted(anchors, words), len(anchors) - 1)] == words
    again = np.r_[False, words[1:] == words[:-1]]
    lines = [(text.as_py() or "").split("\n") for text in texts]
    columns += [
        np.log1p(np.diff(offsets)), np.log1p(np.diff(starts)), np.minimum(size / count, 50) / 10,
        np.diff(np.r_[0, np.cumsum(known)][starts]) / count, np.diff(np.r_[0, np.cumsum(again)][starts]) / count,
        [_share_distinct(words[a:b]) for a, b in zip(starts[:-1], starts[1:])],
        [_share_distinct(words[a : b - 1] * np.uint64(3) + words[a + 1 : b]) if b > a else 1.0 for a, b in zip(starts[:-1], starts[1:])],
        [len(set(parts)) / len(parts) for parts in lines],
    ]
    return np.column_stack(columns)


def _statistics(batches):
    for batch in batches:
        for start in range(0, batch.num_rows, _TEXTS_AT_ONCE):
            part = batch.slice(start, _TEXTS_AT_ONCE)
            values = statistics_of(part.column("text"))
            yield part.drop_columns(["text"]).append_column(
                "statistics", pa.ListArray.from_arrays(np.arange(len(values) + 1, dtype=np.int32) * STATISTICS, values.ravel()))


@dataclass(frozen=True)
class QualityModel:
    """Everything needed to score statistics: scaling, projection, weights and the calibration steps."""

    mean: np.ndarray
    spread: np.ndarray
    weights: np.ndarray
    raw: np.ndarray
    calibrated: np.ndarray

    def features(self, statistics: np.ndarray) -> np.ndarray:
        random = np.random.default_rng(SEED)
        directions = random.normal(size=(STATISTICS, FEATURES)) / np.sqrt(STATISTICS)
        phases = random.uniform(0, 2 * np.pi, FEATURES)
        scaled = np.clip((statistics - self.mean) / self.spread, -8, 8)
        waves = scaled @ directions
        waves += phases
        np.cos(waves, out=waves)
        waves *= np.sqrt(2 / FEATURES)
        return np.column_stack([waves, np.ones(len(scaled))])

    def margin(self, statistics: np.ndarray) -> np.ndarray:
        parts = [self.features(statistics[k:k + _TEXTS_AT_ONCE]) @ self.weights for k in range(0, len(statistics), _TEXTS_AT_ONCE)]
        return np.concatenate(parts) if parts else np.zeros(0)

    def score(self, statistics: np.ndarray) -> np.ndarray:
        """Calibrated probability; a hundredth of the uncalibrated one keeps texts on one calibration step in order."""
        margin = self.margin(statistics)
        return 0.99 * np.interp(margin, self.raw, self.calibrated) + 0.01 / (1 + np.exp(-4 * (margin - 0.5)))


def _matrix(lists: pd.Series) -> np.ndarray:
    return np.stack(lists.to_list()) if len(lists) else np.zeros((0, STATISTICS))


def _apply(function: Callable[[np.ndarray], np.ndarray]) -> Column:
    @F.pandas_udf(DoubleType())
    def values(statistics: pd.Series) -> pd.Series:
        return pd.Series(function(_matrix(statistics)))

    return values(F.col("statistics"))


def fit_quality(labelled: DataFrame) -> QualityModel:
    """Fit on ``statistics`` and ``label`` (0 or 1) of at most ``FIT_ROWS`` rows; without rows every score is near one half."""
    rows = labelled.where("label is not null").withColumn("_at", F.xxhash64(F.lit(SEED), "key"))
    total = rows.count()
    if not total:
        zero = np.zeros(STATISTICS)
        return QualityModel(zero, zero + 1, np.zeros(FEATURES + 1), np.zeros(1), np.full(1, 0.5))
    if total > FIT_ROWS:
        rows = rows.where(F.pmod("_at", F.lit(1_000_000)) < int(1_000_000 * FIT_ROWS / total))
    rows = written(rows.repartition(_FIT_PARTS), "quality-labels")
    moments = rows.agg(*[f(F.col("statistics")[k]) for f in (F.avg, F.stddev_pop) for k in range(STATISTICS)]).first()
    model = QualityModel(np.array(moments[:STATISTICS]), np.maximum(np.array(moments[STATISTICS:]), 1e-6),
                         np.zeros(FEATURES + 1), np.zeros(1), np.zeros(1))
    held_back = F.pmod(F.shiftright("_at", 20), F.lit(4)) == 0

    def products(batches):
        total = np.zeros((FEATURES + 1, FEATURES + 2))
        for batch in batches:
            frame = batch.to_pandas()
            features = model.features(_matrix(frame["statistics"]))
            total += features.T @ np.column_stack([features, frame["label"]])
        yield pa.RecordBatch.from_arrays([pa.array([total.tobytes()], pa.binary())], ["products"])

    sums = sum(np.frombuffer(row.products) for row in
               rows.where(~held_back).select("statistics", "label").mapInArrow(products, "products binary").collect())
    sums = np.reshape(sums, (FEATURES + 1, FEATURES + 2))
    penalty = np.eye(FEATURES + 1) * PENALTY * max(1.0, sums[-1, -2]) / FEATURES
    weights = np.linalg.solve(sums[:, :-1] + penalty, sums[:, -1])
    model = QualityModel(model.mean, model.spread, weights, model.raw, model.calibrated)
    steps = rows.where(held_back).select(_apply(model.margin).alias("features"), F.col("label").cast("double").alias("label"))
    if steps.isEmpty():
        return QualityModel(model.mean, model.spread, weights, np.array([0.0, 1.0]), np.array([0.0, 1.0]))
    fitted = IsotonicRegression().fit(steps)
    return QualityModel(model.mean, model.spread, weights, fitted.boundaries.toArray(), fitted.predictions.toArray())


def score_quality(docs: DataFrame, labels: DataFrame, held_out: Column | None = None, text: str = "text", key: str = "doc_id",
                  label: str = "quality", threshold: float = THRESHOLD) -> DataFrame:
    """Score every whole text: columns ``score`` (0 to 1, higher is better) and ``predicted`` (1 from ``threshold`` on).

    Returns ``docs`` without ``text``. ``labels`` holds ``key`` and ``label``; rows for which ``held_out`` is true
    teach nothing. Only the text is an input of a score. Null counts as an
    empty text. A key that is null or has no label is scored like any other;
    repeated rows get equal scores. Existing columns named ``score``,
    ``predicted`` or ``statistics`` are replaced.
    """
    in_small_batches(docs.sparkSession)
    docs = docs.drop(*({"score", "predicted", "statistics"} - {text, key}))
    docs = docs.withColumnRenamed(text, "text")
    schema = docs.drop("text").schema.add("statistics", ArrayType(DoubleType()))
    known = written(docs.mapInArrow(_statistics, schema), "text-statistics")
    taught = labels.where(f"{label} is not null").groupBy(key).agg(F.max(label).alias("label"))
    usable = known.where(~F.coalesce(held_out, F.lit(False))) if held_out is not None else known
    model = fit_quality(usable.select(key, "statistics").join(taught, key).select(F.col(key).alias("key"), "statistics", "label"))
    return known.withColumn("score", _apply(model.score)).withColumn(
        "predicted", (F.col("score") >= threshold).cast("int")).drop("statistics")
