"""Series read from text files, and forecasts past their end. All values are made up."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from cyclewise.plans.forecasts import forecast_series_ahead
from cyclewise.plans.series import ingest_series_text


def test_values_ids_and_positions_come_back_exactly(spark, tmp_path):
    series = {"life/A b": ["1.5", " \t2e3 ", "", "NaN", "  ", "-Infinity\r", "0.1", "4.9E-324"], "life/a b": ["7"], "": ["8"], "=%/é ": ["9", "9"], "none": ["", " "]}
    for number, lines in enumerate(series.values()):
        (tmp_path / f"s{number}").mkdir()
        (tmp_path / f"s{number}" / "part-0.txt").write_text("\n".join(lines) + "\n", newline="")
    long = [str(k * 0.1) if k % 7 else "" for k in range(5000)]
    (tmp_path / "long").mkdir()
    (tmp_path / "long" / "a.txt").write_text("\n".join(long[:4000]))
    (tmp_path / "long" / "b.txt").write_text("\n".join([*long[4000:], "no number"]))
    names = spark.createDataFrame([(f"s{k}", name) for k, name in enumerate(series)] + [("long", "long")], "folder string, series_id string")
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "1000b")
    try:
        table = ingest_series_text(spark, str(tmp_path), names)
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    got = {}
    for r in table.orderBy("series_id", "pos").collect():
        got.setdefault(r.series_id, []).append((r.pos, r.value))
    assert set(got) == {"life/A b", "life/a b", "", "=%/é ", "long"}
    first = got["life/A b"]
    assert [p for p, _ in first] == [1, 2, 3, 4, 5, 6] and math.isnan(first[2][1])
    assert [v for k, (_, v) in enumerate(first) if k != 2] == [1.5, 2000.0, -math.inf, 0.1, 5e-324]
    assert got["=%/é "] == [(1, 9.0), (2, 9.0)] and got[""] == [(1, 8.0)]
    assert got["long"] == [(k + 1, v) for k, v in enumerate(float(x) for x in long if x)]
    rejected = spark.read.parquet(table.inputFiles()[0].rsplit("/series/", 1)[0] + "/rejected").select(F.col("line")).collect()
    assert [r.line for r in rejected] == ["no number"]


def test_forecasts_follow_one_least_squares_model_and_stay_above_zero(spark, tmp_path):
    chance = np.random.default_rng(2)
    series = {name: np.cumsum(chance.normal(-1, 2, 60)) + start for name, start in (("a", 300.0), ("A", 40.0), ("b ", 90.0))}
    series["odd"] = np.r_[series["a"][:30], np.nan]
    rows = [(name, 3 * k, float(v)) for name, values in series.items() for k, v in enumerate(values)]
    rows += [("a", 1, None), ("short", 1, 5.0), *rows[:7]]
    spark.createDataFrame(rows, "series_id string, pos long, value double").write.parquet(f"{tmp_path}/life_series.parquet")
    windows = [w for v in series.values() for w in np.lib.stride_tricks.sliding_window_view(v, 11) if np.isfinite(w).all()]
    x = np.array(windows)
    weights = np.linalg.lstsq(np.column_stack([np.ones(len(x)), x[:, :10]]), x[:, 10], rcond=None)[0]
    got = {(r.series_id, r.step): r.forecast for r in forecast_series_ahead(spark, str(tmp_path)).collect()}
    assert set(got) == {(name, step) for name in series for step in range(1, 11)}
    for name in ("a", "A", "b "):
        values = list(series[name])
        for step in range(1, 11):
            values.append(max(0.0, weights[0] + weights[1:] @ values[-10:]))
            assert got[name, step] == pytest.approx(values[-1], rel=1e-6, abs=1e-6)
    assert got["A", 10] == 0.0 and {got["odd", step] for step in range(1, 11)} == {None}
