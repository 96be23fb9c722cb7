"""Small exact cases for operators, on rows the tests build themselves (made up for the tests)."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from cyclewise.functions.arrays import window_summary
from cyclewise.functions.hashing import key_uniform
from cyclewise.models import linear
from cyclewise.operators import diagnostics as D
from cyclewise.operators import history as H
from cyclewise.operators.labels import label_rul
from cyclewise.operators.ordering import global_rank, rank_within
from cyclewise.plans.forecasts import ranked_by_error
from cyclewise.sources.text_logs import parse_lines
from cyclewise.streaming.keyed_store import KeyedStore


def test_rul_counts_down_to_zero_over_gaps(spark):
    df = spark.createDataFrame([(1, 1), (1, 2), (1, 5)], "unit long, cycle long")
    got = {r["cycle"]: r["rul"] for r in label_rul(df).collect()}
    assert got == {1: 4, 2: 3, 5: 0}


def test_window_summary_statistics(spark):
    df = spark.createDataFrame([([1.0, 2.0, 4.0, 8.0],)], "x array<double>")
    got = df.select(*window_summary(F.col("x"), 4)).collect()[0]
    assert got[0] == pytest.approx(3.75)
    assert got[1] == pytest.approx(2.680951, abs=1e-6)
    assert (got[2], got[3]) == (1.0, 8.0)
    assert (got[4], got[5], got[6]) == pytest.approx((1.75, 3.0, 5.0))
    assert got[7] == pytest.approx(1.75)


def test_split_hash_of_known_key(spark):
    df = spark.createDataFrame([(1, 1)], "unit long, cycle long")
    assert df.select(key_uniform(42, "unit", "cycle")).collect()[0][0] == 794974939 / 2 ** 32


def test_metrics_of_small_predictions(spark):
    rows = [("m", i, 1, "test", float(y), float(p)) for i, (y, p) in enumerate(zip([0, 10, 20, 30, 40],
                                                                                 [1, 8, 23, 26, 45]))]
    sc = spark.createDataFrame(rows, "model string, unit long, cycle long, split string, label double, "
                                     "prediction double")
    m = D.model_metrics(sc).collect()[0]
    assert (m["mse"], m["mae"]) == pytest.approx((11.0, 3.0))
    assert m["rmse"] == pytest.approx(3.316625, abs=1e-6)
    assert m["r2"] == pytest.approx(0.945)
    hist = {r["bin"]: (r["bin_lo"], r["count"]) for r in D.residual_histogram(sc, bins=3).collect()}
    assert hist == {0: (-5.0, 2), 1: (-2.0, 1), 2: (1.0, 2)}
    by = {r["bin"]: r["mae"] for r in D.error_by_label_range(sc).collect()}
    assert by == {1: 1.0, 2: 2.0, 3: 3.0, 4: 4.0}
    last = {r["bin"]: r["mae"] for r in D.error_by_label_range(sc, include_max=True).collect()}
    assert last[4] == 4.5


def test_r2_is_null_for_constant_labels(spark):
    sc = spark.createDataFrame([("m", 1, 1, "test", 5.0, 4.0), ("m", 2, 1, "test", 5.0, 6.0)],
                               "model string, unit long, cycle long, split string, label double, prediction double")
    assert D.model_metrics(sc).collect()[0]["r2"] is None


def _xy(spark):
    return spark.createDataFrame([(float(x), float(2 * x + 1)) for x in range(4)], "x double, y double")


def test_linear_ridge_lasso_closed_forms(spark):
    df = _xy(spark)
    ols = linear.fit(df, ["x"], "y", "ols")
    ridge = linear.fit(df, ["x"], "y", "ridge", 1.0)
    lasso = linear.fit(df, ["x"], "y", "lasso", 1.0)
    assert (ols.coefficients[0], ols.intercept) == pytest.approx((2.0, 1.0))
    assert (ridge.coefficients[0], ridge.intercept) == pytest.approx((1.666667, 1.5), abs=1e-6)
    assert (lasso.coefficients[0], lasso.intercept) == pytest.approx((1.2, 2.2), abs=1e-9)


def test_lasso_meets_optimality_conditions(spark):
    rng = np.random.default_rng(3)
    x = rng.normal(size=(200, 4)) * [1.0, 10.0, 0.1, 5.0]
    y = x @ [1.0, 0.5, 0.0, -2.0] + rng.normal(size=200)
    df = spark.createDataFrame([tuple(map(float, r)) + (float(t),) for r, t in zip(x, y)],
                               "a double, b double, c double, d double, y double")
    m = linear.fit(df, ["a", "b", "c", "d"], "y", "lasso", 0.5)
    w = np.array(m.coefficients)
    resid = y - m.intercept - x @ w
    grad = x.T @ resid / len(y)
    for j in range(4):
        if w[j] != 0:
            assert grad[j] == pytest.approx(0.5 * math.copysign(1, w[j]), abs=1e-6)
        else:
            assert abs(grad[j]) <= 0.5 + 1e-6


def test_lasso_is_exact_on_nearly_collinear_features(spark):
    rng = np.random.default_rng(5)
    base = rng.normal(size=(300, 1))
    x = np.hstack([base + 1e-4 * rng.normal(size=(300, 1)) for _ in range(3)] + [rng.normal(size=(300, 1))])
    x = x * [100.0, 1.0, 0.01, 3.0]
    y = 2.0 * base[:, 0] - x[:, 3] + 0.1 * rng.normal(size=300)
    df = spark.createDataFrame([tuple(map(float, r)) + (float(t),) for r, t in zip(x, y)],
                               "a double, b double, c double, d double, y double")
    m = linear.fit(df, ["a", "b", "c", "d"], "y", "lasso", 0.05)
    w = np.array(m.coefficients)
    resid = y - m.intercept - x @ w
    grad = x.T @ resid / len(y)
    for j in range(4):
        if w[j] != 0:
            assert grad[j] == pytest.approx(0.05 * math.copysign(1, w[j]), abs=1e-6)
        else:
            assert abs(grad[j]) <= 0.05 + 1e-6


def _history(spark, losses):
    rows = [(7, "m", e + 1, "validation", "loss", float(v), e) for e, v in enumerate(losses)]
    return spark.createDataFrame(rows, "run_id long, model string, epoch int, split string, metric string, "
                                       "value double, logged_at long").withColumn(
        "logged_at", F.timestamp_seconds("logged_at"))


def test_early_stop_example(spark):
    stops = H.early_stop_points(H.clean_log(_history(spark, [5, 4, 4, 4.5, 3])), patience=2).collect()[0]
    assert (stops["stop_epoch"], stops["best_epoch"], stops["best_loss"]) == (4, 2, 4.0)


def test_plateau_halves_after_patience(spark):
    losses = [1.0, 0.9, 0.9, 0.9, 0.9, 0.9, 0.9, 0.8]
    got = H.plateau_changes(H.clean_log(_history(spark, losses)), patience=5).collect()
    assert [(r["epoch"], r["learning_rate"]) for r in got] == [(7, 0.0005)]


def test_parser_skips_blank_and_flags_short_lines(spark):
    # Made-up upload lines: tabs, repeated and trailing spaces, a blank line and a 25-field line.
    full = " ".join(str(v) for v in range(1, 27))
    lines = [("f", 1, full.replace(" ", "\t", 3) + "   \r"), ("f", 2, "   "), ("f", 3, "  " + full.replace(" ", "  ")),
             ("f", 4, " ".join(str(v) for v in range(1, 26)))]
    df = spark.createDataFrame(lines, "file_path string, line_no long, line string")
    got = {r["line_no"]: r for r in parse_lines(df, ["file_path"]).collect()}
    assert sorted(got) == [1, 3, 4]
    assert [got[i]["malformed"] for i in (1, 3, 4)] == [False, False, True]
    assert got[1]["sensor21"] == 26.0 and got[4]["unit"] is None


def test_global_rank_is_exact_with_one_hot_key(spark):
    rows = [(1, c) for c in range(3000)] + [(k, c) for k in range(2, 40) for c in range(5)]
    df = spark.createDataFrame(rows, "unit long, cycle long").repartition(7)
    ranked, n = global_rank(df, ["unit", "cycle"], "r", num_partitions=5)
    within = rank_within(ranked, ["unit"], "r").collect()
    assert n == len(rows)
    assert sorted(r["r"] for r in within) == list(range(1, n + 1))
    assert all(r["rn"] == r["cycle"] + 1 for r in within)


def test_keyed_store_reruns_are_harmless(spark, tmp_path):
    store = KeyedStore(spark, str(tmp_path / "store"), ["k"], ["t"], ["k", "t", "v"])
    a = spark.createDataFrame([(1, 1, "a"), (2, 1, "b")], "k long, t long, v string")
    b = spark.createDataFrame([(1, 2, "c"), (2, 0, "late")], "k long, t long, v string")
    store.upsert(a, batch_id=0)
    store.upsert(b, batch_id=1)
    store.upsert(b, batch_id=1)
    assert set(store.done_batches()) == {0, 1}
    got = {r["k"]: r["v"] for r in store.table().collect()}
    assert got == {1: "c", 2: "b"}
    store.compact()
    assert {r["k"]: r["v"] for r in store.table().collect()} == got


def test_a_compacted_table_is_read_without_grouping_it_again(spark, tmp_path, capsys):
    store = KeyedStore(spark, str(tmp_path / "store"), ["k"], ["t"], ["k", "t"])
    store.upsert(spark.createDataFrame([(1, 1), (1, 2), (None, 1), (None, 3)], "k long, t long"), batch_id=0)
    store.compact()
    store.table().explain()
    plan = capsys.readouterr().out
    assert "parquet" in plan and "Aggregate" not in plan and "Exchange" not in plan
    assert {(r["k"], r["t"]) for r in store.table().collect()} == {(1, 2), (None, 3)}


def test_day_batches_resume_after_a_stop(spark, tmp_path):
    from cyclewise.columns import CURATED_COLUMNS
    from cyclewise.operators.curate import curate_readings
    from cyclewise.plans import streams

    # Made-up readings: a re-delivery, a later correction on another day, and a late row.
    sensors = {c: 1.0 for c in CURATED_COLUMNS if c.startswith(("op", "sensor"))}

    def row(rid, unit, cycle, day, value, fleet="F01"):
        r = dict(sensors, reading_id=rid, fleet=fleet, unit=unit, cycle=cycle, source_file="f",
                 recorded_at=f"2024-01-0{min(day, 9)} 00:00:00", ingested_at=f"2024-01-{day:02d} 10:00:00")
        r["sensor2"] = value
        return r

    data = [row(1, 7, 1, 1, 10.0), row(1, 7, 1, 1, 10.0), row(2, 7, 2, 2, 20.0, " f01"),
            row(3, 7, 1, 5, 11.0), row(4, 8, 1, 9, 30.0), row(5, 7, 3, 12, 40.0)]
    landed = (spark.createDataFrame(data).select(*CURATED_COLUMNS)
              .withColumn("recorded_at", F.to_timestamp_ntz("recorded_at"))
              .withColumn("ingested_at", F.to_timestamp_ntz("ingested_at")))
    store = streams.readings_store(spark, str(tmp_path / "merged"))
    # A first run that stops after the first days, then a full run that resumes with one day per job.
    streams.merge_batches(spark, landed.filter(F.dayofmonth("ingested_at") <= 2), store, days_per_job=1)
    done_before = store.done_batches()
    out = streams.merge_batches(spark, landed, store, days_per_job=1)
    assert set(done_before) < set(store.done_batches())
    want = curate_readings(landed).collect()
    assert sorted(map(tuple, out.collect())) == sorted(map(tuple, want))
    assert {(r["unit"], r["cycle"]): r["sensor2"] for r in out.collect()} == {(7, 1): 11.0, (7, 2): 20.0,
                                                                               (8, 1): 30.0, (7, 3): 40.0}


def test_late_batches_survive_a_compaction(spark, tmp_path):
    store = KeyedStore(spark, str(tmp_path / "store"), ["k"], ["t"], ["k", "t"])
    store.upsert(spark.createDataFrame([(1, 1)], "k long, t long"), batch_id=9)
    store.compact()
    store.upsert(spark.createDataFrame([(2, 1)], "k long, t long"), batch_id=3)
    store.upsert(spark.createDataFrame([(3, 1)], "k long, t long"), batch_id=9)
    assert sorted(r["k"] for r in store.table().collect()) == [1, 2, 3]
    store.compact()
    assert sorted(r["k"] for r in store.table().collect()) == [1, 2, 3]


def test_damaged_archives_are_listed_and_give_no_rows(spark):
    import io
    import zipfile

    from cyclewise.sources.archives import archive_members

    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        archive.writestr("a/train_f01.txt", "1 2 3\n" * 500)
    good = buffer.getvalue()
    damaged = bytearray(good)  # deliberately corrupted: the packed bytes no longer unpack
    damaged[50:60] = b"\xff" * 10
    rows = [("good", good), ("damaged", bytes(damaged)), ("text", b"no archive"), ("none", None)]
    got = archive_members(spark.createDataFrame(rows, "path string, content binary")).collect()
    assert {r["path"]: (r["member"], r["unreadable"]) for r in got} == {
        "good": ("a/train_f01.txt", False), "damaged": (None, True), "text": (None, True), "none": (None, True)}


def test_streamed_table_may_be_a_folder_of_part_files(spark, tmp_path):
    from cyclewise.plans import streams

    spark.range(40).repartition(5).write.parquet(str(tmp_path / "ticks.parquet"))
    seen = []
    stream = streams.landed_stream(spark, str(tmp_path), "ticks", files_per_trigger=2)
    streams.run_stream(stream, lambda batch, epoch: seen.extend(r["id"] for r in batch.collect()), str(tmp_path / "progress"))
    assert sorted(seen) == list(range(40))


def test_errors_are_ranked_by_several_tasks(spark):
    rows = [(k % 7, k, float(k * 37 % 101)) for k in range(400)]
    ranked = ranked_by_error(spark.createDataFrame(rows, "series_id long, pos long, abs_error double"))
    got = ranked.withColumn("task", F.spark_partition_id()).orderBy("error_rank").collect()
    assert [(r.series_id, r.pos, r.abs_error) for r in got] == sorted(rows, key=lambda r: (-r[2], r[0], r[1]))
    assert [r.error_rank for r in got] == list(range(1, 401)) and len({r.task for r in got}) > 1
