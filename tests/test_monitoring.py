"""Monthly refits, input drift and merged uploads, on small tables made up for the test."""

import datetime
import io
import zipfile

import numpy as np
import pytest

from cyclewise.columns import MEASUREMENTS
from cyclewise.plans import fleets, ingest, monitoring

SCHEMA = ("reading_id long, fleet string, unit long, cycle long, recorded_at timestamp_ntz, ingested_at timestamp_ntz, "
          + ", ".join(f"{c} double" for c in MEASUREMENTS) + ", source_file string")


def write(spark, folder, name, rows, schema=SCHEMA):
    spark.createDataFrame(rows, schema).write.mode("overwrite").parquet(f"{folder}/{name}.parquet")


def test_each_month_is_scored_by_the_engines_that_had_failed_before_it(spark, tmp_path):
    chance, start, rows = np.random.default_rng(3), datetime.datetime(2025, 1, 1), []
    # Engine 3 ends in January but its last reading arrives at the very start of March. Engine 4 never has a complete reading.
    for unit, first_day, late in ((1, 0, None), (2, 3, None), (3, 5, datetime.datetime(2025, 3, 1)), (4, 2, None), (5, 25, None), (6, 60, None), (7, 92, None)):
        for cycle in range(1, 13):
            at = start + datetime.timedelta(days=first_day + cycle)
            values = [float(v) for v in chance.normal(size=len(MEASUREMENTS))]
            if unit == 4 or (unit, cycle) == (5, 4):
                values[MEASUREMENTS.index("sensor2")] = (None, float("nan"))[cycle % 2]
            rows.append((len(rows), "F01", unit, cycle, at, late if late and cycle == 12 else at, *values, "made-up"))
    bench = [(9999, "F01", 6950000017, 1, start, start, *[1.0] * len(MEASUREMENTS), "made-up")]
    write(spark, tmp_path, "engine_cycles", rows + rows[:7] + bench)
    got = {r.month: r for r in monitoring.backtest_monthly_run(spark, str(tmp_path)).collect()}

    def features(r):
        return [1.0] + [r[6 + MEASUREMENTS.index(c)] for c in fleets.FEATURES]

    complete = [r for r in rows if all(v is not None and v == v for v in features(r))]
    want = {}
    for month in sorted({r[4].date().replace(day=1) for r in complete}):
        begin = datetime.datetime(month.year, month.month, 1)
        known = {u for u in range(1, 8) if all(max(r[4], r[5]) < begin for r in rows if r[2] == u)}
        train, test = [r for r in complete if r[2] in known], [r for r in complete if r[4].date().replace(day=1) == month]
        if len(train) >= 14:
            weights = np.linalg.lstsq(np.array([features(r) for r in train]), np.array([12.0 - r[3] for r in train]), rcond=None)[0]
            label = np.array([12.0 - r[3] for r in test])
            error = label - np.array([features(r) for r in test]) @ weights
            want[month] = (len({r[2] for r in train}), len(test), np.sqrt(np.mean(error**2)), np.mean(np.abs(error)), 1 - np.mean(error**2) / np.var(label))
    assert len(want) >= 3 and set(got) == set(want)
    for month, expected in want.items():
        r = got[month]
        assert (r.train_units, r.n, r.rmse, r.mae, r.r2) == pytest.approx(expected, rel=1e-6)


def test_share_gap_does_not_depend_on_blocks(spark):
    chance = np.random.default_rng(5)
    a, b = chance.integers(0, 40, 300), chance.integers(5, 50, 200)
    rows = [("x", float(v), int((a == v).sum()), int((b == v).sum())) for v in sorted({*a.tolist(), *b.tolist()})] + [("y", 1.0, 3, 0)]
    tallies = spark.createDataFrame(rows, "g string, v double, a long, b long")
    want = max(abs((a <= v).mean() - (b <= v).mean()) for v in range(51))
    for block_rows in (1, 7, 4096):
        got = {r.g: (r.a, r.b, r.gap) for r in monitoring.largest_share_gap(tallies, ["g"], "v", "a", "b", block_rows).collect()}
        assert got["x"] == (300, 200, pytest.approx(want)) and got["y"] == (3, 0, None)


def test_drift_compares_only_known_values_and_covers_new_sensors(spark, tmp_path):
    at = datetime.datetime(2025, 1, 1)

    def reading(i, fleet, value, other):
        return (i, fleet, i, 1, at, at, value, *[other] * (len(MEASUREMENTS) - 1), "made-up")

    fitted = [reading(i, " f01", float(i), 1.0) for i in (1, 2, 3, 4)] + [reading(9, "F01", float("nan"), None)]
    running = [(*reading(i, "F01", float(i), 2.0), 5.0) for i in (3, 4, 5, 6)] + [(*reading(7, "F02", 1.0, 1.0), None)]
    write(spark, tmp_path, "engine_cycles", fitted + fitted[:2])
    write(spark, tmp_path, "running_cycles", running, SCHEMA + ", sensor22 double")
    got = {(r.fleet, r.column_name): (r.n_fitted, r.n_running, r.drift) for r in monitoring.input_drift(spark, str(tmp_path)).collect()}
    assert len(got) == 2 * (len(MEASUREMENTS) + 1)
    assert got["F01", "op1"] == (4, 4, 0.5) and got["F01", "sensor3"] == (4, 4, 1.0)
    assert got["F01", "sensor22"] == (0, 4, None) and got["F02", "op1"] == (0, 1, None) and got["F02", "sensor22"] == (0, 0, None)


def zipped(**members):
    out = io.BytesIO()
    with zipfile.ZipFile(out, "w") as archive:
        for name, text in members.items():
            archive.writestr(f"logs/{name}.txt", text)
    return out.getvalue()


def test_an_engine_sent_again_is_kept_once(spark, tmp_path):
    first = ["1 1 0.5 1 2 3", "1 2 0 1 2 4", "1 2 0.5 1 2 5", "2 1 7 7 7 7", "bad line"]
    # The same engines with other white space, number formats, unit numbers and order of lines.
    again = "8\t1  7.0 7 7 7e0\r\n\n9 2 5e-1 1 2 5.0\n9 1 +.5 1.0 2 3"
    lines = [("b/train_1.txt", i + 1, line) for i, line in enumerate(first)]
    # One value fewer is a different engine, and so is zero instead of a missing value.
    lines += [("c/train_2.txt", 1, "2 1 7 7 7"), ("d/train_3.txt", 1, "2 1 7 7 7 0"), ("e/train_4.txt", 1, "3 1 7 7 7 -0")]
    archives = [("z.zip", zipped(train_a=again, train_b="4 3 1 1 1 1")), ("a.zip", zipped(train_c="5 3 1 1 1 1")), ("broken.zip", b"no archive")]
    write(spark, tmp_path, "log_lines", lines, "file_path string, line_no long, line string")
    write(spark, tmp_path, "log_archives", archives, "path string, content binary")
    rows = ingest.consolidate_uploads(spark, str(tmp_path)).collect()
    assert sorted((r.path, r.member, r.unit, r.cycle, r.rul, r.op1, r.sensor1) for r in rows) == [
        ("a.zip", "logs/train_c.txt", 5, 3, 0, 1.0, 1.0),
        ("b/train_1.txt", "", 1, 1, 1, 0.5, 3.0), ("b/train_1.txt", "", 1, 2, 0, 0.5, 5.0), ("b/train_1.txt", "", 2, 1, 0, 7.0, 7.0),
        ("c/train_2.txt", "", 2, 1, 0, 7.0, None), ("d/train_3.txt", "", 2, 1, 0, 7.0, 0.0)]
