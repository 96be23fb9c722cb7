"""Running engines and comparisons between fleets, on small tables made up for the test."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from cyclewise.columns import MEASUREMENTS
from cyclewise.plans import fleets

SCHEMA = ("reading_id long, fleet string, unit long, cycle long, recorded_at timestamp_ntz, ingested_at timestamp_ntz, "
          + ", ".join(f"{c} double" for c in MEASUREMENTS) + ", source_file string")


class Landed:
    """Made-up landed readings, written as the tables a job reads."""

    def __init__(self, spark, folder):
        self.spark, self.folder, self.chance, self.next_id = spark, str(folder), np.random.default_rng(7), 0

    def reading(self, unit, cycle, fleet="F01", day=1, **values):
        self.next_id += 1
        sensors = {c: float(self.chance.normal()) for c in MEASUREMENTS} | values
        return (self.next_id, fleet, unit, cycle, np.datetime64("2025-01-01").astype("O"), np.datetime64(f"2025-01-{day:02d}").astype("O"),
                *[sensors[c] for c in MEASUREMENTS], "made-up")

    def write(self, name, rows):
        import datetime

        rows = [tuple(datetime.datetime(v.year, v.month, v.day) if isinstance(v, datetime.date) else v for v in r) for r in rows]
        self.spark.createDataFrame(rows, SCHEMA).write.mode("overwrite").parquet(f"{self.folder}/{name}.parquet")


@pytest.fixture
def landed(spark, tmp_path):
    return Landed(spark, tmp_path)


def values_of(rows):
    return np.array([[r[6 + MEASUREMENTS.index(c)] for c in fleets.FEATURES] for r in rows])


def fitted_by_hand(rows, label):
    x = np.column_stack([np.ones(len(rows)), values_of(rows)])
    weights = np.linalg.lstsq(x, np.array(label, float), rcond=None)[0]
    return lambda others: np.column_stack([np.ones(len(others)), values_of(others)]) @ weights


def test_running_engines_are_scored_but_never_fitted(spark, landed):
    failed = [landed.reading(u, c) for u in (1, 2, 3) for c in range(1, 21)]
    bench = [landed.reading(6950000017, c) for c in (5, 9)]
    running = [landed.reading(10, 1), landed.reading(10, 2), landed.reading(10, 3, sensor2=None), landed.reading(11, 7, sensor3=float("nan")),
               landed.reading(12, 4), landed.reading(12, 4, day=3)]
    incomplete = landed.reading(3, 25, sensor21=None)
    landed.write("engine_cycles", [*failed, *failed[:5], incomplete, *bench])
    landed.write("running_cycles", running + running[:2])
    got = {r.unit: (r.cycle, r.rul_estimate) for r in fleets.unit_rul_forecast(spark, landed.folder).collect()}
    # The incomplete reading of engine 3 is no row of the fit, but it is the engine's last cycle.
    predict = fitted_by_hand(failed, [(25 if r[2] == 3 else 20) - r[3] for r in failed])
    want = predict([bench[1], running[1], running[5]]).clip(0)
    assert set(got) == {6950000017, 10, 11, 12} and got[11] == (None, None)
    assert [got[u][0] for u in (6950000017, 10, 12)] == [9, 2, 4]
    assert [got[u][1] for u in (6950000017, 10, 12)] == pytest.approx(want)
    landed.write("running_cycles", [landed.reading(10, 2, **{c: 1e6 for c in fleets.FEATURES}), *running[::-1]][1:])
    again = {r.unit: (r.cycle, r.rul_estimate) for r in fleets.unit_rul_forecast(spark, landed.folder).collect()}
    assert again[12] == pytest.approx(got[12])


def test_transfer_equals_separate_fits_of_each_fleet(spark, landed):
    fleet_of = {u: ("F01", "F02")[u % 2] for u in range(1, 21)} | {50: "F03"}
    rows = [landed.reading(u, c, fleet=f" {f.lower()} " if c == 1 else f, sensor7=None, sensor2=100.0 * (f == "F02") + landed.chance.normal())
            for u, f in fleet_of.items() for c in range(1, 9 if u != 50 else 4)]
    landed.write("engine_cycles", [*rows, landed.reading(6950000017, 3)])
    from cyclewise.operators import splits

    sides = {r.unit: r.split for r in splits.holdout_split(spark.createDataFrame([(u,) for u in fleet_of], "unit long"), ["unit"]).collect()}
    got = {(r.train_fleet, r.test_fleet): r for r in fleets.fleet_transfer_run(spark, landed.folder).collect()}

    def part(fleet, side):
        return [r for r in rows if fleet_of[r[2]] == fleet and sides[r[2]] == side]

    def life(part):
        return np.array([(8 if r[2] != 50 else 3) - r[3] for r in part], float)

    tested = [f for f in ("F01", "F02", "F03") if part(f, "test")]
    assert set(got) == {(a, b) for a in ("F01", "F02") for b in tested}  # F03 has too few readings to fit
    for (a, b), r in got.items():
        error = life(part(b, "test")) - fitted_by_hand(part(a, "train"), life(part(a, "train")))(part(b, "test"))
        assert r.n == len(error) and r.rmse == pytest.approx(np.sqrt(np.mean(error**2)), rel=1e-6)
        assert r.mae == pytest.approx(np.mean(np.abs(error)), rel=1e-6)
        assert r.r2 == pytest.approx(1 - np.mean(error**2) / np.var(life(part(b, "test"))), rel=1e-6)
