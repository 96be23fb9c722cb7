"""Least squares, ridge and lasso fitted from distributed second moments.

Two aggregations compute, per group (all rows, or one per cross-validation
fold), the row count, the means and the population covariance matrix of the
features and the label; products are taken of mean-shifted values, so
unscaled sensors in the thousands lose no precision. The moments are ``(F + 1)^2`` numbers per group, whatever the row
count; the solve happens on them in NumPy:

* least squares: ``Cxx w = Cxy``; a feature constant over the fitting rows
  gets weight 0;
* ridge, minimising ``SSE + alpha * |w|^2`` with an unpenalised intercept:
  ``(n Cxx + alpha I) w = n Cxy``;
* lasso, minimising ``SSE / 2n + alpha * |w|_1``: cyclic coordinate descent on
  the covariance matrix, run to a tight tolerance.

Moments of several folds combine exactly, so a cross-validated search over
any number of penalties needs a single pass over the data.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce
from operator import and_

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def is_complete(features: list[str]) -> Column:
    """True for rows whose features are all neither null nor NaN."""
    return reduce(and_, [F.col(f).isNotNull() & ~F.isnan(F.col(f)) for f in features])


def complete_rows(df: DataFrame, features: list[str]) -> DataFrame:
    return df.filter(is_complete(features))


@dataclass
class Moments:
    n: float
    mean: np.ndarray  # features then label
    cov: np.ndarray  # population covariance, features then label

    def merge(self, other: "Moments") -> "Moments":
        n = self.n + other.n
        if n == 0:
            return self
        d = other.mean - self.mean
        mean = self.mean + d * (other.n / n)
        cov = (self.n * self.cov + other.n * other.cov + np.outer(d, d) * (self.n * other.n / n)) / n
        return Moments(n, mean, cov)


def moments(df: DataFrame, features: list[str], label: str, group: str | None = None) -> dict:
    """Moments of ``features + [label]`` per value of ``group`` (key ``None`` without a group).

    A first aggregation finds each group's means; the second sums the products
    of the mean-shifted values, one sum per product, so the covariance is
    formed without cancellation and each task sends one row per group. All
    groups' moments reach the driver, so there should be few. Rows without a group are left out.
    """
    cols = features + [label]
    d = len(cols)
    keys = [group] if group else []
    means = df.groupBy(*keys).agg(*[F.avg(F.col(c).cast("double")).alias(f"_s{i}") for i, c in enumerate(cols)]).collect()
    shifts = {r[group] if group else None: np.array([r[f"_s{i}"] or 0.0 for i in range(d)]) for r in means}
    if group:
        table = df.sparkSession.createDataFrame([(g, s.tolist()) for g, s in shifts.items()], f"{group} {dict(df.dtypes)[group]}, _s array<double>")
        df = df.join(F.broadcast(table), group)
        shift = [F.col("_s")[i] for i in range(d)]
    else:
        shift = [F.lit(float(v)) for v in shifts[None]]
    z = [F.col(c).cast("double") - shift[i] for i, c in enumerate(cols)]
    pairs = [(i, j) for i in range(d) for j in range(i, d)]
    terms = z + [z[i] * z[j] for i, j in pairs]
    sums = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n"), *[F.sum(t).alias(f"_t{k}") for k, t in enumerate(terms)])
    out = {}
    for r in sums.where("_n > 0").collect():
        g = r[group] if group else None
        n, t = float(r["_n"]), np.array([r[f"_t{k}"] for k in range(len(terms))], dtype=float)
        first = t[:d] / n
        cov = np.zeros((d, d))
        for k, (i, j) in enumerate(pairs):
            cov[i, j] = cov[j, i] = t[d + k] / n - first[i] * first[j]
        out[g] = Moments(n, shifts[g] + first, cov)
    return out


def merge_all(parts) -> Moments:
    parts = list(parts)
    acc = parts[0]
    for p in parts[1:]:
        acc = acc.merge(p)
    return acc


def _split(m: Moments):
    f = len(m.mean) - 1
    return m.cov[:f, :f], m.cov[:f, f], m.mean[:f], m.mean[f]


def solve_ols(m: Moments) -> tuple[float, np.ndarray]:
    cxx, cxy, mx, my = _split(m)
    w = np.linalg.lstsq(cxx, cxy, rcond=1e-13)[0]
    w[np.diag(cxx) <= 0] = 0.0
    return float(my - mx @ w), w


def solve_ridge(m: Moments, alpha: float) -> tuple[float, np.ndarray]:
    cxx, cxy, mx, my = _split(m)
    f = len(mx)
    w = np.linalg.solve(m.n * cxx + alpha * np.eye(f), m.n * cxy)
    return float(my - mx @ w), w


def _lasso_active_set(r: np.ndarray, c: np.ndarray, pen: np.ndarray, max_steps: int = 10000) -> np.ndarray:
    """Minimiser of ``0.5 v'Rv - c'v + sum(pen * |v|)`` by feature-sign search (an exact active-set method).

    A coefficient that breaks its optimality condition joins the active set
    with the sign of its gradient; the active coefficients then move to the
    minimiser for their signs, stopping at the best point where a coefficient
    crosses zero (it leaves). Every step lowers the objective, so the search
    ends at the exact optimum; on strongly correlated sensors this takes a
    few dozen small solves where coordinate descent needs millions of sweeps.
    """
    f = len(c)
    v = np.zeros(f)
    sign = np.zeros(f)
    tol = 1e-11 * max(1.0, float(np.max(np.abs(c))) if f else 1.0)

    def objective(x):
        return 0.5 * x @ r @ x - c @ x + pen @ np.abs(x)

    for _ in range(max_steps):
        grad = c - r @ v
        active = v != 0
        violation = np.where(active, -np.inf, np.abs(grad) - pen)
        j = int(np.argmax(violation)) if f else 0
        active_ok = np.all(np.abs(grad[active] - pen[active] * sign[active]) <= tol)
        if active_ok and (f == 0 or violation[j] <= tol):
            break
        if not active_ok or violation[j] <= tol:
            j = -1
        else:
            sign[j] = np.sign(grad[j])
        idx = np.flatnonzero(active | (np.arange(f) == j))
        ra = r[np.ix_(idx, idx)]
        rhs = c[idx] - pen[idx] * sign[idx]
        try:
            target = np.linalg.solve(ra, rhs)
        except np.linalg.LinAlgError:
            target = np.linalg.lstsq(ra, rhs, rcond=None)[0]
        start = v[idx]
        points = [target]
        for k in range(len(idx)):
            if start[k] != 0 and np.sign(target[k]) != np.sign(start[k]):
                step = start[k] / (start[k] - target[k])
                p = start + step * (target - start)
                p[k] = 0.0
                points.append(p)
        best_obj, best = np.inf, None
        for p in points:
            x = v.copy()
            x[idx] = p
            o = objective(x)
            if o < best_obj:
                best_obj, best = o, x
        if objective(v) - best_obj <= 1e-15 * max(1.0, abs(best_obj)):
            break
        v = best
        sign = np.sign(v)
    return v


def solve_lasso(m: Moments, alpha: float, max_steps: int = 10000) -> tuple[float, np.ndarray]:
    """Minimise ``0.5 w'Cxx w - w'Cxy + alpha |w|_1`` (the lasso objective up to a constant) exactly.

    Features are rescaled to unit variance inside the solver (with the
    penalty rescaled to match), which leaves the optimum unchanged; the
    active-set search then runs on a well-scaled problem of at most
    ``max_steps`` steps.
    """
    cxx, cxy, mx, my = _split(m)
    f = len(mx)
    sd = np.sqrt(np.clip(np.diag(cxx), 0.0, None))
    live = sd > 0
    v = np.zeros(f)
    if live.any():
        s = sd[live]
        r = cxx[np.ix_(live, live)] / np.outer(s, s)
        c = cxy[live] / s
        lam = alpha / s
        vl = _lasso_active_set(r, c, lam, max_steps)
        v[live] = vl / s
    return float(my - mx @ v), v


def validation_mse(m: Moments, intercept: float, w: np.ndarray) -> float:
    """Mean squared error of ``intercept + w.x`` over the rows summarised by ``m``."""
    cxx, cxy, mx, my = _split(m)
    vy = m.cov[-1, -1]
    bias = my - intercept - mx @ w
    return float(vy - 2.0 * w @ cxy + w @ cxx @ w + bias * bias)


@dataclass
class LinearModel:
    features: list[str]
    intercept: float
    coefficients: list[float]

    def prediction(self) -> Column:
        """``intercept + sum(w * x)``; null when any feature is null or NaN."""
        expr = F.lit(float(self.intercept))
        ok = None
        for f, w in zip(self.features, self.coefficients):
            x = F.col(f).cast("double")
            expr = expr + F.lit(float(w)) * x
            c = x.isNotNull() & ~F.isnan(x)
            ok = c if ok is None else ok & c
        return F.when(ok, expr)

    def terms(self, spark: SparkSession) -> DataFrame:
        rows = [("intercept", float(self.intercept))] + [(f, float(w)) for f, w in zip(self.features, self.coefficients)]
        return spark.createDataFrame(rows, "term string, coefficient double")

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the terms with the ordered feature list (position 0 is the intercept)."""
        rows = [(0, "intercept", float(self.intercept))] + [
            (i + 1, f, float(w)) for i, (f, w) in enumerate(zip(self.features, self.coefficients))]
        spark.createDataFrame(rows, "position int, term string, coefficient double").coalesce(1).write.mode(
            "errorifexists").parquet(path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "LinearModel":
        rows = sorted(spark.read.parquet(path).collect(), key=lambda r: r["position"])
        return cls([r["term"] for r in rows[1:]], rows[0]["coefficient"], [r["coefficient"] for r in rows[1:]])


def fit(df: DataFrame, features: list[str], label: str, kind: str = "ols", alpha: float = 1.0) -> LinearModel:
    """Fit on the complete rows of ``df``: ``kind`` is 'ols', 'ridge' or 'lasso'."""
    m = moments(complete_rows(df, features), features, label)[None]
    return from_moments(m, features, kind, alpha)


def from_moments(m: Moments, features: list[str], kind: str, alpha: float = 1.0) -> LinearModel:
    if kind == "ols":
        b, w = solve_ols(m)
    elif kind == "ridge":
        b, w = solve_ridge(m, alpha)
    elif kind == "lasso":
        b, w = solve_lasso(m, alpha)
    else:
        raise ValueError(f"unknown linear model {kind!r}")
    return LinearModel(list(features), b, [float(x) for x in w])
