"""Row-set comparison of a Spark result with a DuckDB result of reference SQL."""

from __future__ import annotations

import math
import os

import duckdb

TABLES = ["engine_cycles", "running_cycles", "log_lines", "log_archives", "life_series", "model_scores", "fit_history"]


def data_dir(scale: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v, digits):
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return round(v, digits) if abs(v) < 1e6 else float(f"{v:.{digits + 6}g}")
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x, digits)) for k, x in v.items()))
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    if hasattr(v, "asDict"):
        return tuple(_norm(x, digits) for x in v)
    return v


def _key(row):
    return tuple((x is None, str(type(x)), str(x)) for x in row)


def _close(x, y, rel: float) -> bool:
    """Equal values, with floats equal up to a relative tolerance (summation order differs between engines)."""
    if isinstance(x, float) and isinstance(y, (float, int)) and not isinstance(y, bool):
        if math.isnan(x) or math.isnan(float(y)):
            return math.isnan(x) and math.isnan(float(y))
        return math.isclose(x, float(y), rel_tol=rel, abs_tol=rel)
    if isinstance(x, (list, tuple)) and isinstance(y, (list, tuple)):
        return len(x) == len(y) and all(_close(a, b, rel) for a, b in zip(x, y))
    if isinstance(x, dict) and isinstance(y, dict):
        return x.keys() == y.keys() and all(_close(x[k], y[k], rel) for k in x)
    if hasattr(x, "asDict"):
        return _close(tuple(x), y, rel)
    if isinstance(y, float) and isinstance(x, int) and not isinstance(x, bool):
        return _close(float(x), y, rel)
    return x == y


def same_rows(spark_rows, duck_rows, digits: int = 6, ordered: bool = False) -> tuple[bool, str]:
    """Rows are sorted on values rounded to ``digits`` places, then compared up to ``10**-(digits + 3)``."""
    rel = 10.0 ** -(digits + 3)
    a, b = list(spark_rows), list(duck_rows)
    if not ordered:
        a = sorted(a, key=lambda r: _key(tuple(_norm(x, digits) for x in r)))
        b = sorted(b, key=lambda r: _key(tuple(_norm(x, digits) for x in r)))
    if len(a) != len(b):
        return False, f"row counts differ: spark {len(a)} vs sql {len(b)}"
    for x, y in zip(a, b):
        if not _close(tuple(x), tuple(y), rel):
            return False, f"first difference:\n spark {tuple(x)}\n sql   {tuple(y)}"
    return True, ""


def check(spark_df, sql: str, folder: str, digits: int = 6, ordered: bool = False) -> None:
    cols = spark_df.columns
    got = [tuple(r[c] for c in cols) for r in spark_df.collect()]
    con = duck(folder)
    res = con.execute(sql)
    names = [d[0] for d in res.description]
    assert names == cols, f"columns differ: spark {cols} vs sql {names}"
    want = res.fetchall()
    ok, msg = same_rows(got, want, digits, ordered)
    assert ok, msg
