"""Statistics of fixed-length numeric arrays, evaluated inside Spark.

Window statistics use population moments and linearly interpolated
percentiles at rank ``q * (L - 1)`` of the sorted values (counted from 0).
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F


def percentile_of_sorted(sorted_arr: Column, q: float, length: int) -> Column:
    """Linear-interpolation percentile of an ascending array of known length."""
    pos = q * (length - 1)
    lo = int(math.floor(pos))
    frac = pos - lo
    lo_val = F.get(sorted_arr, lo)
    if frac == 0 or lo + 1 >= length:
        return lo_val
    hi_val = F.get(sorted_arr, lo + 1)
    return lo_val + F.lit(frac) * (hi_val - lo_val)


def array_mean(arr: Column, length: int) -> Column:
    return F.aggregate(arr, F.lit(0.0), lambda acc, v: acc + v) / F.lit(float(length))


def array_std_pop(arr: Column, length: int) -> Column:
    mean = array_mean(arr, length)
    ss = F.aggregate(arr, F.lit(0.0), lambda acc, v: acc + (v - mean) * (v - mean))
    return F.sqrt(ss / F.lit(float(length)))


def window_summary(arr: Column, length: int) -> list[Column]:
    """Mean, population sd, min, max, p25, p50, p75 and slope of a window.

    The slope is ``(last - first) / length``: the change over the window
    divided by its length, not a regression slope.
    """
    srt = F.array_sort(arr)
    return [
        array_mean(arr, length),
        array_std_pop(arr, length),
        F.array_min(arr),
        F.array_max(arr),
        percentile_of_sorted(srt, 0.25, length),
        percentile_of_sorted(srt, 0.50, length),
        percentile_of_sorted(srt, 0.75, length),
        (F.get(arr, length - 1) - F.get(arr, 0)) / F.lit(float(length)),
    ]
