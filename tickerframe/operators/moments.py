"""Count, mean and spread of returns, as aggregates and over the trailing frames of a series.

The smallest and largest value go along with the aggregates: where they are
equal the deviation is exactly 0, which rounding would otherwise blur.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickerframe.config import PERIODS_PER_YEAR

# Trailing frames of one series that are held in memory together.
FRAMES_AT_ONCE = 256


def moments(value: str) -> Column:
    """Moments ``(n, mean, m2, low, high)`` of a column's non-NULL values, as an aggregate.

    ``m2`` is the sum of squares about the mean.
    """
    n = F.count(value)
    return F.struct(
        n.alias("n"), F.coalesce(F.avg(value), F.lit(0.0)).alias("mean"),
        F.coalesce(F.var_pop(value) * n, F.lit(0.0)).alias("m2"),
        F.min(value).alias("low"), F.max(value).alias("high"),
    )


def deviation(m: Column) -> Column:
    """Sample deviation from moments; NULL with under two values, exactly 0 if all are equal."""
    return F.when(m["n"] >= 2, F.when(m["low"] == m["high"], 0.0).otherwise(F.sqrt(m["m2"] / (m["n"] - 1))))


def _alike(values: np.ndarray, valid: np.ndarray, n: int) -> np.ndarray:
    """Whether all valid ones among the last ``n`` values up to each are equal."""
    # The last place so far of a value that differs from the latest one.
    places = np.flatnonzero(valid)
    changed = np.flatnonzero(np.diff(values[places]) != 0)
    other = np.full(len(values), -1)
    other[places[changed + 1]] = places[changed]
    return np.maximum.accumulate(other) <= np.maximum(np.arange(len(values)) - n, -1)


def trailing_pairs(a: np.ndarray, b: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Number of pairs among the last ``n`` of two series, and sums of ``a*a``, ``b*b`` and ``a*b`` about the means.

    A pair with a NaN takes a place but doesn't count. Each frame is computed
    from its own values, so that those outside leave no rounding behind, and
    has spread exactly 0 where all are equal.
    """
    valid = ~(np.isnan(a) | np.isnan(b))
    held = sliding_window_view(np.concatenate([np.zeros(n - 1), valid]), n)
    counted = np.concatenate([np.zeros(n, np.int64), np.cumsum(valid)])
    count = counted[n:] - counted[:-n]
    series = [a] if a is b else [a, b]
    frames = [sliding_window_view(np.concatenate([np.zeros(n - 1), np.where(valid, v, 0.0)]), n) for v in series]
    sums = np.empty((3, len(a)))
    for at in range(0, len(a), FRAMES_AT_ONCE):
        part = slice(at, at + FRAMES_AT_ONCE)
        size = np.maximum(count[part], 1)
        apart = [(f[part] - (f[part].sum(axis=1) / size)[:, None]) * held[part] for f in frames]
        for k, (x, y) in enumerate(((0, 0), (-1, -1), (0, -1)) if a is not b else ((0, 0),)):
            sums[k, part] = np.einsum("ij,ij->i", apart[x], apart[y])
    for k, v in enumerate(series):
        sums[k, _alike(v, valid, n)] = 0.0
    return count, sums[0], sums[1 if a is not b else 0], sums[2 if a is not b else 0]


def trailing_deviation(values: np.ndarray, n: int) -> np.ndarray:
    """Sample deviation of the last ``n`` values up to each one that aren't NaN; NaN with under two of them."""
    count, spread, *_ = trailing_pairs(values, values, n)
    return np.where(count >= 2, np.sqrt(spread / np.maximum(count - 1, 1)), np.nan)


def volatility_term_structure(
    returns: DataFrame, lengths: Sequence[int] = (21, 63, 126, 252, 756), periods: int = PERIODS_PER_YEAR
) -> DataFrame:
    """Annualised volatility over the last ``n`` bars of each ticker as ``vol_<n>``, side by side.

    A task holds one ticker's returns at a time, one number per trading day,
    so the rows are sorted once, however many lengths there are.
    """

    def of_ticker(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by("date")
        values = rows["daily_return"].to_numpy()
        found = {f"vol_{n}": trailing_deviation(values, n) * math.sqrt(periods) for n in lengths}
        return pa.table({"date": rows["date"], "ticker": rows["ticker"]} | {k: pa.array(v, mask=np.isnan(v)) for k, v in found.items()})

    columns = ", ".join(["date date", "ticker string", *(f"vol_{n} double" for n in lengths)])
    return returns.select("date", "ticker", "daily_return").groupBy("ticker").applyInArrow(of_ticker, columns)
