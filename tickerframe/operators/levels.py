"""Lasting levels of volatility, found by dynamic programming over each ticker's returns."""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tickerframe.config import PERIODS_PER_YEAR

# Fewest returns in a level.
SHORTEST_LEVEL = 30

# What each further level costs, times the logarithm of the number of returns.
LEVEL_CHARGE = 3.0

# Keeps the cost of constant returns finite.
LEAST_VARIANCE = 1e-8

LEVEL_COLUMNS = "ticker string, level int, start_date date, end_date date, days long, volatility double"


def level_starts(returns: np.ndarray, shortest: int = SHORTEST_LEVEL, charge: float = LEVEL_CHARGE) -> list[int]:
    """Where each level of the cheapest cut of ``returns`` starts.

    A level of ``m`` returns with variance ``v`` costs ``m * ln(v + 1e-8)``.
    Cutting a level never raises the cost of its parts, so a start that is
    dearer up to some return than the best cut there can't win once a level
    from that return is long enough; it is then left out. The result is the
    same as with every start kept.
    """
    n = len(returns)
    centred = returns - np.median(returns)
    # Wide sums where a huge return would leave the small ones too few digits.
    if not np.sum(centred**2) < 10:
        centred = centred.astype(np.longdouble)
    total = np.concatenate([[0], np.cumsum(centred)])
    square = np.concatenate([[0], np.cumsum(centred**2)])
    further = charge * math.log(n)
    best, before = np.full(n + 1, -further), np.zeros(n + 1, np.int64)
    starts = np.array([0])
    # The ends of one round lie so near that none of them can start a level that ends at another.
    for first in range(shortest, n + 1, shortest):
        ends = np.arange(first, min(first + shortest, n + 1))
        fresh = np.arange(max(first - shortest, shortest), ends[-1] - shortest + 1)
        # Up to its first end a fresh start would have too short a level.
        starts = np.append(starts, fresh)
        size = (ends[:, None] - starts).astype(float)
        too_short = size < shortest
        size[too_short] = 1
        mean = (total[ends, None] - total[starts]) / size
        variance = (square[ends, None] - square[starts]) / size - mean * mean
        cost = best[starts] + size * np.log(np.maximum(variance.astype(float, copy=False), 0) + LEAST_VARIANCE)
        cost[too_short] = np.inf
        cheapest = np.argmin(cost, axis=1)
        best[ends], before[ends] = cost[np.arange(len(ends)), cheapest] + further, starts[cheapest]
        # Only a start that is dearer at the first end is out for the whole next round.
        out = (cost[0] > best[first]) & ~too_short[0]
        starts = starts[~out]
    found, end = [], n
    while end > 0:
        end = int(before[end])
        found.append(end)
    return found[::-1]


def _levels(rows: pa.Table) -> pa.Table:
    """The levels of one ticker's returns."""
    rows = rows.sort_by("date")
    returns, dates = rows["daily_return"].to_numpy(), rows["date"]
    starts = np.array(level_starts(returns))
    ends = np.append(starts[1:], len(returns))
    volatility = []
    for own in (returns[a:b] for a, b in zip(starts, ends)):
        deviation = None if len(own) < 2 else 0.0 if np.ptp(own) == 0 else float(np.std(own, ddof=1))
        volatility.append(None if deviation is None else deviation * math.sqrt(PERIODS_PER_YEAR))
    return pa.table({
        "ticker": rows["ticker"].take(starts),
        "level": pa.array(range(1, len(starts) + 1), pa.int32()),
        "start_date": dates.take(starts),
        "end_date": dates.take(ends - 1),
        "days": ends - starts,
        "volatility": pa.array(volatility, pa.float64()),
    })


def volatility_levels(returns: DataFrame) -> DataFrame:
    """Each ticker's returns cut into lasting levels of volatility, one row per level.

    A level has at least 30 returns; a ticker with under 60 has one level, one
    without returns none. Each start after the first is a break. A task holds
    one ticker's returns at a time, one number per trading day.
    """
    rows = returns.where("daily_return IS NOT NULL").select("ticker", "date", "daily_return")
    return rows.groupBy("ticker").applyInArrow(_levels, LEVEL_COLUMNS)
