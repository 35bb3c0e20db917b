"""How uncertain a period's Sharpe ratio is, by redrawing its returns in blocks."""

from __future__ import annotations

import math
from collections.abc import Sequence
from itertools import count
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickerframe.config import PERIODS_PER_YEAR, RISK_FREE_RATE
from tickerframe.operators.period import PERIOD_KEYS, require_benchmark, sharpe_of_returns

# With so many redraws a point of the distribution is off by a third of a percent of them, give or take.
REDRAWS = 4000

# Redraws that vary less than this have no Sharpe ratio.
LEAST_DEVIATION = 1e-12


def redrawn_sharpe(
    returns: np.ndarray, seed: int, rf: float = RISK_FREE_RATE, periods: int = PERIODS_PER_YEAR, redraws: int = REDRAWS
) -> np.ndarray:
    """Sharpe ratios of as many returns put together from blocks of consecutive ones.

    Blocks keep the runs of calm and wild days together. They are as long as
    the cube root of the number of returns, rounded up, and may reach from the
    last return on to the first. Each block is summed once and then looked up.
    """
    n = len(returns)
    length = next(b for b in count(1) if b**3 >= n)
    blocks = -(-n // length)
    # Around the median, days without a change cancel exactly.
    middle = float(np.median(returns))
    ring = np.concatenate([returns, returns[: length - 1]]) - middle
    windows = np.lib.stride_tricks.sliding_window_view(ring, length)
    whole, last = windows, windows[:, : n - (blocks - 1) * length]
    starts = np.random.default_rng(seed).integers(n, size=(redraws, blocks))
    first_starts, last_start = starts[:, :-1], starts[:, -1]
    total = whole.sum(1)[first_starts].sum(1) + last.sum(1)[last_start]
    square = (whole**2).sum(1)[first_starts].sum(1) + (last**2).sum(1)[last_start]
    lowest = np.minimum(whole.min(1)[first_starts].min(1, initial=np.inf), last.min(1)[last_start])
    highest = np.maximum(whole.max(1)[first_starts].max(1, initial=-np.inf), last.max(1)[last_start])
    deviation = np.sqrt(np.maximum(square - total**2 / n, 0) / (n - 1))
    varied = (lowest < highest) & (deviation >= LEAST_DEVIATION)
    excess = total[varied] / n + middle - rf / periods
    return excess / deviation[varied] * math.sqrt(periods)


def sharpe_intervals(slices: DataFrame, benchmark: str, keys: Sequence[str] = PERIOD_KEYS) -> DataFrame:
    """Each period's Sharpe ratio with the 5 % and 95 % points of its redraws, where the benchmark has data too.

    Both points are NULL where the ratio is. The draws depend on the keys and
    the returns by date alone, so the same rows give the same interval however
    they are partitioned. A period's returns, one number per trading day, are
    gathered in one row.
    """

    @F.pandas_udf("low double, high double")
    def points(name: pd.Series, returns: pd.Series, ratio: pd.Series) -> pd.DataFrame:
        found = []
        for key, own, known in zip(name, returns, ratio.notna()):
            drawn = redrawn_sharpe(np.asarray(own, float), crc32(key.encode())) if known else np.empty(0)
            found.append(np.quantile(drawn, [0.05, 0.95], method="inverted_cdf") if len(drawn) else (None, None))
        return pd.DataFrame(found, columns=["low", "high"], dtype=float)

    dated = F.when(F.col("daily_return").isNotNull(), F.struct("date", "daily_return"))
    panel = require_benchmark(slices, benchmark, keys).groupBy(*keys).agg(
        F.count("daily_return").alias("days"),
        sharpe_of_returns().alias("sharpe_ratio"),
        F.array_sort(F.collect_list(dated)).getField("daily_return").alias("returns"),
    )
    name = F.to_json(F.struct(*keys))
    found = panel.withColumn("points", points(name, "returns", "sharpe_ratio"))
    return found.select(*keys, "days", "sharpe_ratio", "points.low", "points.high")
