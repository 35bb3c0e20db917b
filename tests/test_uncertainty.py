"""Volatility levels, Sharpe intervals and stored quantiles against direct computations."""

from __future__ import annotations

import datetime as dt
import math
import random
import statistics

import numpy as np
import pytest

from conftest import data_dir
from tickerframe.operators import intervals, levels, sketches
from tickerframe.plans import metrics, periods
from tickerframe.plans.tables import metadata

RETURNS = "ticker string, date date, daily_return double"


def day(k: int) -> dt.date:
    return dt.date(2020, 1, 1) + dt.timedelta(days=k)


def cut_cost(returns: list[float], starts: list[int]) -> float:
    parts = [returns[a:b] for a, b in zip(starts, [*starts[1:], len(returns)])]
    return sum(len(p) * math.log(statistics.pvariance(p) + 1e-8) for p in parts) + 3 * math.log(len(returns)) * (len(parts) - 1)


def least_cost(returns: list[float], shortest: int) -> float:
    """The cost of the best cut, trying every start of every level."""
    n, best = len(returns), {0: -3 * math.log(len(returns))}
    for end in range(shortest, n + 1):
        costs = [
            best[a] + (end - a) * math.log(statistics.pvariance(returns[a:end]) + 1e-8) + 3 * math.log(n)
            for a in best
            if end - a >= shortest
        ]
        if costs:
            best[end] = min(costs)
    return best[n]


@pytest.mark.parametrize("seed", range(12))
def test_levels_cost_as_little_as_with_every_start_tried(seed):
    draw = random.Random(seed)
    returns = []
    while len(returns) < 130:
        deviation = draw.choice([0.0, 0.005, 0.01, 0.04])
        returns += [draw.gauss(0, deviation) for _ in range(draw.randint(5, 60))]
    if seed % 3 == 0:
        returns[70] = 1e5
    shortest = 10 if seed % 2 else 30
    starts = levels.level_starts(np.array(returns), shortest)
    assert starts[0] == 0 and min(np.diff([*starts, len(returns)])) >= shortest
    assert cut_cost(returns, starts) == pytest.approx(least_cost(returns, shortest), abs=1e-5)


def test_levels_are_sought_for_many_ends_at_once(monkeypatch):
    rounds, least = [], np.argmin
    monkeypatch.setattr(levels.np, "argmin", lambda *a, **k: rounds.append(1) or least(*a, **k))
    draw = random.Random(1)
    assert levels.level_starts(np.array([draw.gauss(0, 0.02) for _ in range(900)]))[0] == 0
    assert len(rounds) <= 900 / levels.SHORTEST_LEVEL + 1


def test_levels_hold_every_return_once(spark):
    draw = random.Random(3)
    rows = [("a", day(k), draw.gauss(0, 0.005 if k < 100 else 0.05)) for k in range(200)]
    rows += [("a", day(300), None), ("one", day(0), 0.1), ("none", day(0), None)]
    rows += [("flat", day(k), 0.0) for k in range(80)] + [("short", day(k), draw.gauss(0, 1e-4 if k < 30 else 1)) for k in range(59)]
    found = levels.volatility_levels(spark.createDataFrame(rows, RETURNS)).toPandas().set_index(["ticker", "level"]).sort_index()
    assert found.days.groupby("ticker").sum().to_dict() == {"a": 200, "one": 1, "flat": 80, "short": 59}
    assert len(found.loc["a"]) == 2 and abs((found.loc[("a", 2)].start_date - day(100)).days) <= 3
    assert len(found.loc["short"]) == 1 and found.loc[("flat", 1)].volatility == 0 and math.isnan(found.loc[("one", 1)].volatility)


def direct_redraw(returns: list[float], draw: random.Random) -> float | None:
    n = len(returns)
    length = math.ceil(round(n ** (1 / 3), 9))
    drawn = []
    while len(drawn) < n:
        start = draw.randrange(n)
        drawn += [returns[(start + k) % n] for k in range(length)]
    excess = [r - 0.04 / 252 for r in drawn[:n]]
    deviation = 0 if len(set(excess)) == 1 else statistics.stdev(excess)
    return statistics.fmean(excess) / deviation * math.sqrt(252) if deviation >= 1e-12 else None


@pytest.mark.parametrize("n", [2, 8, 9, 61])
def test_redraws_are_spread_like_direct_ones(n):
    draw = random.Random(n)
    # Mostly unchanged prices, so that some redraws don't vary at all.
    returns = [0.0 if draw.random() < 0.5 else draw.gauss(0.001, 0.02) for _ in range(n - 1)] + [0.01]
    direct = np.array([r for r in (direct_redraw(returns, draw) for _ in range(8000)) if r is not None])
    low, high = np.quantile(intervals.redrawn_sharpe(np.array(returns), 1), [0.05, 0.95], method="inverted_cdf")
    slack = 1e-9 * max(abs(low), abs(high))
    assert np.mean(direct < low - slack) <= 0.07 and np.mean(direct <= low + slack) >= 0.03
    assert np.mean(direct < high - slack) <= 0.97 and np.mean(direct <= high + slack) >= 0.93


def test_intervals_stand_beside_the_panel_and_dont_depend_on_partitions(spark):
    base = data_dir("sf0.001")
    found = periods.sharpe_intervals(spark, base).toPandas().set_index(["ticker", "range"]).sort_index()
    panel = periods.kpi_panel(spark, base).toPandas().set_index(["ticker", "range"]).sort_index()
    assert found.index.equals(panel.index) and np.allclose(found.sharpe_ratio, panel.sharpe_ratio, rtol=1e-9, equal_nan=True)
    known = found.sharpe_ratio.notna()
    assert (found.low.notna() == known).all() and (found.high.notna() == known).all() and (found[known].low <= found[known].high).all()
    again = intervals.sharpe_intervals(periods.slices(spark, base).repartition(5, "date"), "^QMX").toPandas()
    again = again.set_index(["ticker", "range"]).sort_index()
    assert again.low.equals(found.low) and again.high.equals(found.high) and again.days.equals(found.days)


def near(values: np.ndarray, found: float, p: float) -> bool:
    """Whether ``found`` is one of the sorted values and within the allowed distance of its place."""
    a, b = np.searchsorted(values, found, "left") + 1, np.searchsorted(values, found, "right")
    slack = max(0.01 * len(values), 1)
    return a <= b and a <= p * len(values) + slack and b >= p * len(values) - slack


def test_stored_summaries_give_the_quantiles_of_their_months(spark, tmp_path):
    base, target = data_dir("sf0.01"), str(tmp_path / "sketches")
    found = periods.stored_return_quantiles(spark, base, target).toPandas()
    sectors = metadata(spark, base).select("ticker", "sector").where("sector IS NOT NULL")
    rows = metrics.daily_returns(spark, base).where("daily_return IS NOT NULL").join(sectors, "ticker")
    rows = rows.selectExpr("sector", "year(date) * 12 + month(date) AS month", "daily_return").toPandas()
    assert len(found) == len(rows[["sector", "month"]].drop_duplicates())
    by_sector = {name: own for name, own in rows.groupby("sector")}
    for row in found.itertuples():
        own, last = by_sector[row.sector], row.month.year * 12 + row.month.month
        values = np.sort(own.daily_return[own.month.between(last - 11, last)])
        assert row.n == len(values) and row.month.day == 1
        assert near(values, row.p05, 0.05) and near(values, row.p50, 0.5) and near(values, row.p95, 0.95)
    span = sketches.span_quantiles(spark.read.parquet(target), "2021-02-01", "2023-05-31").toPandas()
    for row in span.itertuples():
        own = by_sector[row.sector]
        values = np.sort(own.daily_return[own.month.between(2021 * 12 + 2, 2023 * 12 + 5)])
        assert row.n == len(values) and near(values, row.p50, 0.5) and near(values, row.p95, 0.95)


def test_empty_landing_gives_no_rows(spark, empty_landing):
    for job in (metrics.volatility_breaks, periods.sharpe_intervals, periods.stored_return_quantiles):
        assert job(spark, empty_landing).count() == 0
