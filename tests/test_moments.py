"""Trailing frames and month summaries that are merged, on made-up series with gaps, jumps and flat stretches."""

from __future__ import annotations

import datetime as dt
import math
import random
import statistics

import pytest

from tickerframe.operators import moments, period, series, summaries

PRICES = "ticker string, date date, close double"


def prices(n: int, seed: int) -> list[float | None]:
    draw, found = random.Random(seed), [100.0]
    while len(found) < n:
        kind = draw.random()
        found.append(None if kind < 0.02 else (found[-1] or 100.0) * (1 if kind < 0.3 else math.exp(draw.gauss(0, 0.02))))
    return found


def series_of(closes: dict[str, list[float | None]]) -> list[tuple]:
    begin = dt.date(2021, 1, 4)
    return [(ticker, begin + dt.timedelta(days=k + k // 5 * 2), c) for ticker, own in closes.items() for k, c in enumerate(own)]


def test_trailing_frames_equal_each_frame_alone(spark):
    closes = {"a": prices(300, 1), "flat": [7.0] * 90, "one": [5.0], "none": [None] * 9, "growing": [2.0**k for k in range(60)]}
    # A huge return must leave no trace once it has left the frame.
    closes["jump"] = [c if k != 40 or not c else c * 1e12 for k, c in enumerate(prices(150, 2))]
    returns = series.daily_returns(spark.createDataFrame(series_of(closes), PRICES)).cache()
    lengths = (1, 2, 7, 21, 50, 400)
    found = {(r.ticker, r.date): r for r in moments.volatility_term_structure(returns, lengths).collect()}
    assert len(found) == sum(map(len, closes.values()))
    for ticker in closes:
        rows = sorted((r for r in returns.collect() if r.ticker == ticker), key=lambda r: r.date)
        for k, row in enumerate(rows):
            for n in lengths:
                frame = [r.daily_return for r in rows[max(k - n + 1, 0) : k + 1] if r.daily_return is not None]
                expected = None if len(frame) < 2 else 0.0 if len(set(frame)) == 1 else statistics.stdev(frame) * math.sqrt(252)
                own = found[ticker, row.date][f"vol_{n}"]
                assert own == expected or own == pytest.approx(expected, rel=1e-9), (ticker, k, n)


def test_month_summaries_give_the_panel_of_each_month_end(spark):
    closes = {"^B": prices(600, 3), "a": prices(600, 4), "late": [None] * 500 + prices(100, 5), "none": [None] * 600, "flat": [3.0] * 600}
    returns = series.daily_returns(spark.createDataFrame(series_of(closes), PRICES)).withColumnRenamed("close", "price")
    rows = returns.select("ticker", "date", "price", "daily_return").cache()
    ends = period.month_ends(dt.date(2021, 1, 1), dt.date(2023, 9, 1))
    ranges = (("1M", 30), ("one day", 0), ("6M", 180), ("1Y", 365))
    found = {(r.as_of, r.ticker, r.range): r for r in summaries.month_end_panels(rows, ends, "^B", ranges).collect()}
    slices = period.lookback_slices(rows, ends, ranges)
    expected = period.kpi_panel(slices, "^B", keys=period.SNAPSHOT_KEYS).collect()
    assert found.keys() == {(r.as_of, r.ticker, r.range) for r in expected}
    for row in expected:
        own = found[row.as_of, row.ticker, row.range]
        for a, b in zip(own, row):
            assert a == b or (isinstance(a, float) and a == pytest.approx(b, rel=1e-9, abs=1e-12)), (own, row)


def test_only_month_ends_are_reported(spark):
    rows = spark.createDataFrame([], "ticker string, date date, price double, daily_return double")
    with pytest.raises(ValueError):
        summaries.month_end_panels(rows, [dt.date(2024, 2, 28)], "^B")
    assert summaries.month_end_panels(rows, [dt.date(2024, 2, 29)], "^B").count() == 0


def test_trailing_volatilities_sort_the_series_once(spark):
    returns = series.daily_returns(spark.createDataFrame(series_of({"a": prices(50, 6)}), PRICES))
    plan = moments.volatility_term_structure(returns)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Sort [") <= 2 and plan.count("Exchange hashpartitioning") == 1


def test_slices_that_share_a_month_dont_multiply_its_summary(spark):
    returns = series.daily_returns(spark.createDataFrame(series_of({"^B": prices(200, 7)}), PRICES)).withColumnRenamed("close", "price")
    found = summaries.month_end_panels(returns.select("ticker", "date", "price", "daily_return"), [dt.date(2021, 6, 30)], "^B")
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert found.count() == 5 and "as_of" not in "".join(line for line in plan.splitlines() if "Sort [" in line or "Window [" in line)
