"""Worked examples: hand-computed values on a few short price series.

Closing prices in January 2024 (no row where a ticker has no bar):

    AAA   100, 110, 99, 108.9, 121, 96.8   on the 2nd, 3rd, 4th, 5th, 8th, 9th
    DWN   100, 90, 81                      on the 2nd to 4th
    FLT   50, 50, 50                       on the 2nd to 4th
    GAP   100, 110, NULL, 120, 132         on the 2nd to 5th and the 8th
    ONE   10                               on the 2nd
    ^IDX  1000, 1010, 1030.2, 1019.898     on the 3rd, 4th, 8th and 9th (the benchmark)
"""

from __future__ import annotations

from datetime import date

import pytest

from tickerframe.operators import compare, mart, period, series

BENCH = "^IDX"
CLOSES = {
    "AAA": {2: 100.0, 3: 110.0, 4: 99.0, 5: 108.9, 8: 121.0, 9: 96.8},
    "DWN": {2: 100.0, 3: 90.0, 4: 81.0},
    "FLT": {2: 50.0, 3: 50.0, 4: 50.0},
    "GAP": {2: 100.0, 3: 110.0, 4: None, 5: 120.0, 8: 132.0},
    "ONE": {2: 10.0},
    BENCH: {3: 1000.0, 4: 1010.0, 8: 1030.2, 9: 1019.898},
}
SCHEMA = "date DATE, ticker STRING, open DOUBLE, high DOUBLE, low DOUBLE, close DOUBLE, volume BIGINT"
EPS = 1e-6


@pytest.fixture(scope="module")
def prices(spark):
    rows = [
        (date(2024, 1, d), t, c, c, c, c, 100) for t, closes in CLOSES.items() for d, c in closes.items()
    ]
    return spark.createDataFrame(rows, SCHEMA)


@pytest.fixture(scope="module")
def metadata(spark):
    return spark.createDataFrame(
        [("AAA", "Alpha", "Tech", "Chips", 1, "X", "Y")],
        "ticker STRING, company_name STRING, sector STRING, industry STRING, market_cap BIGINT, "
        "country STRING, exchange STRING",
    )


def by_date(df, ticker, column):
    rows = df.where(df.ticker == ticker).orderBy("date").select(column).collect()
    return [r[0] for r in rows]


def close_to(actual, expected):
    assert len(actual) == len(expected), (actual, expected)
    for a, e in zip(actual, expected):
        if e is None:
            assert a is None, (actual, expected)
        else:
            assert a is not None and a == pytest.approx(e, abs=EPS), (actual, expected)


@pytest.fixture(scope="module")
def full(prices, metadata):
    m = mart.build_mart(prices, metadata)
    return m.cache()


def test_full_history_series(full):
    close_to(by_date(full, "AAA", "daily_return"), [None, 0.1, -0.1, 0.1, 0.111111, -0.2])
    close_to(by_date(full, "AAA", "cum_return"), [None, 0.1, -0.01, 0.089, 0.21, -0.032])
    close_to(by_date(full, "AAA", "volatility"), [None, None, 2.244994, 1.833030, 1.618985, 2.277328])
    close_to(by_date(full, "AAA", "sharpe_ratio"), [None, None, -0.017817, 4.560754, 8.190319, 0.228338])
    close_to(by_date(full, "AAA", "drawdown"), [None, 0.0, -1.1, -0.11, 0.0, -1.152381])
    close_to(by_date(full, "AAA", "cagr"), [20732.171397] * 6)
    assert by_date(full, "AAA", "company_name") == ["Alpha"] * 6
    assert by_date(full, "DWN", "company_name") == [None] * 3


def test_wealth_drawdown_and_last_cagr(prices):
    cum = series.cumulative_returns(series.daily_returns(prices))
    wealth = series.return_drawdown(cum, basis="wealth")
    close_to(by_date(wealth, "AAA", "drawdown"), [None, 0.0, -0.1, -0.01, 0.0, -0.2])
    last = series.lifetime_cagr(cum, terminal="last").where("ticker = 'AAA'").collect()[0]
    assert last.cagr == pytest.approx(-0.816557, abs=EPS)
    assert last.final_cum_return == pytest.approx(-0.032, abs=EPS)


def test_edge_tickers_full_history(full, prices):
    close_to(by_date(full, "DWN", "drawdown"), [None, 0.0, 0.9])
    close_to(by_date(full, "FLT", "daily_return"), [None, 0.0, 0.0])
    close_to(by_date(full, "FLT", "volatility"), [None, None, 0.0])
    close_to(by_date(full, "FLT", "sharpe_ratio"), [None, None, None])
    close_to(by_date(full, "FLT", "drawdown"), [None, None, None])
    close_to(by_date(full, "FLT", "cagr"), [0.0] * 3)
    close_to(by_date(full, "GAP", "daily_return"), [None, 0.1, None, None, 0.1])
    close_to(by_date(full, "GAP", "cum_return"), [None, 0.1, 0.1, 0.1, 0.21])
    one = full.where("ticker = 'ONE'").collect()[0]
    assert [one[c] for c in ("daily_return", "cum_return", "volatility", "drawdown", "sharpe_ratio", "cagr")] == [
        None
    ] * 6


def test_price_back_at_start_is_exactly_zero(spark):
    rows = [(date(2024, 1, d), "RT", c, c, c, c, 1) for d, c in ((2, 0.1), (3, 0.3), (4, 0.7), (5, 0.1))]
    cum = series.cumulative_returns(series.daily_returns(spark.createDataFrame(rows, SCHEMA)))
    assert by_date(cum, "RT", "cum_return")[-1] == 0.0
    dd = series.return_drawdown(cum)
    assert by_date(dd, "RT", "drawdown")[-1] == pytest.approx(-1.0)


def slices_of(full, as_of, days):
    rows = full.select("ticker", "date", "price", "daily_return")
    return period.lookback_slices(rows, as_of, [("5D", days)])


def test_period_kpis(full):
    s = slices_of(full, "2024-01-09", 5)
    kpi = period.kpi_panel(s, BENCH).where("ticker = 'AAA'").collect()[0]
    assert kpi.sharpe_ratio == pytest.approx(-2.319768, abs=EPS)
    assert kpi.volatility == pytest.approx(2.431278, abs=EPS)
    assert kpi.max_drawdown == pytest.approx(-0.2, abs=EPS)
    assert kpi.return_label == "CAGR"
    assert kpi.return_value == pytest.approx(-0.806121, abs=EPS)
    pr = period.period_return_and_cagr(s).where("ticker = 'AAA'").collect()[0]
    assert pr.period_return == pytest.approx(-0.022222, abs=EPS)
    assert pr.first_date == date(2024, 1, 4)
    cum = period.period_cumulative(s)
    close_to(by_date(cum, "AAA", "cum"), [-0.1, -0.01, 0.1, -0.12])
    assert period.period_rolling_volatility(s).where("ticker = 'AAA'").count() == 0


def test_period_edge_tickers(full):
    s = slices_of(full, "2024-01-09", 8)
    dd = period.drawdown_series(s)
    assert min(by_date(dd, "DWN", "drawdown")) == pytest.approx(-0.1, abs=EPS)
    seeded = period.seeded_drawdown(s)
    assert by_date(seeded, "DWN", "max_drawdown")[0] == pytest.approx(-0.19, abs=EPS)
    kpis = {r.ticker: r for r in period.kpi_panel(s, BENCH).collect()}
    assert kpis["FLT"].sharpe_ratio is None
    assert kpis["FLT"].max_drawdown == 0.0
    one = kpis["ONE"]
    assert (one.sharpe_ratio, one.volatility, one.max_drawdown) == (None, None, None)
    assert one.return_value == 0.0
    cum = period.period_cumulative(s)
    close_to(by_date(cum, "GAP", "cum"), [None, 0.1, None, None, 0.21])


def test_rolling_period_volatility_needs_five_returns(full):
    s = slices_of(full, "2024-01-09", 8)
    vol = period.period_rolling_volatility(s)
    close_to(by_date(vol, "AAA", "volatility"), [2.277328])


def test_benchmark_alignment_and_comparison(full):
    s = slices_of(full, "2024-01-09", 7)
    aligned = compare.align_benchmark(s, BENCH)
    close_to(by_date(aligned, "AAA", "bench_return"), [None, None, 0.01, 0.01, 0.02, -0.01])
    assert by_date(aligned, "AAA", "bench_date")[3] == date(2024, 1, 4)
    comp = compare.compare_to_benchmark(s, BENCH)
    bench_cum = comp.where(f"ticker = 'AAA' AND asset = '{BENCH}'")
    close_to(by_date(bench_cum, "AAA", "cum"), [None, None, 0.01, 0.0201, 0.040502, 0.030097])
    own = comp.where(f"ticker = '{BENCH}'")
    assert own.select("asset").distinct().collect()[0][0] == BENCH
    assert own.count() == 4


def test_benchmark_excess(full, prices):
    cum = series.cumulative_returns(series.daily_returns(prices))
    excess = compare.benchmark_excess(cum, BENCH, scale=1.0)
    close_to(by_date(excess, "AAA", "excess_return"), [None, 0.1, -0.02, 0.089, 0.1798, -0.051898])
    missing = compare.benchmark_excess(cum, "NOPE", scale=100.0)
    close_to(by_date(missing, "AAA", "excess_return"), [None, 0.001, -0.0001, 0.00089, 0.0021, -0.00032])


def test_single_kpi_operators_agree_with_panel(full):
    s = slices_of(full, "2024-01-09", 5)
    kpi = period.kpi_panel(s, BENCH).where("ticker = 'AAA'").collect()[0]
    aaa = s.where("ticker = 'AAA'")
    assert period.period_sharpe(aaa).collect()[0].sharpe_ratio == pytest.approx(kpi.sharpe_ratio)
    assert period.period_volatility(aaa).collect()[0].volatility == pytest.approx(kpi.volatility)
    assert period.max_drawdown(aaa).collect()[0].max_drawdown == pytest.approx(-0.2, abs=EPS)
    dwn = slices_of(full, "2024-01-09", 8).where("ticker = 'DWN'")
    assert period.max_drawdown(dwn, seed_peak=True).collect()[0].max_drawdown == pytest.approx(-0.19, abs=EPS)


def test_price_back_at_its_start_after_a_missing_close_gives_exactly_zero(spark):
    import random

    from tickerframe.operators import series

    draw = random.Random(5)
    rows = []
    for k in range(300):
        a, b, c = (round(draw.uniform(1, 500), 2) for _ in range(3))
        path = [a, b, None, b, a] if k % 2 else [a, b, None, b, c, None, c, a]
        rows += [(f"T{k}", date(2024, 1, 1 + i), close) for i, close in enumerate(path)]
    prices = spark.createDataFrame(rows, "ticker STRING, date DATE, close DOUBLE")
    last = series.cumulative_returns(series.daily_returns(prices)).where("date = (CASE WHEN cast(substr(ticker, 2) AS INT) % 2 = 1 THEN date'2024-01-05' ELSE date'2024-01-08' END)")
    assert {r.cum_return for r in last.collect()} == {0.0}


def test_only_whole_json_objects_are_profiles(spark):
    from tickerframe.functions.profile import payload_map

    # Payloads made up for the test; only the last three are JSON objects.
    payloads = ["{'a':1}", '{"a":1} x', '{"a":1}{"b":2}', '{"a":NaN}', "[]", '{"a":1},{"b":2}', "", None, "{}", '{"a":null}', ' {"a":[1,2]} ']
    found = spark.createDataFrame([(i, p) for i, p in enumerate(payloads)], "i INT, p STRING").where(payload_map("p").isNotNull())
    assert sorted(r.i for r in found.collect()) == [8, 9, 10]


def test_beta_months_and_falls_of_a_short_series(spark):
    from tickerframe.operators import risk, series

    days = [date(2024, 1, 30), date(2024, 1, 31), date(2024, 2, 1), date(2024, 2, 2), date(2024, 2, 5)]
    closes = {"A": [100.0, 110.0, 99.0, 108.9, 121.0], "M": [100.0, 105.0, 99.75, 104.7375, 104.7375]}
    rows = [(t, d, c) for t, path in closes.items() for d, c in zip(days, path)]
    returns = series.daily_returns(spark.createDataFrame(rows, "ticker STRING, date DATE, close DOUBLE"))
    beta = {r.date: r for r in risk.rolling_beta(returns, "M", 3).collect()}
    assert beta[days[1]].pairs == 1 and beta[days[1]].beta is None
    assert beta[days[3]].pairs == 3 and beta[days[3]].beta == pytest.approx(2.0)
    assert beta[days[3]].correlation == pytest.approx(1.0)
    months = {(r.ticker, r.month.month): (r.days, r.month_return) for r in risk.monthly_returns(returns).collect()}
    assert months["A", 1] == (1, pytest.approx(0.1)) and months["A", 2] == (3, pytest.approx(0.1))
    wealth = series.return_drawdown(series.cumulative_returns(returns), "wealth").where("daily_return IS NOT NULL")
    falls = {r.ticker: r for r in risk.drawdown_episodes(wealth).collect()}
    assert tuple(falls["A"])[1:4] == (days[1], days[2], days[4]) and falls["A"].depth == pytest.approx(-0.1)
    assert falls["M"].recovery_date is None and falls["M"].length_days == 5


def test_a_constant_price_has_beta_0_and_no_correlation(spark):
    from tickerframe.operators import risk, series

    rows = [(t, date(2024, 1, 1 + k), c) for k in range(9) for t, c in (("A", 5.0), ("M", 100.0 + k % 3), ("B", 50.0 + k % 3))]
    returns = series.daily_returns(spark.createDataFrame(rows, "ticker STRING, date DATE, close DOUBLE"))
    found = {(r.ticker, r.date.day): r for r in risk.rolling_beta(returns, "M", 4).collect()}
    assert found["A", 9].pairs == 4 and found["A", 9].beta == 0 and found["A", 9].correlation is None
    assert found["B", 9].correlation == pytest.approx(1.0, abs=1e-4)
    # A constant benchmark gives neither.
    assert {(r.beta, r.correlation) for r in risk.rolling_beta(returns, "A", 4).collect()} == {(None, None)}


def test_facts_are_carried_without_reading_the_rest_of_a_series_for_each_row(spark):
    from tickerframe.operators import history

    rows = spark.createDataFrame([("A", date(2024, 1, k)) for k in (1, 3, 5)], "ticker STRING, date DATE")
    facts = spark.createDataFrame([("A", date(2024, 1, 2), 1, "x"), ("A", date(2024, 1, 4), 2, "y")], "ticker STRING, date DATE, n INT, s STRING")
    found = history.carry_forward(rows, facts, ["s"], order="n")
    assert [(r.s, r.assumed) for r in found.orderBy("date").collect()] == [("x", True), ("x", False), ("y", False)]
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert "currentrow$(), unboundedfollowing$()" not in plan and "unboundedfollowing$()" in plan
