"""Series and period metrics against plain-Python computations of their definitions.

Hypothesis draws several tickers' price paths at once, with missing, zero and
negative closes and calendar gaps; one Spark job computes every ticker and
the results are compared with loops over each path.
"""

from __future__ import annotations

import math
import statistics
from fractions import Fraction
from datetime import date, timedelta

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from tickerframe.operators import compare, period, series

SCHEMA = "date DATE, ticker STRING, close DOUBLE"
START = date(2024, 1, 1)

closes = st.one_of(
    st.floats(min_value=1.0, max_value=500.0, allow_nan=False).map(lambda x: round(x, 2)),
    st.sampled_from([None, 0.0, -3.5, 100.0]),
)
path = st.lists(st.tuples(st.integers(min_value=1, max_value=4), closes), min_size=1, max_size=40)
panel = st.lists(path, min_size=1, max_size=4)


def frame(spark, paths):
    rows = []
    for i, p in enumerate(paths):
        day = START
        for gap, close in p:
            day += timedelta(days=gap)
            rows.append((day, f"T{i}", close))
    return spark.createDataFrame(rows, SCHEMA), rows


def expected_series(closes_):
    """Per bar: return, cumulative return, 5-bar volatility, 4-bar Sharpe, drawdown.

    Arithmetic is exact (fractions of the decimal closes), so a price back at
    its start compounds to exactly zero, as the definitions require.
    """
    exact = [None if c is None else Fraction(str(c)) for c in closes_]
    out = []
    rets = []
    wealth = None
    peak = None
    for i, c in enumerate(exact):
        prev = exact[i - 1] if i else None
        r = c / prev - 1 if (i and c is not None and prev is not None and c > 0 and prev > 0) else None
        rets.append(r)
        if r is not None:
            wealth = (1 + r) * (1 if wealth is None else wealth)
        cum = None if wealth is None else wealth - 1
        if cum is not None:
            peak = cum if peak is None else max(peak, cum)
        dd = (cum - peak) / peak if cum is not None and peak not in (None, 0) else None
        last5 = [x for x in rets[-5:] if x is not None]
        vol = math.sqrt(statistics.variance(last5)) * math.sqrt(252) if len(last5) >= 2 else None
        ex = [x - Fraction(4, 100) / 252 for x in rets[-4:] if x is not None]
        var = statistics.variance(ex) if len(ex) >= 2 else None
        sharpe = float(statistics.mean(ex)) / math.sqrt(var) * math.sqrt(252) if var else None
        out.append(tuple(None if v is None else float(v) for v in (r, cum, vol, sharpe, dd)))
    return out


def close(a, b, tol=1e-7):
    if a is None or b is None:
        return a is None and b is None
    return math.isclose(a, b, rel_tol=tol, abs_tol=1e-9)


@settings(max_examples=20, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(paths=panel)
def test_full_history_series(spark, paths):
    df, rows = frame(spark, paths)
    got = series.daily_returns(df)
    got = series.cumulative_returns(got)
    got = series.rolling_volatility(got, window=5)
    got = series.rolling_sharpe(got, window=4)
    got = series.return_drawdown(got)
    result = {(r.ticker, r.date): r for r in got.collect()}
    for i in range(len(paths)):
        bars = [(d, c) for d, t, c in rows if t == f"T{i}"]
        for (d, _), (r, cum, vol, sharpe, dd) in zip(bars, expected_series([c for _, c in bars])):
            row = result[(f"T{i}", d)]
            assert close(row.daily_return, r) and close(row.cum_return, cum), (row, r, cum)
            assert close(row.volatility, vol, 1e-6) and close(row.drawdown, dd, 1e-6), (row, vol, dd)
            if sharpe is not None and abs(sharpe) < 1e6:
                assert close(row.sharpe_ratio, sharpe, 1e-6), (row, sharpe)


@settings(max_examples=20, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(paths=panel, days=st.integers(min_value=1, max_value=60))
def test_period_kpis_and_alignment(spark, paths, days):
    df, rows = frame(spark, paths)
    returns = series.daily_returns(df).withColumnRenamed("close", "price")
    as_of = START + timedelta(days=70)
    slices = period.lookback_slices(returns.select("ticker", "date", "price", "daily_return"), as_of, [("R", days)])
    kpis = {r.ticker: r for r in period.kpi_panel(slices, "T0").collect()}
    aligned = {(r.ticker, r.date): r for r in compare.align_benchmark(slices, "T0").collect()}
    full = {(r.ticker, r.date): r for r in returns.collect()}
    lo = as_of - timedelta(days=days)
    bench = sorted((d, full[("T0", d)]) for d, t, _ in rows if t == "T0" and lo <= d <= as_of)
    for i in range(len(paths)):
        t = f"T{i}"
        inside = sorted((d, full[(t, d)]) for d, tt, _ in rows if tt == t and lo <= d <= as_of)
        if not inside or not bench:
            assert t not in kpis
            continue
        k = kpis[t]
        rets = [r.daily_return for _, r in inside if r.daily_return is not None]
        vol = statistics.stdev(rets) * math.sqrt(252) if len(rets) >= 2 else None
        assert close(k.volatility, vol, 1e-6)
        wealth, peak, worst = 1.0, None, None
        for x in rets:
            wealth *= 1 + x
            peak = wealth if peak is None else max(peak, wealth)
            dd = (wealth - peak) / peak if peak else None
            worst = dd if worst is None or (dd is not None and dd < worst) else worst
        assert close(k.max_drawdown, worst, 1e-6)
        first, last = inside[0][1].price, inside[-1][1].price
        years = max((inside[-1][0] - inside[0][0]).days / 365, 0.01)
        cagr = (last / first) ** (1 / years) - 1 if first and last is not None and last / first >= 0 else None
        if cagr is None or abs(cagr) < 1e12:
            assert close(k.return_value, cagr, 1e-6), (k, cagr)
        for d, _ in inside:
            before = [b for b in bench if b[0] <= d]
            row = aligned[(t, d)]
            if before:
                assert row.bench_date == before[-1][0]
                assert close(row.bench_return, before[-1][1].daily_return)
            else:
                assert row.bench_date is None and row.bench_return is None


@pytest.mark.parametrize("terminal", ["peak", "last"])
def test_lifetime_cagr_brute_force(spark, terminal):
    paths = [[(1, 10.0), (3, 12.0), (1, None), (2, 9.0), (5, 15.0)], [(1, 5.0)], [(2, 4.0), (1, 0.0), (1, 4.0)]]
    df, rows = frame(spark, paths)
    cum = series.cumulative_returns(series.daily_returns(df))
    got = {r.ticker: r for r in series.lifetime_cagr(cum, terminal).collect()}
    for i in range(len(paths)):
        bars = [(d, c) for d, t, c in rows if t == f"T{i}"]
        cums = [e[1] for e in expected_series([c for _, c in bars])]
        present = [c for c in cums if c is not None]
        final = (max(present) if present else None) if terminal == "peak" else cums[-1]
        span = (bars[-1][0] - bars[0][0]).days
        expected = (1 + final) ** (365 / span) - 1 if span and final is not None and 1 + final > 0 else None
        assert close(got[f"T{i}"].cagr, expected, 1e-6), (i, got[f"T{i}"], expected)


landed_row = st.tuples(
    st.integers(min_value=1, max_value=4),  # fetch_id
    st.integers(min_value=0, max_value=3),  # line_no
    st.sampled_from(["AAA", "aaa", "^IX", None]),
    st.integers(min_value=0, max_value=3),  # arrival minute
    st.sampled_from(
        ["2024-01-02", "2024-01-02 23:30:00-05:00", "2024-01-03T00:00:00Z", "2024-02-30", "bad", None, "2024-01-03"]
    ),
    st.one_of(st.none(), st.just(float("nan")), st.floats(min_value=-5, max_value=50)),
    st.integers(min_value=0, max_value=2),  # copies
)


@settings(max_examples=20, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=st.lists(landed_row, min_size=1, max_size=25))
def test_daily_price_load_first_arrival(spark, rows):
    from datetime import datetime

    from tickerframe import schemas
    from tickerframe.operators import ingest

    # Rows sharing (fetch_id, line_no) are copies, as landed downloads promise.
    first = {}
    for fetch_id, line_no, ticker, minute, text, close_, copies in rows:
        first.setdefault((fetch_id, line_no), (ticker, minute, text, close_, copies))
    landed = []
    for (fetch_id, line_no), (ticker, minute, text, close_, copies) in first.items():
        rec = (fetch_id, line_no, 1, ticker, datetime(2026, 1, 1, 0, minute), text, 1.0, 2.0, 0.5, close_, 7)
        landed += [rec] * (copies + 1)
    df = spark.createDataFrame(landed, schemas.PRICE_BARS)
    got = {(r.ticker, r.date): r.close for r in ingest.market_prices(df).collect()}

    def day(text):
        if text is None or len(text) < 10:
            return None
        try:
            return date.fromisoformat(text[:10])
        except ValueError:
            return None

    expected = {}
    order = {}
    for fetch_id, line_no, _, ticker, at, text, *_, close_, _vol in landed:
        d = day(text)
        if ticker is None or d is None:
            continue
        key = (ticker, d)
        rank = (at, fetch_id, line_no)
        if key not in order or rank < order[key]:
            order[key] = rank
            expected[key] = None if close_ is None or math.isnan(close_) else close_
    assert got == expected
