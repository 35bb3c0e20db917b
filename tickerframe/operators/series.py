"""Full-history return and risk series of every ticker.

Each operator adds columns and keeps the others, so they stack without joins:
every series is a window over ``partitionBy(keys).orderBy("date")``, and Spark
plans consecutive windows on the same keys after a single exchange. Frames
count rows (bars), never calendar days, and calendar gaps are not filled.

Input is one row per (key, date): the market_prices table or a mart.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickerframe.config import (
    DAYS_PER_YEAR,
    PERIODS_PER_YEAR,
    RISK_FREE_RATE,
    SHARPE_WINDOW,
    VOLATILITY_WINDOW,
)

Keys = Sequence[str]


def _keys(keys: Keys | str) -> list[str]:
    return [keys] if isinstance(keys, str) else list(keys)


def series_window(keys: Keys | str = "ticker"):
    return Window.partitionBy(*_keys(keys)).orderBy("date")


def running(keys: Keys | str = "ticker"):
    return series_window(keys).rowsBetween(Window.unboundedPreceding, Window.currentRow)


# Cumulative returns nearer to 0 than this are 0.
ROUNDING = 1e-12


def trailing(n: int, keys: Keys | str = "ticker"):
    return series_window(keys).rowsBetween(1 - n, Window.currentRow)


def daily_returns(prices: DataFrame, keys: Keys | str = "ticker", price: str = "close") -> DataFrame:
    """Add ``prev_close`` and ``daily_return = close / prev_close - 1``.

    The return is NULL on a series' first bar and whenever either close is
    NULL, zero or negative, so a bad close blanks its own row and the next.
    """
    w = series_window(keys)
    prev = F.lag(price).over(w)
    df = prices.withColumn("prev_close", prev)
    ok = (F.col(price) > 0) & (F.col("prev_close") > 0)
    return df.withColumn("daily_return", F.when(ok, F.col(price) / F.col("prev_close") - 1))


def cumulative_returns(returns: DataFrame, keys: Keys | str = "ticker", price: str = "close") -> DataFrame:
    """Add ``cum_return``: the product of ``1 + r`` over the non-NULL returns so far, minus 1.

    NULL until the first non-NULL return (so the first bar is NULL, not 0);
    later NULL returns carry the value forward.

    The product is formed from price ratios rather than from the returns: a run
    of consecutive positive closes compounds to exactly ``close / base``, where
    ``base`` is the run's first close, so a price back at its base gives exactly
    0. A bad close (NULL, zero or negative) ends a run; the finished runs'
    ratios are multiplied in order. This is the same quantity as
    ``exp(sum(ln(1 + r)))`` without its rounding noise, which would otherwise
    turn exact zeros into tiny peaks. Input must carry ``prev_close`` and
    ``daily_return`` from :func:`daily_returns`; two window passes follow it.
    """
    w = series_window(keys)
    good = F.coalesce(F.col(price) > 0, F.lit(False))
    prev_good = F.coalesce(F.col("prev_close") > 0, F.lit(False))
    start_close = F.when(good & ~prev_good, F.col(price))
    # Pass 1: base close of the run holding this row and of the run holding the previous row.
    df = returns.withColumns(
        {
            "_base": F.last(start_close, ignorenulls=True).over(running(keys)),
            "_prev_base": F.last(start_close, ignorenulls=True).over(
                w.rowsBetween(Window.unboundedPreceding, -1)
            ),
            "_seen": F.count("daily_return").over(running(keys)),
        }
    )
    # A bad close right after a good one closes that run at ratio prev_close / its base.
    closed = F.when(~good & prev_good, F.col("prev_close") / F.col("_prev_base"))
    # Pass 2: product of the closed runs' ratios so far.
    df = df.withColumn("_done", F.product(F.coalesce(closed, F.lit(1.0))).over(running(keys)))
    current = F.when(good, F.col(price) / F.col("_base"))
    growth = F.col("_done") * F.coalesce(current, F.lit(1.0)) - 1
    # Ratios of several runs may miss 1 by their last bits; prices never differ by so little.
    exact = F.when(F.abs(growth) < ROUNDING, F.lit(0.0)).otherwise(growth)
    return df.withColumn("cum_return", F.when(F.col("_seen") > 0, exact)).drop("_base", "_prev_base", "_seen", "_done")


def volatility_column(
    window: int = VOLATILITY_WINDOW, periods: int = PERIODS_PER_YEAR, keys: Keys | str = "ticker"
) -> Column:
    """Sample deviation of the last ``window`` bars' returns, annualised.

    Partial frames at the start count; NULL with under two returns in the frame.
    """
    return F.stddev_samp("daily_return").over(trailing(window, keys)) * F.lit(math.sqrt(periods))


def rolling_volatility(
    returns: DataFrame,
    window: int = VOLATILITY_WINDOW,
    periods: int = PERIODS_PER_YEAR,
    keys: Keys | str = "ticker",
) -> DataFrame:
    """Add ``volatility``: sample deviation of the last ``window`` bars' returns, annualised."""
    return returns.withColumn("volatility", volatility_column(window, periods, keys))


def excess_returns(
    returns: DataFrame,
    rf: float = RISK_FREE_RATE,
    periods: int = PERIODS_PER_YEAR,
) -> DataFrame:
    """Add ``excess_return = daily_return - rf / periods`` (simple de-annualisation, in double)."""
    return returns.withColumn("excess_return", F.col("daily_return") - F.lit(float(rf) / periods))


def sharpe_column(
    window: int = SHARPE_WINDOW,
    rf: float = RISK_FREE_RATE,
    periods: int = PERIODS_PER_YEAR,
    keys: Keys | str = "ticker",
) -> Column:
    """Mean over sample deviation of excess returns across the last ``window`` bars, annualised.

    NULL when the deviation is NULL (under two values) or 0. Both moments
    share one frame, so Spark computes them in the same window pass.
    """
    e = F.col("daily_return") - F.lit(float(rf) / periods)
    frame = trailing(window, keys)
    mean, sd = F.avg(e).over(frame), F.stddev_samp(e).over(frame)
    return F.when(sd != 0, mean / sd * F.lit(math.sqrt(periods)))


def rolling_sharpe(
    returns: DataFrame,
    window: int = SHARPE_WINDOW,
    rf: float = RISK_FREE_RATE,
    periods: int = PERIODS_PER_YEAR,
    keys: Keys | str = "ticker",
) -> DataFrame:
    """Add ``sharpe_ratio`` over the last ``window`` bars (see :func:`sharpe_column`)."""
    return returns.withColumn("sharpe_ratio", sharpe_column(window, rf, periods, keys))


def _drawdown(basis: str) -> Column:
    gap = F.col("cum_return") - F.col("running_max")
    if basis == "return":
        denom = F.col("running_max")
    elif basis == "wealth":
        denom = 1 + F.col("running_max")
    else:
        raise ValueError("basis must be 'return' or 'wealth'")
    return F.when(denom != 0, gap / denom)


def return_drawdown(cum: DataFrame, basis: str = "return", keys: Keys | str = "ticker") -> DataFrame:
    """Add ``running_max`` of ``cum_return`` and ``drawdown`` below it.

    ``basis="return"`` divides by the peak return (the mart's formula: it can
    be positive under a negative peak and below -1, and is NULL at a zero
    peak). ``basis="wealth"`` divides by peak wealth ``1 + running_max``,
    the conventional drawdown in ``[-1, 0]``.
    """
    df = cum.withColumn("running_max", F.max("cum_return").over(running(keys)))
    return df.withColumn("drawdown", _drawdown(basis))


def _cagr(final: Column, start: Column, end: Column) -> Column:
    days = F.datediff(end, start)
    ok = (days != 0) & final.isNotNull() & ((1 + final) > 0)
    return F.when(ok, F.pow(1 + final, F.lit(float(DAYS_PER_YEAR)) / days) - 1)


def lifetime_cagr(cum: DataFrame, terminal: str = "peak", keys: Keys | str = "ticker") -> DataFrame:
    """Per key: first and last date, terminal cumulative return and CAGR.

    ``terminal="peak"`` takes the maximum cumulative return (the mart's
    formula); ``"last"`` the value on the last bar. CAGR is
    ``(1 + final) ^ (365 / days) - 1``; NULL for a zero-day span, a NULL final
    value or a non-positive ``1 + final``. Run on a frame already partitioned
    by the keys (the series output), the aggregate adds no shuffle.
    """
    k = _keys(keys)
    if terminal == "peak":
        final = F.max("cum_return")
    elif terminal == "last":
        final = F.max_by("cum_return", "date")
    else:
        raise ValueError("terminal must be 'peak' or 'last'")
    agg = cum.groupBy(*k).agg(
        final.alias("final_cum_return"),
        F.min("date").alias("start_date"),
        F.max("date").alias("end_date"),
    )
    return agg.withColumn("cagr", _cagr(F.col("final_cum_return"), F.col("start_date"), F.col("end_date")))


def lifetime_cagr_column(terminal: str = "peak", keys: Keys | str = "ticker") -> Column:
    """The key's lifetime CAGR on every row, as a window over the whole series.

    The frame spans the whole partition but keeps the series' ordering, so it
    runs in the same window pass as the trailing frames.
    """
    whole = series_window(keys).rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    if terminal == "peak":
        final = F.max("cum_return").over(whole)
    elif terminal == "last":
        final = F.last("cum_return").over(whole)
    else:
        raise ValueError("terminal must be 'peak' or 'last'")
    return _cagr(final, F.first("date").over(whole), F.last("date").over(whole))


def attach_lifetime_cagr(cum: DataFrame, terminal: str = "peak", keys: Keys | str = "ticker") -> DataFrame:
    """Add the lifetime ``cagr`` to every row of its key, without a join."""
    return cum.withColumn("cagr", lifetime_cagr_column(terminal, keys))


def series_metrics(prices: DataFrame, keys: Keys | str = "ticker", price: str = "close") -> DataFrame:
    """All full-history series of the mart over one partitioning of the prices.

    Returns, then compounding (two passes), then one pass holding every
    other frame: the running peak, the 252- and 30-bar trailing frames and
    the whole-series CAGR inputs.
    """
    df = cumulative_returns(daily_returns(prices, keys, price), keys, price)
    df = df.withColumns(
        {
            "running_max": F.max("cum_return").over(running(keys)),
            "volatility": volatility_column(keys=keys),
            "sharpe_ratio": sharpe_column(keys=keys),
            "cagr": lifetime_cagr_column("peak", keys),
        }
    )
    return df.withColumn("drawdown", _drawdown("return"))


def sort_series(df: DataFrame, keys: Keys | str = "ticker") -> DataFrame:
    """Order a result by key, then date."""
    return df.orderBy(*_keys(keys), "date")
