"""Lookback periods: dashboard KPIs and series recomputed inside a date slice.

A slice is the mart rows of one ticker with ``as_of - days <= date <= as_of``
for one lookback range. Returns are never recomputed after slicing: a slice's
first return may use a price from before it.

Every operator is keyed by a list of columns, ``("ticker", "range")`` by
default and ``("as_of", "ticker", "range")`` when several reporting dates are
computed in one job. Series are windows over those keys ordered by date; KPIs
are one aggregation over the same keys, so the whole panel costs a single
shuffle of the sliced rows.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickerframe.config import (
    DAYS_PER_YEAR,
    LOOKBACK_RANGES,
    MIN_CAGR_YEARS,
    PERIOD_VOL_MIN_PERIODS,
    PERIOD_VOL_WINDOW,
    PERIODS_PER_YEAR,
    RISK_FREE_RATE,
)

PERIOD_KEYS = ("ticker", "range")
SNAPSHOT_KEYS = ("as_of", "ticker", "range")

def _r() -> Column:
    """The daily return column."""
    return F.col("daily_return")


def _w(keys: Sequence[str]):
    return Window.partitionBy(*keys).orderBy("date")


def _run(keys: Sequence[str]):
    return _w(keys).rowsBetween(Window.unboundedPreceding, Window.currentRow)


def group_keys(keys: Sequence[str]) -> list[str]:
    """The keys of a period without the ticker: ``range`` and, if present, ``as_of``."""
    return [k for k in keys if k != "ticker"]


# ---------------------------------------------------------------------------
# Slicing
# ---------------------------------------------------------------------------


def lookback_slices(
    mart: DataFrame,
    as_of: date | str | Iterable[date | str],
    ranges: Sequence[tuple[str, int]] = LOOKBACK_RANGES,
) -> DataFrame:
    """Tag each mart row with every lookback range whose slice contains it.

    One output row per (ticker, range, date) inside ``as_of - days <= date <=
    as_of``; ranges are calendar days. With a single ``as_of`` the result has a
    ``range`` column; with several it also has ``as_of``.

    The outer bound is a plain predicate on ``date`` (it reaches the scan of a
    stored mart), and each row is expanded only into the slices that contain
    it, so no row is multiplied and then thrown away. The slices' calendar,
    one row per slice and day it covers, is broadcast and joined on the date.
    Its size depends on the parameters alone: some 3,500 rows per ``as_of`` for
    the default ranges.
    """
    many = not isinstance(as_of, (str, date))
    as_ofs = sorted({_iso(a) for a in as_of}) if many else [_iso(as_of)]
    if not as_ofs:
        raise ValueError("no as_of dates")
    longest = max(days for _, days in ranges)
    outer = (F.col("date") >= F.date_sub(F.lit(as_ofs[0]).cast("date"), longest)) & (
        F.col("date") <= F.lit(as_ofs[-1]).cast("date")
    )
    slice_cols = (["as_of"] if many else []) + ["range"]
    spec = mart.sparkSession.createDataFrame(
        [(a, label, days) for a in as_ofs for label, days in ranges], "as_of STRING, range STRING, days INT"
    ).select(F.col("as_of").cast("date").alias("as_of"), "range", "days")
    calendar = spec.select(
        *slice_cols, F.explode(F.sequence(F.date_sub("as_of", F.col("days")), F.col("as_of"))).alias("date")
    )
    sliced = mart.where(outer).join(F.broadcast(calendar), "date", "inner")
    return sliced.select(*slice_cols, *mart.columns)


def _iso(value: date | str) -> str:
    """ISO text of a date parameter."""
    return value.isoformat() if isinstance(value, date) else str(value)


def valid_returns(slices: DataFrame) -> DataFrame:
    """Rows of a slice that have a return."""
    return slices.where(_r().isNotNull())


def require_benchmark(
    slices: DataFrame, benchmark: str, keys: Sequence[str] = PERIOD_KEYS, own: DataFrame | None = None
) -> DataFrame:
    """Keep the periods in which the benchmark also has rows, found in ``slices`` or in its ``own`` ones.

    The benchmark's periods are at most one per range and reporting date, so
    the semi join broadcasts a list whose size is fixed by the parameters.
    """
    gk = group_keys(keys)
    bench = slices.where(F.col("ticker") == F.lit(benchmark)) if own is None else own
    return slices.join(F.broadcast(bench.select(*gk).distinct()), gk, "left_semi")


# ---------------------------------------------------------------------------
# Series inside a slice
# ---------------------------------------------------------------------------


def wealth_index(slices: DataFrame, keys: Sequence[str] = PERIOD_KEYS) -> DataFrame:
    """Add ``wealth``, the running product of ``1 + r`` over the slice's valid returns.

    NULL before the first valid return; a row without a return repeats the
    wealth so far (callers that want only valid rows filter first).
    """
    return slices.withColumn("wealth", F.product(1 + _r()).over(_run(keys)))


def drawdown_series(slices: DataFrame, seed_peak: bool = False, keys: Sequence[str] = PERIOD_KEYS) -> DataFrame:
    """Valid-return rows with ``wealth``, running ``peak`` and ``drawdown``.

    Unseeded, the peak starts at the first wealth, so a first-day loss is no
    drawdown; ``seed_peak=True`` starts the peak at the initial wealth of 1.
    ``drawdown = (wealth - peak) / peak``, NULL when the peak is 0.
    """
    df = wealth_index(valid_returns(slices), keys)
    peak = F.max("wealth").over(_run(keys))
    if seed_peak:
        peak = F.greatest(peak, F.lit(1.0))
    df = df.withColumn("peak", peak)
    return df.withColumn("drawdown", F.when(F.col("peak") != 0, (F.col("wealth") - F.col("peak")) / F.col("peak")))


def seeded_drawdown(slices: DataFrame, keys: Sequence[str] = PERIOD_KEYS) -> DataFrame:
    """Seeded drawdown series with the period's minimum drawdown on every row."""
    df = drawdown_series(slices, True, keys)
    return df.withColumn("max_drawdown", F.min("drawdown").over(Window.partitionBy(*keys)))


def period_cumulative(slices: DataFrame, keys: Sequence[str] = PERIOD_KEYS, ret: str = "daily_return") -> DataFrame:
    """Add ``cum``: compounded return restarted at the slice start.

    NULL on rows whose own return is NULL; later rows continue the product.
    """
    rc = F.col(ret)
    return slices.withColumn("cum", F.when(rc.isNotNull(), F.product(1 + rc).over(_run(keys)) - 1))


def period_rolling_volatility(
    slices: DataFrame,
    window: int = PERIOD_VOL_WINDOW,
    min_periods: int = PERIOD_VOL_MIN_PERIODS,
    periods: int = PERIODS_PER_YEAR,
    keys: Sequence[str] = PERIOD_KEYS,
) -> DataFrame:
    """Annualised deviation of the last ``window`` valid returns, once ``min_periods`` exist."""
    frame = _w(keys).rowsBetween(1 - window, Window.currentRow)
    df = valid_returns(slices)
    df = df.withColumn("_n", F.count(_r()).over(frame)).withColumn(
        "volatility", F.stddev_samp(_r()).over(frame) * F.lit(math.sqrt(periods))
    )
    return df.where(F.col("_n") >= min_periods).drop("_n")


def gain_loss_days(slices: DataFrame, keys: Sequence[str] = PERIOD_KEYS) -> DataFrame:
    """Per period and side (``gain`` for r >= 0, ``loss`` for r < 0): day count and mean return."""
    side = F.when(_r() >= 0, F.lit("gain")).otherwise(F.lit("loss"))
    return (
        valid_returns(slices)
        .withColumn("side", side)
        .groupBy(*keys, "side")
        .agg(F.count(F.lit(1)).alias("days"), F.avg(_r()).alias("avg_return"))
    )


# ---------------------------------------------------------------------------
# KPIs (one row per period)
# ---------------------------------------------------------------------------


def _price_ratio_metrics(first: Column, last: Column, first_date: Column, last_date: Column) -> tuple[Column, Column]:
    ok = first.isNotNull() & last.isNotNull() & (first != 0)
    ratio = last / first
    period_return = F.when(ok, ratio - 1)
    years = F.greatest(F.datediff(last_date, first_date) / F.lit(float(DAYS_PER_YEAR)), F.lit(MIN_CAGR_YEARS))
    cagr = F.when(ok & (ratio >= 0), F.pow(ratio, 1 / years) - 1)
    return period_return, cagr


def period_return_and_cagr(slices: DataFrame, keys: Sequence[str] = PERIOD_KEYS) -> DataFrame:
    """Per period: first and last date, ``last / first - 1`` and the period CAGR.

    The end prices are taken by position even when NULL, which then makes both
    metrics NULL. Years are floored at 0.01.
    """
    agg = slices.groupBy(*keys).agg(
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
        F.min_by("price", "date").alias("_first"),
        F.max_by("price", "date").alias("_last"),
    )
    pr, cagr = _price_ratio_metrics(F.col("_first"), F.col("_last"), F.col("first_date"), F.col("last_date"))
    return agg.select(*keys, "first_date", "last_date", pr.alias("period_return"), cagr.alias("cagr"))


def sharpe_of_returns(rf: float = RISK_FREE_RATE, periods: int = PERIODS_PER_YEAR) -> Column:
    """Aggregate: mean over sample deviation of excess returns, annualised.

    ``e = r - rf / periods`` over the group's valid returns; NULL when the
    deviation is NULL (under two returns) or 0.
    """
    e = _r() - F.lit(float(rf) / periods)
    sd = F.stddev_samp(e)
    return F.when(sd != 0, F.avg(e) / sd * F.lit(math.sqrt(periods)))


def volatility_of_returns(periods: int = PERIODS_PER_YEAR) -> Column:
    """Aggregate: sample deviation of the group's valid returns, annualised; NULL under two."""
    return F.stddev_samp(_r()) * F.lit(math.sqrt(periods))


def period_sharpe(
    slices: DataFrame, rf: float = RISK_FREE_RATE, periods: int = PERIODS_PER_YEAR, keys: Sequence[str] = PERIOD_KEYS
) -> DataFrame:
    """Per period: the Sharpe ratio of the whole slice (see :func:`sharpe_of_returns`)."""
    return slices.groupBy(*keys).agg(sharpe_of_returns(rf, periods).alias("sharpe_ratio"))


def period_volatility(
    slices: DataFrame, periods: int = PERIODS_PER_YEAR, keys: Sequence[str] = PERIOD_KEYS
) -> DataFrame:
    """Per period: annualised volatility of the whole slice's valid returns."""
    return slices.groupBy(*keys).agg(volatility_of_returns(periods).alias("volatility"))


def max_drawdown(slices: DataFrame, seed_peak: bool = False, keys: Sequence[str] = PERIOD_KEYS) -> DataFrame:
    """Per period with valid returns: the minimum of :func:`drawdown_series`."""
    return drawdown_series(slices, seed_peak, keys).groupBy(*keys).agg(F.min("drawdown").alias("max_drawdown"))


def kpi_panel(
    slices: DataFrame,
    benchmark: str,
    rf: float = RISK_FREE_RATE,
    periods: int = PERIODS_PER_YEAR,
    keys: Sequence[str] = PERIOD_KEYS,
) -> DataFrame:
    """Sharpe, volatility, maximum drawdown and a labelled return per period.

    Only periods in which the benchmark also has rows are reported. The
    drawdown is a window over the period keys and every KPI is an aggregate
    over the same keys, so Spark shuffles the slices once.
    """
    s = require_benchmark(slices, benchmark, keys)
    valid = _r().isNotNull()
    wealth = F.product(1 + _r()).over(_run(keys))
    s = s.withColumn("_wealth", F.when(valid, wealth))
    s = s.withColumn("_peak", F.max("_wealth").over(_run(keys)))
    s = s.withColumn(
        "_dd", F.when(valid & (F.col("_peak") != 0), (F.col("_wealth") - F.col("_peak")) / F.col("_peak"))
    )
    agg = s.groupBy(*keys).agg(
        sharpe_of_returns(rf, periods).alias("sharpe_ratio"),
        volatility_of_returns(periods).alias("volatility"),
        F.min("_dd").alias("max_drawdown"),
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
        F.min_by("price", "date").alias("first_price"),
        F.max_by("price", "date").alias("last_price"),
    )
    return kpi_columns(agg, keys)


def kpi_columns(kpis: DataFrame, keys: Sequence[str] = PERIOD_KEYS) -> DataFrame:
    """The panel's columns: risk figures as they are, and the labelled return from the prices at both ends."""
    ends = (F.col(c) for c in ("first_price", "last_price", "first_date", "last_date"))
    pr, cagr = _price_ratio_metrics(*ends)
    one_month = F.col("range") == F.lit("1M")
    return kpis.select(
        *keys,
        "sharpe_ratio",
        "volatility",
        "max_drawdown",
        F.when(one_month, F.lit("Period Return")).otherwise(F.lit("CAGR")).alias("return_label"),
        F.when(one_month, pr).otherwise(cagr).alias("return_value"),
    )


def kpi_vs_benchmark(kpis: DataFrame, benchmark: str, keys: Sequence[str] = PERIOD_KEYS) -> DataFrame:
    """Each ticker's KPIs minus the benchmark's for the same period.

    The benchmark's KPI rows are one per range and reporting date, so they are
    broadcast by a bound fixed by the parameters.
    """
    gk = group_keys(keys)
    bench = kpis.where(F.col("ticker") == F.lit(benchmark)).select(
        *gk,
        F.col("sharpe_ratio").alias("_b_sharpe"),
        F.col("volatility").alias("_b_vol"),
        F.col("max_drawdown").alias("_b_dd"),
        F.col("return_value").alias("_b_ret"),
    )
    joined = kpis.where(F.col("ticker") != F.lit(benchmark)).join(F.broadcast(bench), gk, "left")
    diff = F.col("return_value") - F.col("_b_ret")
    return joined.select(
        *keys,
        "return_label",
        (F.col("sharpe_ratio") - F.col("_b_sharpe")).alias("sharpe_diff"),
        (F.col("volatility") - F.col("_b_vol")).alias("volatility_diff"),
        (F.col("max_drawdown") - F.col("_b_dd")).alias("drawdown_diff"),
        diff.alias("return_diff"),
        (diff > 0).alias("outperforms"),
    )


def relative_strength(slices: DataFrame, benchmark: str, keys: Sequence[str] = PERIOD_KEYS) -> DataFrame:
    """Each ticker's period return relative to the benchmark's over the same range.

    ``relative_return = (1 + period_return) / (1 + bench_return) - 1``: above 0
    when the ticker grew more than the benchmark. Only periods in which the
    benchmark has rows are reported; its one row per range and reporting date
    is broadcast.
    """
    gk = group_keys(keys)
    returns = period_return_and_cagr(require_benchmark(slices, benchmark, keys), keys)
    bench = returns.where(F.col("ticker") == F.lit(benchmark)).select(
        *gk, F.col("period_return").alias("bench_return")
    )
    joined = returns.where(F.col("ticker") != F.lit(benchmark)).join(F.broadcast(bench), gk, "left")
    denom = 1 + F.col("bench_return")
    rel = F.when(denom != 0, (1 + F.col("period_return")) / denom - 1)
    return joined.select(*keys, "period_return", "bench_return", rel.alias("relative_return"))


def month_ends(first: date, last: date) -> list[date]:
    """Last calendar day of every month from ``first``'s month to ``last``'s month."""
    out = []
    y, m = first.year, first.month
    while (y, m) <= (last.year, last.month):
        ny, nm = (y + 1, 1) if m == 12 else (y, m + 1)
        out.append(date.fromordinal(date(ny, nm, 1).toordinal() - 1))
        y, m = ny, nm
    return out
