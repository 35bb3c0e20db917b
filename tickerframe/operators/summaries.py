"""KPI panels of many reporting dates from summaries of months.

A lookback slice that ends with a month is the rest of the month it begins in
and the whole months after it. A summary of such a part holds what its KPIs
need: growth, highest and lowest wealth, worst fall, moments of the returns
and the prices at both ends. Parts merge in order, so each bar is summarised
a few times, however many slices hold it.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from datetime import date, timedelta

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickerframe.config import LOOKBACK_RANGES, PERIODS_PER_YEAR, RISK_FREE_RATE
from tickerframe.operators.moments import deviation, moments
from tickerframe.operators.period import SNAPSHOT_KEYS, kpi_columns, require_benchmark


def next_month(day: date) -> date:
    return (day.replace(day=1) + timedelta(days=32)).replace(day=1)


def month_parts(rows: DataFrame, starts: Sequence[date]) -> DataFrame:
    """A summary for each ticker and start: its rows from that day to the end of the month.

    ``rows`` are ``(ticker, date, price, daily_return)``. Wealth begins at 1
    in each part. The calendar of starts is broadcast; its size depends on the
    reporting dates alone.
    """
    calendar = rows.sparkSession.createDataFrame([(s.replace(day=1), s) for s in sorted(set(starts))], "month date, start date")
    month = F.trunc("date", "month").alias("month")
    held = rows.select("*", month).join(F.broadcast(calendar), "month").where("date >= start")
    so_far = Window.partitionBy("ticker", "start").orderBy("date").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    held = held.withColumn("wealth", F.when(F.col("daily_return").isNotNull(), F.product(1 + F.col("daily_return")).over(so_far)))
    held = held.withColumn("top", F.max("wealth").over(so_far))
    return held.groupBy("ticker", "start").agg(
        F.product(1 + F.col("daily_return")).alias("growth"),
        F.max("wealth").alias("high"), F.min("wealth").alias("low"), F.min(F.try_divide("wealth", "top") - 1).alias("fall"),
        moments("daily_return").alias("returns"),
        F.min("date").alias("first_date"), F.min_by("price", "date").alias("first_price"),
        F.max("date").alias("last_date"), F.max_by("price", "date").alias("last_price"),
    )


MERGED = (
    "ticker string, as_of date, range string, n long, mean double, m2 double, low double, high double, fall double, "
    "first_date date, last_date date, first_price double, last_price double"
)


def merge_parts(parts: DataFrame, slices: Sequence[tuple[date, str, Sequence[date]]]) -> DataFrame:
    """One summary for each ticker and slice that it has parts of.

    A slice is ``(as_of, range, starts)``, its parts following one another by
    ``start``. A task holds the parts of one ticker at a time, so the many
    slices that share a part don't multiply it.
    """
    begins = np.array([s for *_, starts in slices for s in starts], "datetime64[D]")
    bounds = np.cumsum([0, *(len(starts) for *_, starts in slices)])

    def of_ticker(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by("start")
        column = {c: rows[c].to_numpy() for c in ("growth", "top", "bottom", "fall", "n", "mean", "m2", "low", "high")}
        own = rows["start"].to_numpy().astype("datetime64[D]")
        place = np.minimum(np.searchsorted(own, begins), len(own) - 1)
        stored = own[place] == begins
        found, first, last, chosen = [], [], [], []
        for k, (a, b) in enumerate(zip(bounds, bounds[1:])):
            at = place[a:b][stored[a:b]]
            if not len(at):
                continue
            growth, top, bottom, fall, n, mean, m2, low, high = (c[at] for c in column.values())
            wealth = np.cumprod(np.concatenate([[1.0], np.where(np.isnan(growth), 1.0, growth)]))[:-1]
            highest = np.fmax.accumulate(wealth * top)[:-1]
            highest[highest == 0] = np.nan
            # The worst fall lies within a part, or from the highest wealth before a part to the lowest in it.
            worst = np.fmin.reduce(np.concatenate([fall, (wealth * bottom)[1:] / highest - 1]))
            count = n.sum()
            whole = (n * mean).sum() / count if count else 0.0
            spread = (m2 + n * (mean - whole) ** 2).sum()
            found.append((count, whole, spread, np.fmin.reduce(low), np.fmax.reduce(high), worst))
            first.append(at[0])
            last.append(at[-1])
            chosen.append(k)
        figures = np.array(found, float).reshape(-1, 6).T
        known = {c: pa.array(v, mask=np.isnan(v)) for c, v in zip(("mean", "m2", "low", "high", "fall"), figures[1:])}
        first, last = pa.array(first, pa.int64()), pa.array(last, pa.int64())
        return pa.table({
            "ticker": rows["ticker"].take(first),
            "as_of": pa.array([slices[k][0] for k in chosen], pa.date32()),
            "range": pa.array([slices[k][1] for k in chosen], pa.string()),
            "n": figures[0].astype(np.int64), **known,
            "first_date": rows["first_date"].take(first), "last_date": rows["last_date"].take(last),
            "first_price": rows["first_price"].take(first), "last_price": rows["last_price"].take(last),
        })

    flat = parts.select(
        "ticker", "start", "growth", F.col("high").alias("top"), F.col("low").alias("bottom"), "fall",
        *("returns." + c for c in ("n", "mean", "m2", "low", "high")), "first_date", "last_date", "first_price", "last_price",
    )
    return flat.groupBy("ticker").applyInArrow(of_ticker, MERGED)


def month_end_panels(
    rows: DataFrame,
    month_ends: Sequence[date],
    benchmark: str,
    ranges: Sequence[tuple[str, int]] = LOOKBACK_RANGES,
    rf: float = RISK_FREE_RATE,
    periods: int = PERIODS_PER_YEAR,
) -> DataFrame:
    """The KPI panel as of each month end, one row per ``(as_of, ticker, range)``.

    Equals :func:`tickerframe.operators.period.kpi_panel` over the slices of
    every date. Each bar is summarised once for its month and once for each
    slice that begins earlier in that month, and slices are put together from
    summaries.
    """
    slices = []
    for as_of in month_ends:
        if next_month(as_of) - as_of != timedelta(days=1):
            raise ValueError(f"{as_of} is not the end of a month")
        for label, days in ranges:
            starts = [as_of - timedelta(days=days)]
            while next_month(starts[-1]) <= as_of:
                starts.append(next_month(starts[-1]))
            slices.append((as_of, label, starts))
    if not slices:
        raise ValueError("no month ends")
    parts = month_parts(rows, [start for *_, starts in slices for start in starts])
    # Filtered before it is merged, so that only the benchmark's bars are read for it.
    own = merge_parts(parts.where(F.col("ticker") == benchmark), slices)
    merged = require_benchmark(merge_parts(parts, slices), benchmark, SNAPSHOT_KEYS, own)
    merged = merged.withColumn("returns", F.struct("n", "mean", "m2", "low", "high"))
    risk = deviation(F.col("returns"))
    excess = F.col("returns.mean") - F.lit(float(rf) / periods)
    return kpi_columns(
        merged.select(
            *SNAPSHOT_KEYS,
            F.when(risk != 0, excess / risk * F.lit(math.sqrt(periods))).alias("sharpe_ratio"),
            (risk * F.lit(math.sqrt(periods))).alias("volatility"), F.col("fall").alias("max_drawdown"),
            "first_date", "last_date", "first_price", "last_price",
        ),
        SNAPSHOT_KEYS,
    )
