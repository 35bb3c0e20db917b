"""Comparison of every ticker with the benchmark index.

The benchmark is an ordinary ticker of the same panel, named by a parameter.
Its rows per date are bounded by the calendar (one per trading day), not by the
number of tickers, which is what lets the benchmark side be broadcast.

The as-of join has no DataFrame method, so it is composed: each benchmark row
is spread over the calendar days until its next row (``sequence`` +
``explode``, bounded by the calendar days of a slice), and the stocks then
equi-join on the day. No range join, no nested loop.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickerframe.operators.period import PERIOD_KEYS, group_keys, period_cumulative, require_benchmark


def benchmark_excess(cum: DataFrame, benchmark: str, scale: float = 100.0) -> DataFrame:
    """Full-history excess cumulative return over the benchmark on the same date.

    Both cumulative returns are divided by ``scale``; the benchmark side is
    NULL on dates it has no bar (no carrying forward), and counts as 0 in the
    difference. The benchmark's side has one row per trading day, a size that
    the calendar bounds, and is broadcast so that no ticker's rows move.
    """
    bench = cum.where(F.col("ticker") == F.lit(benchmark)).select(
        "date", (F.col("cum_return") / F.lit(scale)).alias("benchmark_cum_return")
    )
    stock = cum.where(F.col("ticker") != F.lit(benchmark)).select(
        "date", "ticker", (F.col("cum_return") / F.lit(scale)).alias("stock_cum_return")
    )
    out = stock.join(F.broadcast(bench), "date", "left")
    return out.select(
        "date",
        "ticker",
        "stock_cum_return",
        "benchmark_cum_return",
        (F.col("stock_cum_return") - F.coalesce(F.col("benchmark_cum_return"), F.lit(0.0))).alias("excess_return"),
    )


def benchmark_calendar(
    bench: DataFrame,
    end: Column,
    columns: dict[str, str],
    keys: Sequence[str] = PERIOD_KEYS,
) -> DataFrame:
    """The benchmark's row in force on every calendar day of each period.

    ``bench`` holds the benchmark's rows; ``end`` is the last day a period
    can hold, evaluated on them. One output row per (period, day) from the
    benchmark's first date in the period to that end; ``bench_date`` is the
    benchmark row in force that day, and ``columns`` maps benchmark columns to
    output names. The size is the calendar days of the periods, independent
    of the data volume.
    """
    gk = group_keys(keys)
    nxt = F.lead("date").over(Window.partitionBy(*gk).orderBy("date"))
    rows = bench.select(
        *gk,
        F.col("date").alias("bench_date"),
        *[F.col(src).alias(dst) for src, dst in columns.items()],
        F.coalesce(F.date_sub(nxt, 1), end).alias("_until"),
    )
    return rows.select(
        *gk,
        F.explode(F.sequence(F.col("bench_date"), F.col("_until"))).alias("date"),
        "bench_date",
        *columns.values(),
    )


def _period_end(slices: DataFrame, keys: Sequence[str], until) -> tuple[DataFrame | None, Column]:
    """The last day of each period: ``until``, the ``as_of`` column, or the slices' latest date."""
    if until is not None:
        return None, until if isinstance(until, Column) else F.lit(str(until)).cast("date")
    if "as_of" in keys:
        return None, F.col("as_of")
    gk = group_keys(keys)
    return slices.groupBy(*gk).agg(F.max("date").alias("_end")), F.col("_end")


def align_benchmark(
    slices: DataFrame,
    benchmark: str,
    keys: Sequence[str] = PERIOD_KEYS,
    columns: dict[str, str] | None = None,
    bench_rows: DataFrame | None = None,
    until: date | str | Column | None = None,
) -> DataFrame:
    """Backward as-of join of each slice row to the benchmark's slice.

    Each row gets the benchmark's latest row of the same period on or before
    its date, whole (``bench_date`` and the mapped columns, even if NULL);
    NULL when the benchmark has no such row. ``bench_rows`` supplies the
    benchmark rows when they carry a series computed first.

    The benchmark's last row stays in force up to the period's last day:
    ``until`` (the reporting date of the slices) when given, else the
    ``as_of`` column of multi-date slices, else the latest slice date, which
    costs an extra pass over every ticker's rows.
    """
    columns = columns or {"price": "bench_price", "daily_return": "bench_return"}
    gk = group_keys(keys)
    source = bench_rows if bench_rows is not None else slices
    bench = source.where(F.col("ticker") == F.lit(benchmark))
    period_end, end = _period_end(slices, keys, until)
    if period_end is not None:
        # One row per range and reporting date.
        bench = bench.join(F.broadcast(period_end), gk, "inner")
    cal = benchmark_calendar(bench, end, columns, keys)
    return slices.join(F.broadcast(cal), [*gk, "date"], "left")


def compare_to_benchmark(
    slices: DataFrame,
    benchmark: str,
    align: str = "returns",
    keys: Sequence[str] = PERIOD_KEYS,
    until: date | str | Column | None = None,
) -> DataFrame:
    """Each ticker's period cumulative return beside the benchmark's, long format.

    ``align="returns"`` carries the benchmark's return onto each ticker date
    and compounds it there (a carried return compounds again); ``"levels"``
    compounds the benchmark on its own dates and carries the level. Only
    periods where the benchmark has rows are shown, and the benchmark itself
    gets a single series. Rows with a NULL ``cum`` are kept. ``until`` is
    the slices' reporting date (see :func:`align_benchmark`).
    """
    s = require_benchmark(slices, benchmark, keys)
    stock = period_cumulative(s, keys)
    if align == "returns":
        aligned = align_benchmark(stock, benchmark, keys, {"daily_return": "bench_return"}, until=until)
        aligned = aligned.withColumnRenamed("cum", "_stock_cum")
        aligned = period_cumulative(aligned, keys, ret="bench_return")
        aligned = aligned.withColumnRenamed("cum", "_bench_cum").withColumnRenamed("_stock_cum", "cum")
    elif align == "levels":
        bench_levels = period_cumulative(s.where(F.col("ticker") == F.lit(benchmark)), keys)
        aligned = align_benchmark(
            stock.withColumnRenamed("cum", "_stock_cum"),
            benchmark,
            keys,
            {"cum": "_bench_cum"},
            bench_rows=bench_levels,
            until=until,
        ).withColumnRenamed("_stock_cum", "cum")
    else:
        raise ValueError("align must be 'returns' or 'levels'")
    wide = aligned.select(*keys, "date", F.col("cum").alias("stock"), F.col("_bench_cum").alias("bench"))
    long = wide.unpivot([*keys, "date"], ["stock", "bench"], "_side", "cum")
    long = long.where((F.col("_side") == "stock") | (F.col("ticker") != F.lit(benchmark)))
    asset = F.when(F.col("_side") == "stock", F.col("ticker")).otherwise(F.lit(benchmark))
    return long.select(*keys, "date", asset.alias("asset"), "cum")


def calendar_mismatch(bars: DataFrame, benchmark: str) -> DataFrame:
    """Per non-benchmark ticker: bars off the benchmark calendar and benchmark days it misses.

    ``benchmark_days`` counts benchmark trading days inside the ticker's span
    that it has no bar on: the benchmark days in the span minus the ticker's
    bars that fall on benchmark days. Benchmark days in a span are a
    difference of running counts over a day calendar. That calendar has one
    row per day between the stocks' first and last bars, so its size is
    fixed by the date span (about 365 rows a year), never by the number of
    tickers or rows, and it is broadcast; its running count is the only
    window without a partition key, over those few thousand rows.
    """
    bench_days = bars.where(F.col("ticker") == F.lit(benchmark)).select("date").distinct()
    stocks = bars.where(F.col("ticker") != F.lit(benchmark)).select("ticker", "date")
    on_bench = F.broadcast(bench_days.withColumn("_on", F.lit(1)))
    per_ticker = (
        stocks.join(on_bench, "date", "left")
        .groupBy("ticker")
        .agg(
            F.count(F.lit(1)).alias("bars"),
            F.count_if(F.col("_on").isNull()).alias("off_benchmark_bars"),
            F.min("date").alias("first_date"),
            F.max("date").alias("last_date"),
        )
    )
    # Lookups only fall between the stocks' first and last bars, so the span comes
    # from their per-ticker aggregate (one row per ticker) rather than another pass.
    span = per_ticker.agg(F.min("first_date").alias("lo"), F.max("last_date").alias("hi"))
    days = span.select(F.explode(F.sequence("lo", "hi")).alias("date")).join(on_bench, "date", "left")
    days = days.withColumn("_on", F.coalesce("_on", F.lit(0)))
    days = days.withColumn("_upto", F.sum("_on").over(Window.orderBy("date")))
    calendar = F.broadcast(days)
    at_first = calendar.select(
        F.col("date").alias("first_date"), (F.col("_upto") - F.col("_on")).alias("_before")
    )
    at_last = calendar.select(F.col("date").alias("last_date"), F.col("_upto").alias("_through"))
    out = per_ticker.join(at_first, "first_date", "left").join(at_last, "last_date", "left")
    in_span = F.col("_through") - F.col("_before")
    on_bench_bars = F.col("bars") - F.col("off_benchmark_bars")
    return out.select(
        "ticker",
        "bars",
        "off_benchmark_bars",
        "first_date",
        "last_date",
        (in_span - on_bench_bars).cast("bigint").alias("benchmark_days"),
    )
