"""Named jobs over lookback periods, benchmark comparisons and sectors.

All of them read the mart built from the landed tables, cut it into the five
lookback ranges ending at ``as_of`` and work per (ticker, range).
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tickerframe.operators import compare, intervals, period, sectors, sketches, summaries
from tickerframe.plans.tables import (
    AS_OF,
    BARS_SQL,
    BENCHMARK,
    MART_SQL,
    SLICES_SQL,
    bars,
    mart_metrics,
    metadata,
    price_returns,
    slices,
)
from tickerframe.sources.sinks import new_work_path


def lookback_slices(spark: SparkSession, base_dir: str, as_of: date | str = AS_OF) -> DataFrame:
    """Every ticker's mart rows in each lookback range ending at ``as_of``."""
    return slices(spark, base_dir, as_of).select("ticker", "range", "date", "price", "daily_return")


def period_return_and_cagr(spark: SparkSession, base_dir: str, as_of: date | str = AS_OF) -> DataFrame:
    """Simple period return and period CAGR per ticker and range."""
    return period.period_return_and_cagr(slices(spark, base_dir, as_of))


def kpi_panel(
    spark: SparkSession, base_dir: str, as_of: date | str = AS_OF, benchmark: str = BENCHMARK
) -> DataFrame:
    """Dashboard KPIs per ticker and range where the benchmark also has data."""
    return period.kpi_panel(slices(spark, base_dir, as_of), benchmark)


def sharpe_intervals(
    spark: SparkSession, base_dir: str, as_of: date | str = AS_OF, benchmark: str = BENCHMARK
) -> DataFrame:
    """Each period's Sharpe ratio with a 90 % interval, so that chance isn't read as skill."""
    return intervals.sharpe_intervals(slices(spark, base_dir, as_of), benchmark)


def period_drawdown_series(spark: SparkSession, base_dir: str, as_of: date | str = AS_OF) -> DataFrame:
    """Wealth, running peak and drawdown per ticker, range and date (peak from the first wealth)."""
    df = period.drawdown_series(slices(spark, base_dir, as_of), seed_peak=False)
    return df.select("ticker", "range", "date", "wealth", "peak", "drawdown")


def period_drawdown_seeded(spark: SparkSession, base_dir: str, as_of: date | str = AS_OF) -> DataFrame:
    """Drawdown series whose peak starts at 1, with the period minimum."""
    df = period.seeded_drawdown(slices(spark, base_dir, as_of))
    return df.select("ticker", "range", "date", "wealth", "peak", "drawdown", "max_drawdown")


def period_cumulative_returns(spark: SparkSession, base_dir: str, as_of: date | str = AS_OF) -> DataFrame:
    """Compounded return restarted at each slice start."""
    return period.period_cumulative(slices(spark, base_dir, as_of)).select("ticker", "range", "date", "cum")


def period_rolling_volatility(spark: SparkSession, base_dir: str, as_of: date | str = AS_OF) -> DataFrame:
    """Volatility of the last 30 valid returns inside each slice, from the fifth on."""
    df = period.period_rolling_volatility(slices(spark, base_dir, as_of))
    return df.select("ticker", "range", "date", "volatility")


def gain_loss_days(spark: SparkSession, base_dir: str, as_of: date | str = AS_OF) -> DataFrame:
    """Count and mean return of gain and loss days per ticker and range."""
    return period.gain_loss_days(slices(spark, base_dir, as_of))


def monthly_kpi_snapshots(
    spark: SparkSession,
    base_dir: str,
    first: date = date(2024, 1, 31),
    last: date = AS_OF,
    benchmark: str = BENCHMARK,
) -> DataFrame:
    """The KPI panel as of every month end from ``first`` to ``last``, from summaries of months."""
    return summaries.month_end_panels(price_returns(spark, base_dir), period.month_ends(first, last), benchmark)


def kpi_vs_benchmark(
    spark: SparkSession, base_dir: str, as_of: date | str = AS_OF, benchmark: str = BENCHMARK
) -> DataFrame:
    """Each ticker's KPIs minus the benchmark's, per range."""
    return period.kpi_vs_benchmark(kpi_panel(spark, base_dir, as_of, benchmark), benchmark)


def benchmark_relative_strength(
    spark: SparkSession, base_dir: str, as_of: date | str = AS_OF, benchmark: str = BENCHMARK
) -> DataFrame:
    """Each ticker's period return against the benchmark's, as a relative return."""
    return period.relative_strength(slices(spark, base_dir, as_of), benchmark)


def benchmark_asof_alignment(
    spark: SparkSession, base_dir: str, as_of: date | str = AS_OF, benchmark: str = BENCHMARK
) -> DataFrame:
    """The benchmark's latest slice row on or before each ticker date."""
    df = compare.align_benchmark(slices(spark, base_dir, as_of), benchmark, until=as_of)
    return df.select("ticker", "range", "date", "bench_date", "bench_price", "bench_return")


def benchmark_comparison_series(
    spark: SparkSession, base_dir: str, as_of: date | str = AS_OF, benchmark: str = BENCHMARK
) -> DataFrame:
    """Period cumulative return of each ticker and of the benchmark's carried returns."""
    return compare.compare_to_benchmark(slices(spark, base_dir, as_of), benchmark, align="returns", until=as_of)


def benchmark_comparison_levels(
    spark: SparkSession, base_dir: str, as_of: date | str = AS_OF, benchmark: str = BENCHMARK
) -> DataFrame:
    """Period cumulative return of each ticker and the benchmark's carried level."""
    return compare.compare_to_benchmark(slices(spark, base_dir, as_of), benchmark, align="levels", until=as_of)


def sector_performance(
    spark: SparkSession, base_dir: str, as_of: date | str = AS_OF, benchmark: str = BENCHMARK
) -> DataFrame:
    """Equal-weighted mean KPIs per sector and range beside the benchmark's."""
    kpis = kpi_panel(spark, base_dir, as_of, benchmark)
    return sectors.sector_performance(kpis, metadata(spark, base_dir), benchmark)


def sector_cumulative(
    spark: SparkSession, base_dir: str, start: date | str = "2024-01-01", end: date | str = AS_OF
) -> DataFrame:
    """Mean daily return per sector, compounded from ``start``."""
    return sectors.sector_cumulative(mart_metrics(spark, base_dir), metadata(spark, base_dir), start, end)


def sector_correlations(spark: SparkSession, base_dir: str, as_of: date | str = AS_OF) -> DataFrame:
    """How closely each pair of sectors moves together in each lookback range."""
    returns = mart_metrics(spark, base_dir).select("ticker", "date", "daily_return")
    return sectors.sector_correlations(returns, metadata(spark, base_dir), as_of)


def sector_top_sharpe(
    spark: SparkSession, base_dir: str, as_of: date | str = AS_OF, benchmark: str = BENCHMARK, k: int = 5
) -> DataFrame:
    """The ``k`` best period Sharpe ratios per sector and range."""
    kpis = kpi_panel(spark, base_dir, as_of, benchmark)
    return sectors.sector_top_sharpe(kpis, metadata(spark, base_dir), k)


def approx_sector_return_quantiles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Approximate 5th, 50th and 95th return percentiles per sector and year."""
    return sectors.approx_return_quantiles(mart_metrics(spark, base_dir), metadata(spark, base_dir))


def stored_return_quantiles(spark: SparkSession, base_dir: str, target: str | None = None) -> DataFrame:
    """Return quantiles per sector over the year up to each month, from monthly summaries stored at ``target``."""
    target = target or new_work_path(spark, "return-sketches")
    returns = price_returns(spark, base_dir)
    sketches.month_sketches(returns, metadata(spark, base_dir)).write.parquet(target)
    return sketches.trailing_quantiles(spark.read.parquet(target))


def calendar_mismatch_report(spark: SparkSession, base_dir: str, benchmark: str = BENCHMARK) -> DataFrame:
    """Per ticker, bars off the benchmark calendar and benchmark days it lacks."""
    return compare.calendar_mismatch(bars(spark, base_dir), benchmark)


# ---------------------------------------------------------------------------
# Results of the jobs above stated in SQL (DuckDB, over the landed tables
# registered as views under their names). ``slices`` is the CTE of
# :data:`SLICES_SQL`: mart rows (ticker, range, date, price, daily_return).
# ---------------------------------------------------------------------------


def _kpi_sql(period: str = "range", bench: str = "^QMX") -> str:
    """CTEs ``kpi_input`` and ``kpis`` over ``slices``; ``period`` lists the period keys other than ticker."""
    keys = f"ticker, {period}"
    return f""",
bench_periods AS (SELECT DISTINCT {period} FROM slices WHERE ticker = '{bench}'),
kpi_input AS (SELECT s.* FROM slices s SEMI JOIN bench_periods b USING ({period})),
wealth AS (
    SELECT {keys}, date,
           product(1 + daily_return) OVER (PARTITION BY {keys} ORDER BY date ROWS UNBOUNDED PRECEDING) AS wealth
    FROM kpi_input WHERE daily_return IS NOT NULL
),
peaks AS (
    SELECT *, max(wealth) OVER (PARTITION BY {keys} ORDER BY date ROWS UNBOUNDED PRECEDING) AS peak FROM wealth
),
mdd AS (
    SELECT {keys}, min(CASE WHEN peak <> 0 THEN (wealth - peak) / peak END) AS max_drawdown
    FROM peaks GROUP BY {keys}
),
moments AS (
    SELECT {keys},
           avg(daily_return - 0.04::DOUBLE / 252) AS mean_e,
           stddev_samp(daily_return - 0.04::DOUBLE / 252) AS sd_e,
           stddev_samp(daily_return) AS sd_r,
           min(date) AS first_date, max(date) AS last_date,
           arg_min_null(price, date) AS p0, arg_max_null(price, date) AS p1
    FROM kpi_input GROUP BY {keys}
),
kpis AS (
    SELECT m.{keys.replace(', ', ', m.')},
           CASE WHEN sd_e <> 0 THEN mean_e / sd_e * sqrt(252) END AS sharpe_ratio,
           sd_r * sqrt(252) AS volatility,
           d.max_drawdown,
           CASE WHEN m.range = '1M' THEN 'Period Return' ELSE 'CAGR' END AS return_label,
           CASE WHEN p0 IS NULL OR p1 IS NULL OR p0 = 0 THEN NULL
                WHEN m.range = '1M' THEN p1 / p0 - 1
                WHEN p1 / p0 < 0 THEN NULL
                ELSE pow(p1 / p0, 1 / greatest(date_diff('day', first_date, last_date) / 365.0, 0.01)) - 1
           END AS return_value
    FROM moments m LEFT JOIN mdd d USING ({keys})
)"""


KPI_SQL = SLICES_SQL + _kpi_sql()

LOOKBACK_SLICES_SQL = "WITH " + SLICES_SQL + "\nSELECT ticker, range, date, price, daily_return FROM slices"

PERIOD_RETURN_AND_CAGR_SQL = (
    "WITH "
    + SLICES_SQL
    + """,
ends AS (
    SELECT ticker, range, min(date) AS first_date, max(date) AS last_date,
           arg_min_null(price, date) AS p0, arg_max_null(price, date) AS p1
    FROM slices GROUP BY ticker, range
)
SELECT ticker, range, first_date, last_date,
       CASE WHEN p0 IS NOT NULL AND p1 IS NOT NULL AND p0 <> 0 THEN p1 / p0 - 1 END AS period_return,
       CASE WHEN p0 IS NOT NULL AND p1 IS NOT NULL AND p0 <> 0 AND p1 / p0 >= 0
            THEN pow(p1 / p0, 1 / greatest(date_diff('day', first_date, last_date) / 365.0, 0.01)) - 1 END AS cagr
FROM ends"""
)

KPI_PANEL_SQL = (
    "WITH "
    + KPI_SQL
    + "\nSELECT ticker, range, sharpe_ratio, volatility, max_drawdown, return_label, return_value FROM kpis"
)

_PERIOD_WEALTH = """,
wealth AS (
    SELECT ticker, range, date,
           product(1 + daily_return) OVER (PARTITION BY ticker, range ORDER BY date ROWS UNBOUNDED PRECEDING) AS wealth
    FROM slices WHERE daily_return IS NOT NULL
),
peaks AS (
    SELECT *, max(wealth) OVER (PARTITION BY ticker, range ORDER BY date ROWS UNBOUNDED PRECEDING) AS top
    FROM wealth
)"""

PERIOD_DRAWDOWN_SERIES_SQL = (
    "WITH "
    + SLICES_SQL
    + _PERIOD_WEALTH
    + """
SELECT ticker, range, date, wealth, top AS peak, CASE WHEN top <> 0 THEN (wealth - top) / top END AS drawdown
FROM peaks"""
)

PERIOD_DRAWDOWN_SEEDED_SQL = (
    "WITH "
    + SLICES_SQL
    + _PERIOD_WEALTH
    + """,
seeded AS (SELECT ticker, range, date, wealth, greatest(top, 1.0) AS peak FROM peaks)
SELECT ticker, range, date, wealth, peak, (wealth - peak) / peak AS drawdown,
       min((wealth - peak) / peak) OVER (PARTITION BY ticker, range) AS max_drawdown
FROM seeded"""
)

PERIOD_CUMULATIVE_RETURNS_SQL = (
    "WITH "
    + SLICES_SQL
    + """
SELECT ticker, range, date,
       CASE WHEN daily_return IS NOT NULL THEN product(1 + daily_return) OVER (
           PARTITION BY ticker, range ORDER BY date ROWS UNBOUNDED PRECEDING) - 1 END AS cum
FROM slices"""
)

PERIOD_ROLLING_VOLATILITY_SQL = (
    "WITH "
    + SLICES_SQL
    + """,
rolled AS (
    SELECT ticker, range, date,
           stddev_samp(daily_return) OVER w * sqrt(252) AS volatility, count(daily_return) OVER w AS n
    FROM slices WHERE daily_return IS NOT NULL
    WINDOW w AS (PARTITION BY ticker, range ORDER BY date ROWS BETWEEN 29 PRECEDING AND CURRENT ROW)
)
SELECT ticker, range, date, volatility FROM rolled WHERE n >= 5"""
)

GAIN_LOSS_DAYS_SQL = (
    "WITH "
    + SLICES_SQL
    + """
SELECT ticker, range, CASE WHEN daily_return >= 0 THEN 'gain' ELSE 'loss' END AS side,
       count(*) AS days, avg(daily_return) AS avg_return
FROM slices WHERE daily_return IS NOT NULL GROUP BY ALL"""
)

MONTHLY_KPI_SNAPSHOTS_SQL = (
    "WITH "
    + MART_SQL
    + """,
as_ofs AS (
    SELECT CAST(m + INTERVAL 1 MONTH - INTERVAL 1 DAY AS DATE) AS as_of
    FROM range(DATE '2024-01-01', DATE '2027-01-01', INTERVAL 1 MONTH) t(m)
),
ranges(range, days) AS (VALUES ('1M', 30), ('6M', 180), ('1Y', 365), ('3Y', 1095), ('5Y', 1825)),
slices AS (
    SELECT a.as_of, m.ticker, g.range, m.date, m.price, m.daily_return
    FROM mart m, as_ofs a, ranges g
    WHERE m.date >= a.as_of - g.days AND m.date <= a.as_of
)"""
    + _kpi_sql("as_of, range")
    + """
SELECT as_of, ticker, range, sharpe_ratio, volatility, max_drawdown, return_label, return_value FROM kpis"""
)

KPI_VS_BENCHMARK_SQL = (
    "WITH "
    + KPI_SQL
    + """
SELECT k.ticker, k.range, k.return_label,
       k.sharpe_ratio - b.sharpe_ratio AS sharpe_diff, k.volatility - b.volatility AS volatility_diff,
       k.max_drawdown - b.max_drawdown AS drawdown_diff, k.return_value - b.return_value AS return_diff,
       k.return_value - b.return_value > 0 AS outperforms
FROM kpis k LEFT JOIN (SELECT * FROM kpis WHERE ticker = '^QMX') b USING (range)
WHERE k.ticker <> '^QMX'"""
)

_ALIGNED = """,
bench AS (SELECT range, date, price, daily_return FROM slices WHERE ticker = '^QMX'),
aligned AS (
    SELECT s.ticker, s.range, s.date, s.price, s.daily_return,
           b.date AS bench_date, b.price AS bench_price, b.daily_return AS bench_return
    FROM slices s ASOF LEFT JOIN bench b ON s.range = b.range AND s.date >= b.date
)"""

BENCHMARK_ASOF_ALIGNMENT_SQL = (
    "WITH "
    + SLICES_SQL
    + _ALIGNED
    + "\nSELECT ticker, range, date, bench_date, bench_price, bench_return FROM aligned"
)

BENCHMARK_COMPARISON_SERIES_SQL = (
    "WITH "
    + SLICES_SQL
    + _ALIGNED
    + """,
paired AS (SELECT a.* FROM aligned a SEMI JOIN (SELECT DISTINCT range FROM bench) b USING (range)),
cums AS (
    SELECT ticker, range, date,
           CASE WHEN daily_return IS NOT NULL THEN product(1 + daily_return) OVER w - 1 END AS stock_cum,
           CASE WHEN bench_return IS NOT NULL THEN product(1 + bench_return) OVER w - 1 END AS bench_cum
    FROM paired
    WINDOW w AS (PARTITION BY ticker, range ORDER BY date ROWS UNBOUNDED PRECEDING)
)
SELECT ticker, range, date, ticker AS asset, stock_cum AS cum FROM cums
UNION ALL
SELECT ticker, range, date, '^QMX' AS asset, bench_cum AS cum FROM cums WHERE ticker <> '^QMX'"""
)

BENCHMARK_COMPARISON_LEVELS_SQL = (
    "WITH "
    + SLICES_SQL
    + """,
bench AS (
    SELECT range, date,
           CASE WHEN daily_return IS NOT NULL THEN product(1 + daily_return) OVER (
               PARTITION BY range ORDER BY date ROWS UNBOUNDED PRECEDING) - 1 END AS cum
    FROM slices WHERE ticker = '^QMX'
),
paired AS (SELECT s.* FROM slices s SEMI JOIN (SELECT DISTINCT range FROM bench) b USING (range)),
stock AS (
    SELECT ticker, range, date,
           CASE WHEN daily_return IS NOT NULL THEN product(1 + daily_return) OVER (
               PARTITION BY ticker, range ORDER BY date ROWS UNBOUNDED PRECEDING) - 1 END AS cum
    FROM paired
),
levels AS (
    SELECT s.ticker, s.range, s.date, b.cum AS bench_cum
    FROM stock s ASOF LEFT JOIN bench b ON s.range = b.range AND s.date >= b.date
)
SELECT ticker, range, date, ticker AS asset, cum FROM stock
UNION ALL
SELECT ticker, range, date, '^QMX' AS asset, bench_cum AS cum FROM levels WHERE ticker <> '^QMX'"""
)

SECTOR_PERFORMANCE_SQL = (
    "WITH "
    + KPI_SQL
    + """
SELECT m.sector, k.range, count(*) AS tickers,
       avg(k.sharpe_ratio) AS avg_sharpe, avg(k.volatility) AS avg_volatility,
       avg(k.max_drawdown) AS avg_max_drawdown, avg(k.return_value) AS avg_return,
       any_value(k.return_label) AS return_label,
       any_value(b.sharpe_ratio) AS bench_sharpe, any_value(b.volatility) AS bench_volatility,
       any_value(b.max_drawdown) AS bench_max_drawdown, any_value(b.return_value) AS bench_return
FROM kpis k
JOIN metadata m ON m.ticker = k.ticker AND m.sector IS NOT NULL
LEFT JOIN (SELECT * FROM kpis WHERE ticker = '^QMX') b ON b.range = k.range
WHERE k.ticker <> '^QMX'
GROUP BY m.sector, k.range"""
)

SECTOR_CUMULATIVE_SQL = (
    "WITH "
    + MART_SQL
    + """,
daily AS (
    SELECT m.sector, t.date, count(*) AS tickers, avg(t.daily_return) AS avg_return
    FROM mart t JOIN metadata m ON m.ticker = t.ticker AND m.sector IS NOT NULL
    WHERE t.daily_return IS NOT NULL AND t.date BETWEEN DATE '2024-01-01' AND DATE '2026-12-31'
    GROUP BY m.sector, t.date
)
SELECT sector, date, tickers, avg_return,
       product(1 + avg_return) OVER (PARTITION BY sector ORDER BY date ROWS UNBOUNDED PRECEDING) - 1 AS cum_return
FROM daily"""
)

SECTOR_CORRELATIONS_SQL = (
    "WITH "
    + SLICES_SQL
    + """,
daily AS (
    SELECT s.range, s.date, m.sector, avg(s.daily_return) AS mean
    FROM slices s JOIN metadata m ON m.ticker = s.ticker AND m.sector IS NOT NULL
    WHERE s.daily_return IS NOT NULL GROUP BY ALL
)
SELECT a.range, a.sector AS sector_a, b.sector AS sector_b, count(*) AS days,
       CASE WHEN min(a.mean) < max(a.mean) AND min(b.mean) < max(b.mean) THEN corr(a.mean, b.mean) END AS correlation
FROM daily a JOIN daily b ON b.range = a.range AND b.date = a.date AND a.sector < b.sector
GROUP BY ALL"""
)

SECTOR_TOP_SHARPE_SQL = (
    "WITH "
    + KPI_SQL
    + """,
ranked AS (
    SELECT m.sector, k.range, k.ticker, k.sharpe_ratio,
           row_number() OVER (PARTITION BY m.sector, k.range ORDER BY k.sharpe_ratio DESC, k.ticker) AS rank
    FROM kpis k JOIN metadata m ON m.ticker = k.ticker AND m.sector IS NOT NULL
    WHERE k.sharpe_ratio IS NOT NULL
)
SELECT sector, range, CAST(rank AS INTEGER) AS rank, ticker, sharpe_ratio FROM ranked WHERE rank <= 5"""
)

CALENDAR_MISMATCH_REPORT_SQL = (
    "WITH "
    + BARS_SQL
    + """,
bench AS (SELECT DISTINCT date FROM bars WHERE ticker = '^QMX'),
spans AS (
    SELECT ticker, count(*) AS bars,
           count(*) FILTER (WHERE date NOT IN (SELECT date FROM bench)) AS off_benchmark_bars,
           min(date) AS first_date, max(date) AS last_date
    FROM bars WHERE ticker <> '^QMX' GROUP BY ticker
)
SELECT s.ticker, s.bars, s.off_benchmark_bars, s.first_date, s.last_date,
       (SELECT count(*) FROM bench b
        WHERE b.date BETWEEN s.first_date AND s.last_date
          AND NOT EXISTS (SELECT 1 FROM bars x WHERE x.ticker = s.ticker AND x.date = b.date)) AS benchmark_days
FROM spans s"""
)

BENCHMARK_RELATIVE_STRENGTH_SQL = (
    "WITH "
    + SLICES_SQL
    + """,
ends AS (
    SELECT ticker, range, arg_min_null(price, date) AS p0, arg_max_null(price, date) AS p1
    FROM slices WHERE range IN (SELECT range FROM slices WHERE ticker = '^QMX') GROUP BY ticker, range
),
period_returns AS (
    SELECT ticker, range, CASE WHEN p0 IS NOT NULL AND p1 IS NOT NULL AND p0 <> 0 THEN p1 / p0 - 1 END AS r
    FROM ends
)
SELECT s.ticker, s.range, s.r AS period_return, b.r AS bench_return,
       CASE WHEN 1 + b.r <> 0 THEN (1 + s.r) / (1 + b.r) - 1 END AS relative_return
FROM period_returns s LEFT JOIN (SELECT range, r FROM period_returns WHERE ticker = '^QMX') b USING (range)
WHERE s.ticker <> '^QMX'"""
)
