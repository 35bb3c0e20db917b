"""Named jobs over the full-history series and the mart."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerframe.operators import compare, history, levels, mart as mart_ops, moments, momentum, quality, risk, series
from tickerframe.plans.loads import COMPANY_PROFILE_HISTORY_SQL, company_profile_history
from tickerframe.plans.tables import BARS_SQL, BENCHMARK, MART_SQL, SERIES_SQL, bars, mart, mart_metrics, metadata
from tickerframe.sources.sinks import publish_views, replace_table


def _returns(spark: SparkSession, base_dir: str) -> DataFrame:
    return series.daily_returns(bars(spark, base_dir).select("date", "ticker", "close"))


def _cumulative(spark: SparkSession, base_dir: str) -> DataFrame:
    return series.cumulative_returns(_returns(spark, base_dir))


def daily_returns(spark: SparkSession, base_dir: str) -> DataFrame:
    """Previous close and simple daily return for every bar."""
    return _returns(spark, base_dir).select("date", "ticker", "close", "prev_close", "daily_return")


def excess_daily_returns(spark: SparkSession, base_dir: str, rf: float = 0.04, periods: int = 252) -> DataFrame:
    """Daily returns minus the de-annualised risk-free rate."""
    df = series.excess_returns(_returns(spark, base_dir), rf, periods)
    return df.select("date", "ticker", "daily_return", "excess_return")


def cumulative_returns(spark: SparkSession, base_dir: str) -> DataFrame:
    """Compounded return of every ticker from its first bar."""
    return _cumulative(spark, base_dir).select("date", "ticker", "daily_return", "cum_return")


def rolling_volatility(spark: SparkSession, base_dir: str, window: int = 252) -> DataFrame:
    """Annualised volatility over the last ``window`` bars."""
    return series.rolling_volatility(_returns(spark, base_dir), window).select("date", "ticker", "volatility")


def volatility_term_structure(spark: SparkSession, base_dir: str) -> DataFrame:
    """Volatility of every ticker over one month to three years, side by side for every bar."""
    return moments.volatility_term_structure(_returns(spark, base_dir))


def volatility_breaks(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each ticker's lasting levels of volatility; every start after the first is a break."""
    return levels.volatility_levels(_returns(spark, base_dir))


def return_drawdown(spark: SparkSession, base_dir: str) -> DataFrame:
    """Drawdown of cumulative return relative to its peak return."""
    df = series.return_drawdown(_cumulative(spark, base_dir), "return")
    return df.select("date", "ticker", "cum_return", "running_max", "drawdown")


def wealth_drawdown(spark: SparkSession, base_dir: str) -> DataFrame:
    """Drawdown of wealth relative to its peak wealth."""
    df = series.return_drawdown(_cumulative(spark, base_dir), "wealth")
    return df.select("date", "ticker", "cum_return", "running_max", "drawdown")


def rolling_sharpe(spark: SparkSession, base_dir: str, window: int = 30, rf: float = 0.04) -> DataFrame:
    """Annualised Sharpe ratio over the last ``window`` bars."""
    return series.rolling_sharpe(_returns(spark, base_dir), window, rf).select("date", "ticker", "sharpe_ratio")


def lifetime_cagr(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per ticker CAGR from the peak cumulative return."""
    df = series.lifetime_cagr(_cumulative(spark, base_dir), "peak")
    return df.select("ticker", "final_cum_return", "start_date", "end_date", "cagr")


def lifetime_cagr_last(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per ticker CAGR from the cumulative return on the last bar."""
    df = series.lifetime_cagr(_cumulative(spark, base_dir), "last")
    return df.select("ticker", "final_cum_return", "start_date", "end_date", "cagr")


def mart_build(spark: SparkSession, base_dir: str) -> DataFrame:
    """The analytics mart: every bar with company fields and full-history metrics."""
    return mart(spark, base_dir)


class PublishCheckError(RuntimeError):
    """A published relation has a NULL key; the mart was not replaced."""


def publish_models(prices: DataFrame, meta: DataFrame, target: str) -> int:
    """Publish the models over market_prices and company_metadata: views, key checks, stored mart.

    The staged, intermediate and mart relations become temporary views under
    their names. Every relation's ``date`` and ``ticker`` must be non-NULL;
    otherwise nothing is written. The mart is stored range-partitioned and
    sorted by ticker and date, so each file holds a contiguous key range and
    ticker or date predicates skip files and row groups. Returns its row count.
    """
    relations = {**mart_ops.intermediate_relations(prices, meta)}
    relations["mart_prices"] = mart_ops.build_mart(prices, meta)
    publish_views(relations)
    not_null = [c for c in quality.DECLARED_CHECKS if c[2] == "not_null"]
    failed = quality.quality_suite(relations, not_null).where("failures > 0").collect()
    if failed:
        names = ", ".join(f"{r.relation}.{r.column_name}" for r in failed)
        raise PublishCheckError(f"NULL keys in {names}")
    stored = relations["mart_prices"].repartitionByRange("ticker", "date")
    return replace_table(stored, target, sort_by=["ticker", "date"])


def publish_mart(spark: SparkSession, base_dir: str, target: str) -> int:
    """:func:`publish_models` over the prices and metadata derived from the landed files."""
    return publish_models(bars(spark, base_dir), metadata(spark, base_dir), target)


def ticker_list(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct tickers of the mart in ascending order."""
    return mart_ops.list_tickers(bars(spark, base_dir))


def ticker_history(
    spark: SparkSession,
    base_dir: str,
    ticker: str = BENCHMARK,
    start: date | str | None = "2025-01-01",
    end: date | str | None = None,
) -> DataFrame:
    """One ticker's mart metrics by date between optional inclusive bounds."""
    return mart_ops.ticker_history(mart_metrics(spark, base_dir), ticker, start, end)


def benchmark_excess_return(
    spark: SparkSession, base_dir: str, benchmark: str = BENCHMARK, scale: float = 100.0
) -> DataFrame:
    """Excess cumulative return over the benchmark on the same date, scaled."""
    return compare.benchmark_excess(_cumulative(spark, base_dir), benchmark, scale)


def rolling_beta(spark: SparkSession, base_dir: str, benchmark: str = BENCHMARK, window: int = 252) -> DataFrame:
    """Beta and correlation to the benchmark over each ticker's last ``window`` bars."""
    return risk.rolling_beta(_returns(spark, base_dir), benchmark, window)


def sector_at_the_time(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every bar with the sector its company had on that day, and the day's mean return of that sector.

    A later reclassification doesn't change earlier days. Days before the
    first known profile take its sector, and are marked as ``assumed``.
    """
    versions = company_profile_history(spark, base_dir)
    # The UTC day, whatever the session's time zone.
    day = F.date_add(F.lit("1970-01-01").cast("date"), F.floor(F.unix_micros("valid_from") / 86_400_000_000).cast("int"))
    dated = versions.select("ticker", day.alias("date"), "version", "sector")
    returns = _returns(spark, base_dir).select("date", "ticker", "daily_return")
    found = history.sector_returns(history.carry_forward(returns, dated, ["version", "sector"], order="version"))
    return found.select("date", "ticker", "version", "sector", "assumed", "daily_return", "sector_return")


def monthly_returns(spark: SparkSession, base_dir: str) -> DataFrame:
    """Compounded return of every ticker and calendar month, for heat maps."""
    return risk.monthly_returns(_returns(spark, base_dir))


def momentum_backtest(spark: SparkSession, base_dir: str, benchmark: str = BENCHMARK) -> DataFrame:
    """Monthly returns of tickers grouped by their return over the twelve months before."""
    return momentum.momentum_backtest(monthly_returns(spark, base_dir), benchmark)


def drawdown_episodes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every fall from a wealth peak to its trough and back, with depth and length."""
    wealth = series.return_drawdown(_cumulative(spark, base_dir), "wealth")
    return risk.drawdown_episodes(wealth.where("daily_return IS NOT NULL"))


# ---------------------------------------------------------------------------
# Results of the jobs above stated in SQL (DuckDB, over the landed tables
# registered as views under their names).
# ---------------------------------------------------------------------------

_SERIES = "WITH " + BARS_SQL + SERIES_SQL

DAILY_RETURNS_SQL = _SERIES + "\nSELECT date, ticker, close, prev_close, daily_return FROM returns"

EXCESS_DAILY_RETURNS_SQL = (
    _SERIES + "\nSELECT date, ticker, daily_return, daily_return - 0.04::DOUBLE / 252 AS excess_return FROM returns"
)

CUMULATIVE_RETURNS_SQL = _SERIES + "\nSELECT date, ticker, daily_return, cum_return FROM cumulative"

ROLLING_VOLATILITY_SQL = _SERIES + "\nSELECT date, ticker, volatility FROM series"

SECTOR_AT_THE_TIME_SQL = (
    "WITH "
    + BARS_SQL
    + SERIES_SQL
    + f""",
history AS ({COMPANY_PROFILE_HISTORY_SQL}),
dated AS (SELECT ticker, version, sector, CAST(valid_from AS DATE) AS day FROM history),
known AS (
    SELECT r.date, r.ticker, r.daily_return, max(h.version) FILTER (WHERE h.day <= r.date) AS own, min(h.version) AS first
    FROM returns r LEFT JOIN dated h ON h.ticker = r.ticker GROUP BY ALL
),
placed AS (
    SELECT k.date, k.ticker, k.daily_return, h.version, h.sector, k.own IS NULL AND k.first IS NOT NULL AS assumed
    FROM known k LEFT JOIN dated h ON h.ticker = k.ticker AND h.version = coalesce(k.own, k.first)
)
SELECT date, ticker, version, sector, assumed, daily_return,
       CASE WHEN sector IS NULL THEN NULL WHEN abs(avg(daily_return) OVER s) < 1e-12 THEN 0 ELSE avg(daily_return) OVER s END
           AS sector_return
FROM placed WINDOW s AS (PARTITION BY date, sector)"""
)

VOLATILITY_TERM_STRUCTURE_SQL = (
    "WITH "
    + BARS_SQL
    + SERIES_SQL
    + "\nSELECT date, ticker"
    + "".join(
        f""",
       CASE WHEN min(daily_return) OVER w{n} = max(daily_return) OVER w{n} AND count(daily_return) OVER w{n} > 1 THEN 0
            ELSE stddev_samp(daily_return) OVER w{n} * sqrt(252) END AS vol_{n}"""
        for n in (21, 63, 126, 252, 756)
    )
    + "\nFROM returns WINDOW "
    + ", ".join(
        f"w{n} AS (PARTITION BY ticker ORDER BY date ROWS BETWEEN {n - 1} PRECEDING AND CURRENT ROW)"
        for n in (21, 63, 126, 252, 756)
    )
)

RETURN_DRAWDOWN_SQL = (
    _SERIES
    + """
SELECT date, ticker, cum_return, running_max,
       CASE WHEN running_max <> 0 THEN (cum_return - running_max) / running_max END AS drawdown
FROM series"""
)

WEALTH_DRAWDOWN_SQL = (
    _SERIES
    + """
SELECT date, ticker, cum_return, running_max,
       CASE WHEN 1 + running_max <> 0 THEN (cum_return - running_max) / (1 + running_max) END AS drawdown
FROM series"""
)

ROLLING_SHARPE_SQL = (
    _SERIES + "\nSELECT date, ticker, CASE WHEN sd_e <> 0 THEN mean_e / sd_e * sqrt(252) END AS sharpe_ratio FROM series"
)

LIFETIME_CAGR_SQL = _SERIES + "\nSELECT ticker, final_cum_return, start_date, end_date, cagr FROM cagr"

LIFETIME_CAGR_LAST_SQL = (
    _SERIES
    + """,
last_cagr AS (
    SELECT ticker, arg_max_null(cum_return, date) AS final_cum_return,
           min(date) AS start_date, max(date) AS end_date
    FROM cumulative GROUP BY ticker
)
SELECT ticker, final_cum_return, start_date, end_date,
       CASE WHEN date_diff('day', start_date, end_date) <> 0 AND final_cum_return IS NOT NULL
                 AND 1 + final_cum_return > 0
            THEN pow(1 + final_cum_return, 365.0 / date_diff('day', start_date, end_date)) - 1 END AS cagr
FROM last_cagr"""
)

MART_BUILD_SQL = (
    "WITH "
    + MART_SQL
    + """
SELECT date, ticker, company_name, sector, industry, price, daily_return, cum_return, volatility,
       drawdown, sharpe_ratio, cagr
FROM mart"""
)

TICKER_LIST_SQL = "WITH " + BARS_SQL + "\nSELECT DISTINCT ticker FROM bars ORDER BY ticker"

TICKER_HISTORY_SQL = (
    "WITH "
    + MART_SQL
    + """
SELECT date, ticker, price, daily_return, cum_return, volatility, drawdown, cagr, sharpe_ratio
FROM mart WHERE ticker = '^QMX' AND date >= DATE '2025-01-01' ORDER BY date"""
)

BENCHMARK_EXCESS_RETURN_SQL = (
    _SERIES
    + """
SELECT s.date, s.ticker, s.cum_return / 100.0 AS stock_cum_return, b.cum_return / 100.0 AS benchmark_cum_return,
       s.cum_return / 100.0 - coalesce(b.cum_return / 100.0, 0) AS excess_return
FROM cumulative s
LEFT JOIN (SELECT date, cum_return FROM cumulative WHERE ticker = '^QMX') b ON b.date = s.date
WHERE s.ticker <> '^QMX'"""
)

ROLLING_BETA_SQL = (
    _SERIES
    + """,
paired AS (
    SELECT s.date, s.ticker,
           CASE WHEN b.daily_return IS NOT NULL THEN s.daily_return END AS own,
           CASE WHEN s.daily_return IS NOT NULL THEN b.daily_return END AS market
    FROM returns s LEFT JOIN (SELECT date, daily_return FROM returns WHERE ticker = '^QMX') b ON b.date = s.date
    WHERE s.ticker <> '^QMX'
)
SELECT date, ticker, count(own) OVER w AS pairs,
       CASE WHEN min(market) OVER w < max(market) OVER w
            THEN covar_pop(own, market) OVER w / var_pop(market) OVER w END AS beta,
       CASE WHEN min(market) OVER w < max(market) OVER w AND min(own) OVER w < max(own) OVER w
            THEN corr(own, market) OVER w END AS correlation
FROM paired
WINDOW w AS (PARTITION BY ticker ORDER BY date ROWS BETWEEN 251 PRECEDING AND CURRENT ROW)"""
)

_MONTHS = (
    _SERIES
    + """,
compounded AS (
    SELECT ticker, date_trunc('month', date)::DATE AS month, count(daily_return) AS days,
           product(1 + daily_return) - 1 AS growth
    FROM returns GROUP BY ALL
),
months AS (
    SELECT ticker, month, days,
           CASE WHEN days > 0 THEN CASE WHEN abs(growth) < 1e-12 THEN 0 ELSE growth END END AS month_return
    FROM compounded
)"""
)

MONTHLY_RETURNS_SQL = _MONTHS + "\nSELECT ticker, month, days, month_return FROM months"

# Every month a ticker can be ranked in, with the twelve months before it joined one by one.
MOMENTUM_BACKTEST_SQL = (
    _MONTHS
    + """,
calendar AS (SELECT DISTINCT month FROM months),
scores AS (
    SELECT c.month, p.ticker, round(product(1 + p.month_return), 9) AS score
    FROM calendar c JOIN months p ON p.month < c.month AND p.month >= c.month - INTERVAL 12 MONTH
    WHERE p.ticker <> '^QMX' AND p.month_return IS NOT NULL
    GROUP BY c.month, p.ticker HAVING count(*) = 12
),
ranked AS (
    SELECT *, (row_number() OVER (PARTITION BY month ORDER BY score, ticker) - 1) * 5
              // count(*) OVER (PARTITION BY month) + 1 AS grp
    FROM scores
),
means AS (
    SELECT r.month, r.grp::INTEGER AS grp, count(*) AS tickers, avg(m.month_return) AS mean
    FROM ranked r JOIN months m ON m.month = r.month AND m.ticker = r.ticker AND m.month_return IS NOT NULL
    GROUP BY r.month, r.grp
),
averages AS (SELECT month, grp, tickers, CASE WHEN abs(mean) <= 1e-12 THEN 0 ELSE mean END AS avg_return FROM means)
SELECT a.month, a.grp, a.tickers, a.avg_return, b.month_return AS bench_return,
       product(1 + a.avg_return) OVER (PARTITION BY a.grp ORDER BY a.month ROWS UNBOUNDED PRECEDING) AS growth
FROM averages a LEFT JOIN months b ON b.month = a.month AND b.ticker = '^QMX'"""
)

DRAWDOWN_EPISODES_SQL = (
    _SERIES
    + """,
wealth AS (
    SELECT ticker, date, (cum_return - running_max) / (1 + running_max) AS drawdown
    FROM series WHERE daily_return IS NOT NULL
),
numbered AS (
    SELECT *, count(*) FILTER (WHERE drawdown >= -1e-9) OVER (PARTITION BY ticker ORDER BY date) AS peaks
    FROM wealth
),
depths AS (SELECT ticker, peaks, min(drawdown) AS depth FROM numbered GROUP BY ticker, peaks),
episodes AS (
    SELECT n.ticker, n.peaks, min(n.date) AS peak_date, d.depth, max(n.date) AS last_date,
           min(n.date) FILTER (WHERE n.drawdown <= d.depth + 1e-9) AS trough_date
    FROM numbered n JOIN depths d ON d.ticker = n.ticker AND d.peaks = n.peaks
    GROUP BY n.ticker, n.peaks, d.depth
),
followed AS (SELECT *, lead(peak_date) OVER (PARTITION BY ticker ORDER BY peaks) AS recovery_date FROM episodes)
SELECT ticker, peak_date, trough_date, recovery_date, depth,
       date_diff('day', peak_date, coalesce(recovery_date, last_date)) AS length_days
FROM followed WHERE depth < -1e-9"""
)
