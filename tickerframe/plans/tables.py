"""The tables every named job starts from, derived from a folder of landed files.

``base_dir`` holds one Parquet table per landed input (``price_bars``,
``profiles``, ``fetch_log``, ``load_runs``, ``universe``). Everything here is
lazy: a job composes these frames and Spark plans the whole chain at once.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerframe.config import LOOKBACK_RANGES
from tickerframe.operators import ingest, mart as mart_ops, period, series
from tickerframe.sources.landed import LandedTables

# Defaults of the named jobs: the index ticker used as benchmark and the
# reporting date of the dashboard views. Every job takes both as parameters.
BENCHMARK = "^QMX"
AS_OF = date(2026, 12, 31)


def landed(spark: SparkSession, base_dir: str) -> LandedTables:
    return LandedTables(spark, base_dir)


def bars(spark: SparkSession, base_dir: str) -> DataFrame:
    """market_prices: one clean bar per ticker and trading day, first arrival wins."""
    return ingest.market_prices(landed(spark, base_dir).price_bars)


def metadata(spark: SparkSession, base_dir: str) -> DataFrame:
    """company_metadata: one profile per universe ticker, first valid download wins."""
    t = landed(spark, base_dir)
    return ingest.company_metadata(t.profiles, t.universe)


def mart(spark: SparkSession, base_dir: str) -> DataFrame:
    """mart_prices over the landed bars and profiles."""
    return mart_ops.build_mart(bars(spark, base_dir), metadata(spark, base_dir))


def mart_metrics(spark: SparkSession, base_dir: str) -> DataFrame:
    """The mart's rows without the company fields: price and every full-history metric.

    Jobs that need no company field use this instead of :func:`mart`, so their
    plans carry no join to the metadata (Spark keeps a left join even when
    none of its columns is used).
    """
    metrics = series.series_metrics(bars(spark, base_dir).select("date", "ticker", "close"))
    return metrics.select(
        "date",
        "ticker",
        F.col("close").alias("price"),
        "daily_return",
        "cum_return",
        "volatility",
        "drawdown",
        "sharpe_ratio",
        "cagr",
    )


def price_returns(spark: SparkSession, base_dir: str) -> DataFrame:
    """The mart's price and full-history return of every bar, without the company join."""
    returns = series.daily_returns(bars(spark, base_dir).select("date", "ticker", "close"))
    return returns.select("ticker", "date", F.col("close").alias("price"), "daily_return")


def slices(
    spark: SparkSession,
    base_dir: str,
    as_of: date | str | Iterable[date | str] = AS_OF,
    ranges: Sequence[tuple[str, int]] = LOOKBACK_RANGES,
) -> DataFrame:
    """Mart rows (ticker, date, price, daily_return) cut into the lookback ranges."""
    return period.lookback_slices(price_returns(spark, base_dir), as_of, ranges)


# ---------------------------------------------------------------------------
# The same tables stated in SQL (DuckDB dialect, over the landed tables
# registered as views under their names). Each fragment is a list of common
# table expressions that later statements extend; tests compare every job with
# the statement of the same name.
# ---------------------------------------------------------------------------

# Landed bar rows with their trading day and NaN prices as NULL.
LANDED_BARS_SQL = """
landed_bars AS (
    SELECT fetch_id, line_no, run_id, ticker, fetched_at,
           CASE WHEN regexp_matches(date, '^[0-9]{4}-[0-9]{2}-[0-9]{2}')
                THEN TRY_CAST(substr(date, 1, 10) AS DATE) END AS trading_date,
           CASE WHEN isnan(open) THEN NULL ELSE open END AS open,
           CASE WHEN isnan(high) THEN NULL ELSE high END AS high,
           CASE WHEN isnan(low) THEN NULL ELSE low END AS low,
           CASE WHEN isnan(close) THEN NULL ELSE close END AS close,
           volume
    FROM price_bars
)"""

# market_prices: first arrival per (ticker, trading day).
BARS_SQL = LANDED_BARS_SQL + """,
bars AS (
    SELECT trading_date AS date, ticker, open, high, low, close, volume
    FROM (
        SELECT *, row_number() OVER (
            PARTITION BY ticker, trading_date ORDER BY fetched_at, fetch_id, line_no) AS rn
        FROM landed_bars
        WHERE ticker IS NOT NULL AND trading_date IS NOT NULL
    )
    WHERE rn = 1
)"""

# Every profile download flattened; valid when the payload is a JSON object.
PARSED_PROFILES_SQL = """
parsed_profiles AS (
    SELECT p.fetch_id, p.ticker, p.fetched_at, v.valid,
           CASE WHEN v.valid THEN
               CASE WHEN json_exists(p.payload, '$.longName')
                    THEN json_extract_string(p.payload, '$.longName') ELSE u.fallback_name END
           END AS company_name,
           CASE WHEN v.valid THEN json_extract_string(p.payload, '$.sector') END AS sector,
           CASE WHEN v.valid THEN json_extract_string(p.payload, '$.industry') END AS industry,
           CASE WHEN v.valid THEN
               CASE WHEN json_type(p.payload, '$.marketCap') IN ('BIGINT', 'UBIGINT')
                    THEN TRY_CAST(json_extract_string(p.payload, '$.marketCap') AS BIGINT)
                    WHEN json_type(p.payload, '$.marketCap') IN ('DOUBLE', 'HUGEINT')
                    THEN TRY_CAST(trunc(TRY_CAST(json_extract_string(p.payload, '$.marketCap') AS DOUBLE)) AS BIGINT)
               END
           END AS market_cap,
           CASE WHEN v.valid THEN json_extract_string(p.payload, '$.country') END AS country,
           CASE WHEN v.valid THEN json_extract_string(p.payload, '$.exchange') END AS exchange
    FROM profiles p
    CROSS JOIN LATERAL (
        SELECT CASE WHEN json_valid(p.payload) THEN json_type(p.payload) = 'OBJECT' ELSE false END AS valid
    ) v
    LEFT JOIN universe u ON u.ticker = p.ticker
)"""


def metadata_sql(newest: bool = False) -> str:
    """company_metadata CTEs: one valid profile per universe ticker, first (or newest) download wins."""
    order = "fetched_at DESC, fetch_id DESC" if newest else "fetched_at, fetch_id"
    return PARSED_PROFILES_SQL + f""",
metadata AS (
    SELECT ticker, company_name, sector, industry, market_cap, country, exchange
    FROM (
        SELECT *, row_number() OVER (PARTITION BY ticker ORDER BY {order}) AS rn
        FROM parsed_profiles
        WHERE valid AND ticker IN (SELECT ticker FROM universe)
    )
    WHERE rn = 1
)"""


METADATA_SQL = metadata_sql()

# Full-history series over ``bars``: returns, compounding from price ratios
# within runs of positive closes, rolling volatility and Sharpe, drawdown, CAGR.
SERIES_SQL = """,
returns AS (
    SELECT date, ticker, close,
           lag(close) OVER w AS prev_close,
           CASE WHEN close > 0 AND lag(close) OVER w > 0 THEN close / lag(close) OVER w - 1 END AS daily_return,
           coalesce(close > 0, false) AS good,
           coalesce(lag(close) OVER w > 0, false) AS prev_good
    FROM bars
    WINDOW w AS (PARTITION BY ticker ORDER BY date)
),
runs AS (
    SELECT *, sum(CASE WHEN good AND NOT prev_good THEN 1 ELSE 0 END) OVER (
        PARTITION BY ticker ORDER BY date ROWS UNBOUNDED PRECEDING) AS run_no
    FROM returns
),
ratios AS (
    SELECT *, CASE WHEN good THEN close / first_value(close) OVER (
        PARTITION BY ticker, run_no ORDER BY date ROWS UNBOUNDED PRECEDING) END AS ratio
    FROM runs
),
run_final AS (
    SELECT ticker, run_no, arg_max(ratio, date) AS final
    FROM ratios WHERE good GROUP BY ticker, run_no
),
run_prefix AS (
    SELECT ticker, run_no, final,
           coalesce(product(final) OVER (PARTITION BY ticker ORDER BY run_no
               ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 1.0) AS done_before
    FROM run_final
),
cumulative AS (
    SELECT r.date, r.ticker, r.close, r.prev_close, r.daily_return,
           CASE WHEN count(r.daily_return) OVER (PARTITION BY r.ticker ORDER BY r.date ROWS UNBOUNDED PRECEDING) > 0
                THEN p.done_before * CASE WHEN r.good THEN r.ratio ELSE p.final END - 1 END AS cum_return
    FROM ratios r LEFT JOIN run_prefix p ON p.ticker = r.ticker AND p.run_no = r.run_no
),
series AS (
    SELECT *,
           stddev_samp(daily_return) OVER (PARTITION BY ticker ORDER BY date
               ROWS BETWEEN 251 PRECEDING AND CURRENT ROW) * sqrt(252) AS volatility,
           max(cum_return) OVER (PARTITION BY ticker ORDER BY date ROWS UNBOUNDED PRECEDING) AS running_max,
           avg(daily_return - 0.04::DOUBLE / 252) OVER w30 AS mean_e,
           stddev_samp(daily_return - 0.04::DOUBLE / 252) OVER w30 AS sd_e
    FROM cumulative
    WINDOW w30 AS (PARTITION BY ticker ORDER BY date ROWS BETWEEN 29 PRECEDING AND CURRENT ROW)
),
cagr AS (
    SELECT ticker, max(cum_return) AS final_cum_return, min(date) AS start_date, max(date) AS end_date,
           CASE WHEN date_diff('day', min(date), max(date)) != 0 AND max(cum_return) IS NOT NULL
                     AND 1 + max(cum_return) > 0
                THEN pow(1 + max(cum_return), 365.0 / date_diff('day', min(date), max(date))) - 1 END AS cagr
    FROM cumulative GROUP BY ticker
)"""


def mart_sql(bars_sql: str = BARS_SQL) -> str:
    """mart_prices CTEs over the ``bars`` CTE that ``bars_sql`` defines, and ``metadata``."""
    return bars_sql + "," + METADATA_SQL + SERIES_SQL + _MART_SELECT


_MART_SELECT = """,
mart AS (
    SELECT s.date, s.ticker, m.company_name, m.sector, m.industry, s.close AS price, s.daily_return,
           s.cum_return, s.volatility,
           CASE WHEN s.running_max != 0 THEN (s.cum_return - s.running_max) / s.running_max END AS drawdown,
           CASE WHEN s.sd_e != 0 THEN s.mean_e / s.sd_e * sqrt(252) END AS sharpe_ratio,
           c.cagr
    FROM series s
    LEFT JOIN cagr c ON c.ticker = s.ticker
    LEFT JOIN metadata m ON m.ticker = s.ticker
)"""

# mart_prices over ``bars`` and ``metadata``.
MART_SQL = mart_sql()


def slices_sql(as_of: str = "2026-12-31") -> str:
    """Mart rows cut into the five lookback ranges ending at ``as_of`` (CTE ``slices``)."""
    return (
        MART_SQL
        + f""",
ranges(range, days) AS (VALUES ('1M', 30), ('6M', 180), ('1Y', 365), ('3Y', 1095), ('5Y', 1825)),
slices AS (
    SELECT m.ticker, g.range, m.date, m.price, m.daily_return
    FROM mart m JOIN ranges g
      ON m.date >= DATE '{as_of}' - g.days AND m.date <= DATE '{as_of}'
)"""
    )


SLICES_SQL = slices_sql()
