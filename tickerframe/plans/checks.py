"""Named data-quality and monitoring jobs."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tickerframe.operators import mart as mart_ops, monitor, quality
from tickerframe.plans.tables import (
    AS_OF,
    BARS_SQL,
    LANDED_BARS_SQL,
    MART_SQL,
    METADATA_SQL,
    bars,
    landed,
    mart,
    mart_metrics,
    metadata,
)


def published_relations(spark: SparkSession, base_dir: str) -> dict[str, DataFrame]:
    """The staged, intermediate and mart relations the declared checks run on."""
    relations = mart_ops.intermediate_relations(bars(spark, base_dir), metadata(spark, base_dir))
    relations["mart_prices"] = mart(spark, base_dir)
    return relations


def data_quality_suite(spark: SparkSession, base_dir: str) -> DataFrame:
    """Failure count of each of the 19 declared key checks."""
    return quality.quality_suite(published_relations(spark, base_dir))


def data_quality_violations(spark: SparkSession, base_dir: str) -> DataFrame:
    """The violating rows of each declared check, as JSON text."""
    return quality.quality_violations(published_relations(spark, base_dir))


def check_not_null_keys(spark: SparkSession, base_dir: str) -> DataFrame:
    """Landed bar rows with a missing ticker or an unreadable date."""
    return quality.landed_key_violations(landed(spark, base_dir).price_bars)


def check_unique_keys(spark: SparkSession, base_dir: str) -> DataFrame:
    """(ticker, trading day) keys delivered more than once."""
    return quality.landed_duplicate_keys(landed(spark, base_dir).price_bars)


def check_orphan_tickers(spark: SparkSession, base_dir: str) -> DataFrame:
    """Price tickers without a company metadata row."""
    return quality.orphan_tickers(bars(spark, base_dir), metadata(spark, base_dir))


def metric_threshold_violations(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mart values outside plausible bounds."""
    return quality.metric_threshold_violations(mart_metrics(spark, base_dir))


def price_sanity_violations(spark: SparkSession, base_dir: str) -> DataFrame:
    """Landed bar rows breaking a price or volume sanity rule."""
    return quality.price_sanity_violations(landed(spark, base_dir).price_bars)


def restated_bars(spark: SparkSession, base_dir: str) -> DataFrame:
    """Bars whose close changed between downloads."""
    return monitor.restated_bars(landed(spark, base_dir).price_bars)


def duplicate_deliveries(spark: SparkSession, base_dir: str) -> DataFrame:
    """Downloads landed more than once."""
    return monitor.duplicate_deliveries(landed(spark, base_dir).price_bars)


def universe_coverage(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per universe ticker: bar span, profile presence, latest download status."""
    t = landed(spark, base_dir)
    return monitor.universe_coverage(t.universe, bars(spark, base_dir), metadata(spark, base_dir), t.fetch_log)


def stale_tickers(spark: SparkSession, base_dir: str, as_of: date | str = AS_OF, max_age: int = 7) -> DataFrame:
    """Tickers whose newest bar is older than ``max_age`` days at ``as_of``."""
    return monitor.stale_tickers(bars(spark, base_dir), as_of, max_age)


# ---------------------------------------------------------------------------
# Results of the jobs above stated in SQL (DuckDB, over the landed tables
# registered as views under their names).
# ---------------------------------------------------------------------------

_SUITE_RELATIONS = """,
i_cagr AS (SELECT * FROM cagr),
suite AS (
    SELECT 'stg_prices' AS relation, 'date' AS column_name, 'not_null' AS check_name,
           count(*) FILTER (WHERE date IS NULL) AS failures FROM bars
    UNION ALL SELECT 'stg_prices', 'ticker', 'not_null', count(*) FILTER (WHERE ticker IS NULL) FROM bars
    UNION ALL SELECT 'stg_prices', 'ticker', 'relationships', count(*) FROM bars
        WHERE ticker IS NOT NULL AND ticker NOT IN (SELECT ticker FROM metadata WHERE ticker IS NOT NULL)
    UNION ALL SELECT 'stg_metadata', 'ticker', 'not_null', count(*) FILTER (WHERE ticker IS NULL) FROM metadata
    UNION ALL SELECT 'stg_metadata', 'ticker', 'unique', coalesce(sum(n), 0) FROM (
        SELECT count(*) AS n FROM metadata WHERE ticker IS NOT NULL GROUP BY ticker HAVING count(*) > 1)
    UNION ALL SELECT 'i_returns', 'date', 'not_null', count(*) FILTER (WHERE date IS NULL) FROM returns
    UNION ALL SELECT 'i_returns', 'ticker', 'not_null', count(*) FILTER (WHERE ticker IS NULL) FROM returns
    UNION ALL SELECT 'i_cumulative', 'date', 'not_null', count(*) FILTER (WHERE date IS NULL) FROM cumulative
    UNION ALL SELECT 'i_cumulative', 'ticker', 'not_null', count(*) FILTER (WHERE ticker IS NULL) FROM cumulative
    UNION ALL SELECT 'i_volatility', 'date', 'not_null', count(*) FILTER (WHERE date IS NULL) FROM series
    UNION ALL SELECT 'i_volatility', 'ticker', 'not_null', count(*) FILTER (WHERE ticker IS NULL) FROM series
    UNION ALL SELECT 'i_drawdown', 'date', 'not_null', count(*) FILTER (WHERE date IS NULL) FROM series
    UNION ALL SELECT 'i_drawdown', 'ticker', 'not_null', count(*) FILTER (WHERE ticker IS NULL) FROM series
    UNION ALL SELECT 'i_sharpe', 'date', 'not_null', count(*) FILTER (WHERE date IS NULL) FROM series
    UNION ALL SELECT 'i_sharpe', 'ticker', 'not_null', count(*) FILTER (WHERE ticker IS NULL) FROM series
    UNION ALL SELECT 'i_cagr', 'ticker', 'not_null', count(*) FILTER (WHERE ticker IS NULL) FROM i_cagr
    UNION ALL SELECT 'i_cagr', 'ticker', 'unique', coalesce(sum(n), 0) FROM (
        SELECT count(*) AS n FROM i_cagr WHERE ticker IS NOT NULL GROUP BY ticker HAVING count(*) > 1)
    UNION ALL SELECT 'mart_prices', 'date', 'not_null', count(*) FILTER (WHERE date IS NULL) FROM mart
    UNION ALL SELECT 'mart_prices', 'ticker', 'not_null', count(*) FILTER (WHERE ticker IS NULL) FROM mart
)"""

DATA_QUALITY_SUITE_SQL = (
    "WITH " + MART_SQL + _SUITE_RELATIONS + "\nSELECT relation, column_name, check_name, failures FROM suite"
)

CHECK_NOT_NULL_KEYS_SQL = (
    "WITH "
    + LANDED_BARS_SQL
    + """
SELECT fetch_id, line_no, 'ticker' AS column_name FROM landed_bars WHERE ticker IS NULL
UNION ALL
SELECT fetch_id, line_no, 'date' AS column_name FROM landed_bars WHERE trading_date IS NULL"""
)

CHECK_UNIQUE_KEYS_SQL = (
    "WITH "
    + LANDED_BARS_SQL
    + """
SELECT ticker, trading_date AS date, count(*) AS rows, count(DISTINCT fetch_id) AS fetches
FROM landed_bars WHERE ticker IS NOT NULL AND trading_date IS NOT NULL
GROUP BY ticker, trading_date HAVING count(*) > 1"""
)

CHECK_ORPHAN_TICKERS_SQL = (
    "WITH "
    + BARS_SQL
    + ","
    + METADATA_SQL
    + """
SELECT ticker, count(*) AS bars FROM bars
WHERE ticker NOT IN (SELECT ticker FROM metadata) GROUP BY ticker"""
)

METRIC_THRESHOLD_VIOLATIONS_SQL = (
    "WITH "
    + MART_SQL
    + """
SELECT ticker, date, 'price' AS metric, price AS value FROM mart WHERE price <= 0
UNION ALL SELECT ticker, date, 'daily_return', daily_return FROM mart
    WHERE daily_return < -0.95 OR daily_return > 20
UNION ALL SELECT ticker, date, 'volatility', volatility FROM mart WHERE volatility < 0 OR volatility > 10
UNION ALL SELECT ticker, date, 'drawdown', drawdown FROM mart WHERE drawdown < -1 OR drawdown > 0
UNION ALL SELECT ticker, date, 'sharpe_ratio', sharpe_ratio FROM mart WHERE sharpe_ratio < -50 OR sharpe_ratio > 50"""
)

PRICE_SANITY_VIOLATIONS_SQL = """
WITH b AS (
    SELECT fetch_id, line_no, ticker, isnan(close) AS close_nan,
           CASE WHEN isnan(open) THEN NULL ELSE open END AS o,
           CASE WHEN isnan(high) THEN NULL ELSE high END AS h,
           CASE WHEN isnan(low) THEN NULL ELSE low END AS l,
           CASE WHEN isnan(close) THEN NULL ELSE close END AS c,
           volume
    FROM price_bars
)
SELECT fetch_id, line_no, ticker, 'close_nan' AS reason FROM b WHERE close_nan
UNION ALL SELECT fetch_id, line_no, ticker, 'close_not_positive' FROM b WHERE c <= 0
UNION ALL SELECT fetch_id, line_no, ticker, 'high_below_low' FROM b WHERE h < l
UNION ALL SELECT fetch_id, line_no, ticker, 'close_outside_range' FROM b WHERE c > h OR c < l
UNION ALL SELECT fetch_id, line_no, ticker, 'open_outside_range' FROM b WHERE o > h OR o < l
UNION ALL SELECT fetch_id, line_no, ticker, 'negative_volume' FROM b WHERE volume < 0"""

RESTATED_BARS_SQL = (
    "WITH "
    + LANDED_BARS_SQL
    + """
SELECT ticker, trading_date AS date,
       arg_min(close, (fetched_at, fetch_id, line_no)) AS first_close,
       arg_max(close, (fetched_at, fetch_id, line_no)) AS last_close,
       count(DISTINCT close) AS versions
FROM landed_bars
WHERE ticker IS NOT NULL AND trading_date IS NOT NULL AND close IS NOT NULL
GROUP BY ticker, trading_date HAVING count(DISTINCT close) >= 2"""
)

DUPLICATE_DELIVERIES_SQL = """
WITH lines AS (SELECT fetch_id, line_no, count(*) AS n FROM price_bars GROUP BY fetch_id, line_no),
fetches AS (
    SELECT fetch_id, count(*) AS lines, sum(n) AS rows, min(n) AS lo, max(n) AS hi
    FROM lines GROUP BY fetch_id HAVING max(n) > 1
),
tickers AS (SELECT fetch_id, count(DISTINCT ticker) AS k, min(ticker) AS t FROM price_bars GROUP BY fetch_id)
SELECT f.fetch_id, CASE WHEN k.k = 1 THEN k.t END AS ticker, f.lines, CAST(f.rows AS BIGINT) AS rows,
       CASE WHEN f.lo = f.hi THEN CAST(f.rows // f.lines AS BIGINT) END AS copies
FROM fetches f JOIN tickers k USING (fetch_id)"""

UNIVERSE_COVERAGE_SQL = (
    "WITH "
    + BARS_SQL
    + ","
    + METADATA_SQL
    + """,
spans AS (SELECT ticker, count(*) AS bars, min(date) AS first_date, max(date) AS last_date FROM bars GROUP BY ticker),
latest AS (SELECT ticker, arg_max(status, (started_at, fetch_id)) AS last_status FROM fetch_log GROUP BY ticker)
SELECT u.ticker, coalesce(s.bars, 0) AS bars, s.first_date, s.last_date,
       u.ticker IN (SELECT ticker FROM metadata) AS has_profile, l.last_status
FROM universe u LEFT JOIN spans s USING (ticker) LEFT JOIN latest l USING (ticker)"""
)

STALE_TICKERS_SQL = (
    "WITH "
    + BARS_SQL
    + """
SELECT ticker, max(date) AS last_date, CAST(date_diff('day', max(date), DATE '2026-12-31') AS INTEGER) AS days_stale
FROM bars GROUP BY ticker HAVING max(date) < DATE '2026-12-31' - 7"""
)
