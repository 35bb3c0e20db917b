"""Named load jobs: landed vendor downloads to the market_prices and company_metadata tables.

Each ``(spark, base_dir)`` function returns the table as a lazy DataFrame;
the ``publish_*`` functions also write it whole and report its row count.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerframe import schemas
from tickerframe.operators import ingest, monitor, profiles, vendor
from tickerframe.plans.tables import (
    BARS_SQL,
    LANDED_BARS_SQL,
    METADATA_SQL,
    PARSED_PROFILES_SQL,
    bars,
    landed,
    metadata,
    metadata_sql,
)
from tickerframe.sources.landed import scan_prices
from tickerframe.sources.sinks import replace_table


class StrictLoadError(RuntimeError):
    """A strict load found a failed download and wrote nothing."""


def daily_price_load(spark: SparkSession, base_dir: str) -> DataFrame:
    """market_prices from every landed download: one bar per ticker and day, first arrival wins."""
    return bars(spark, base_dir)


def publish_market_prices(spark: SparkSession, base_dir: str, target: str) -> int:
    """Replace the market_prices table at ``target``; an empty load keeps the previous table."""
    return replace_table(bars(spark, base_dir), target, sort_by=["ticker", "date"])


def publish_tolerant_load(spark: SparkSession, base_dir: str, target: str, rejects: str) -> int:
    """Tolerant daily load: skip and report failed downloads, then replace market_prices.

    The rejected attempts are written to ``rejects``; the prices of every
    usable download replace the table at ``target``, and when none is usable
    nothing is written and the previous table stays. Returns the row count.
    """
    t = landed(spark, base_dir)
    prices, rejected = ingest.tolerant_split(t.price_bars, t.fetch_log)
    replace_table(rejected, rejects, keep_when_empty=False)
    return replace_table(prices, target, sort_by=["ticker", "date"])


def normalize_bar_dates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every landed bar row with its trading day parsed from the vendor date text."""
    return ingest.bar_dates(landed(spark, base_dir).price_bars)


def profile_load(spark: SparkSession, base_dir: str) -> DataFrame:
    """company_metadata: one profile per universe ticker, first valid download wins."""
    return metadata(spark, base_dir)


def rejected_profiles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Profile downloads whose payload is not a JSON object: the metadata load's quarantine."""
    return ingest.rejected_profiles(landed(spark, base_dir).profiles)


def publish_company_metadata(spark: SparkSession, base_dir: str, target: str, quarantine: str) -> int:
    """Write rejected payloads to ``quarantine`` and replace company_metadata at ``target``."""
    t = landed(spark, base_dir)
    replace_table(ingest.rejected_profiles(t.profiles), quarantine, keep_when_empty=False)
    return replace_table(metadata(spark, base_dir), target, sort_by=["ticker"])


def latest_profiles(spark: SparkSession, base_dir: str) -> DataFrame:
    """company_metadata where the newest valid profile download wins."""
    t = landed(spark, base_dir)
    return ingest.company_metadata(t.profiles, t.universe, newest=True)


def parse_profiles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every profile download flattened, with a validity flag."""
    t = landed(spark, base_dir)
    return ingest.parse_profiles(t.profiles, t.universe)


def company_profile_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every version of each company's profile with the period in which it held."""
    t = landed(spark, base_dir)
    return profiles.profile_versions(ingest.parse_profiles(t.profiles, t.universe), t.universe)


def vendor_file_load(spark: SparkSession, base_dir: str) -> DataFrame:
    """Daily bars as traded from raw vendor export files of any column layout."""
    return vendor.vendor_bars(landed(spark, base_dir).vendor_files)


def rejected_vendor_files(spark: SparkSession, base_dir: str) -> DataFrame:
    """Vendor files that hold no price export, such as error pages."""
    return vendor.rejected_files(landed(spark, base_dir).vendor_files)


def publish_vendor_bars(spark: SparkSession, base_dir: str, target: str, rejects: str) -> int:
    """List rejected vendor files at ``rejects`` and replace the bars at ``target``.

    Without a single bar the previous table stays. Returns the row count.
    """
    replace_table(rejected_vendor_files(spark, base_dir), rejects, keep_when_empty=False)
    return replace_table(vendor_file_load(spark, base_dir), target, sort_by=["ticker", "date"])


def adjusted_price_build(spark: SparkSession, base_dir: str) -> DataFrame:
    """Vendor bars adjusted for later splits and dividends, with price and total returns."""
    return vendor.adjusted_bars(vendor_file_load(spark, base_dir))


def failed_fetch_split(spark: SparkSession, base_dir: str) -> DataFrame:
    """Download attempts that delivered no usable bars, with the reason."""
    t = landed(spark, base_dir)
    return ingest.failed_fetches(t.fetch_log, t.price_bars)


def scan_prices_window(
    spark: SparkSession, base_dir: str, start: date | str = "2024-01-01", end: date | str | None = None
) -> DataFrame:
    """Loaded bars of universe tickers from ``start`` (inclusive) to ``end`` (exclusive)."""
    return scan_prices(bars(spark, base_dir), landed(spark, base_dir).universe, start, end)


def _backfill(spark: SparkSession, base_dir: str) -> tuple[DataFrame, DataFrame]:
    t = landed(spark, base_dir)
    runs = t.load_runs.where(F.col("mode") == "backfill").select("run_id")
    errors = t.fetch_log.join(runs, "run_id", "left_semi").where(F.col("status") == "error")
    rows = t.price_bars.join(runs, "run_id", "left_semi")
    return ingest.market_prices(rows), errors


def strict_backfill_load(spark: SparkSession, base_dir: str) -> DataFrame:
    """market_prices from the backfill runs only, and no rows at all if any of their downloads errored.

    The number of errors is a scalar subquery, so the whole decision stays in
    one lazy plan and no row is joined with it.
    """
    prices, errors = _backfill(spark, base_dir)
    return prices.where(errors.agg(F.count(F.lit(1))).scalar() == 0).select(schemas.MARKET_PRICE_COLUMNS)


def publish_strict_backfill(spark: SparkSession, base_dir: str, target: str) -> int:
    """Strict backfill: raise and write nothing on an errored download, else replace ``target``."""
    prices, errors = _backfill(spark, base_dir)
    if not errors.isEmpty():
        raise StrictLoadError("a backfill download failed; the table was left as it was")
    return replace_table(prices, target, sort_by=["ticker", "date"])


def refetch_worklist(spark: SparkSession, base_dir: str) -> DataFrame:
    """Universe tickers the next run must download again."""
    t = landed(spark, base_dir)
    return monitor.refetch_worklist(t.universe, t.fetch_log)


def load_run_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per loader run: attempts by status, landed rows, tickers with rows, early stop."""
    t = landed(spark, base_dir)
    return monitor.load_run_summary(t.load_runs, t.fetch_log, t.price_bars)


# ---------------------------------------------------------------------------
# Results of the jobs above stated in SQL (DuckDB, over the landed tables
# registered as views under their names); the tests compare each job with
# the statement named after it.
# ---------------------------------------------------------------------------

DAILY_PRICE_LOAD_SQL = "WITH " + BARS_SQL + "\nSELECT date, ticker, open, high, low, close, volume FROM bars"

NORMALIZE_BAR_DATES_SQL = (
    "WITH " + LANDED_BARS_SQL + "\nSELECT fetch_id, line_no, ticker, trading_date FROM landed_bars"
)

PROFILE_LOAD_SQL = (
    "WITH " + METADATA_SQL + "\nSELECT ticker, company_name, sector, industry, market_cap, country, exchange FROM metadata"
)

LATEST_PROFILES_SQL = (
    "WITH "
    + metadata_sql(newest=True)
    + "\nSELECT ticker, company_name, sector, industry, market_cap, country, exchange FROM metadata"
)

PARSE_PROFILES_SQL = (
    "WITH "
    + PARSED_PROFILES_SQL
    + """
SELECT fetch_id, ticker, fetched_at, valid, company_name, sector, industry, market_cap, country, exchange
FROM parsed_profiles"""
)

FAILED_FETCH_SPLIT_SQL = (
    "WITH "
    + LANDED_BARS_SQL
    + """,
usable AS (
    SELECT DISTINCT fetch_id FROM landed_bars WHERE ticker IS NOT NULL AND trading_date IS NOT NULL
)
SELECT f.fetch_id, f.run_id, f.ticker, f.started_at,
       CASE f.status WHEN 'error' THEN 'error' WHEN 'empty' THEN 'empty' ELSE 'no_rows' END AS reason
FROM fetch_log f
WHERE f.status IN ('error', 'empty')
   OR (f.status = 'ok' AND f.fetch_id NOT IN (SELECT fetch_id FROM usable))"""
)

SCAN_PRICES_WINDOW_SQL = (
    "WITH "
    + BARS_SQL
    + """
SELECT date, ticker, open, high, low, close, volume FROM bars
WHERE date >= DATE '2024-01-01' AND ticker IN (SELECT ticker FROM universe)"""
)

STRICT_BACKFILL_LOAD_SQL = (
    "WITH "
    + LANDED_BARS_SQL.replace(
        "FROM price_bars", "FROM price_bars WHERE run_id IN (SELECT run_id FROM load_runs WHERE mode = 'backfill')"
    )
    + BARS_SQL[len(LANDED_BARS_SQL):]
    + """
SELECT date, ticker, open, high, low, close, volume FROM bars
WHERE NOT EXISTS (
    SELECT 1 FROM fetch_log
    WHERE status = 'error' AND run_id IN (SELECT run_id FROM load_runs WHERE mode = 'backfill'))"""
)

REFETCH_WORKLIST_SQL = """
WITH latest AS (
    SELECT ticker, arg_max(status, (started_at, fetch_id)) AS last_status, max(started_at) AS last_attempt_at
    FROM fetch_log GROUP BY ticker
)
SELECT u.ticker, l.last_status, l.last_attempt_at
FROM universe u LEFT JOIN latest l ON l.ticker = u.ticker
WHERE l.last_status IS NULL OR l.last_status <> 'ok'"""

LOAD_RUN_SUMMARY_SQL = """
WITH a AS (
    SELECT run_id, count(*) AS attempts,
           count(*) FILTER (WHERE status = 'ok') AS ok_attempts,
           count(*) FILTER (WHERE status = 'empty') AS empty_attempts,
           count(*) FILTER (WHERE status = 'error') AS error_attempts
    FROM fetch_log GROUP BY run_id
),
b AS (
    SELECT run_id, count(*) AS bar_rows, count(DISTINCT ticker) AS tickers_with_bars
    FROM price_bars GROUP BY run_id
)
SELECT r.run_id, r.started_at, r.finished_at, r.mode,
       coalesce(a.attempts, 0) AS attempts, coalesce(a.ok_attempts, 0) AS ok_attempts,
       coalesce(a.empty_attempts, 0) AS empty_attempts, coalesce(a.error_attempts, 0) AS error_attempts,
       coalesce(b.bar_rows, 0) AS bar_rows, coalesce(b.tickers_with_bars, 0) AS tickers_with_bars,
       r.finished_at IS NULL AS stopped
FROM load_runs r LEFT JOIN a ON a.run_id = r.run_id LEFT JOIN b ON b.run_id = r.run_id"""

REJECTED_PROFILES_SQL = """
SELECT fetch_id, ticker, fetched_at, payload FROM profiles
WHERE NOT CASE WHEN json_valid(payload) THEN json_type(payload) = 'OBJECT' ELSE false END"""

# Versions of the tracked profile fields per ticker, in download order.
COMPANY_PROFILE_HISTORY_SQL = (
    "WITH "
    + PARSED_PROFILES_SQL
    + """,
downloads AS (
    SELECT DISTINCT ticker, fetched_at, fetch_id, company_name, sector, industry, country, exchange
    FROM parsed_profiles WHERE valid AND ticker IN (SELECT ticker FROM universe)
),
marked AS (
    SELECT *, row_number() OVER w = 1
              OR company_name IS DISTINCT FROM lag(company_name) OVER w
              OR sector IS DISTINCT FROM lag(sector) OVER w
              OR industry IS DISTINCT FROM lag(industry) OVER w
              OR country IS DISTINCT FROM lag(country) OVER w
              OR exchange IS DISTINCT FROM lag(exchange) OVER w AS starts
    FROM downloads WINDOW w AS (PARTITION BY ticker ORDER BY fetched_at, fetch_id)
),
numbered AS (
    SELECT *, count(*) FILTER (WHERE starts) OVER (
        PARTITION BY ticker ORDER BY fetched_at, fetch_id ROWS UNBOUNDED PRECEDING) AS version
    FROM marked
),
versions AS (
    SELECT ticker, version, min(fetched_at) AS valid_from, company_name, sector, industry, country, exchange,
           count(*) AS downloads
    FROM numbered GROUP BY ALL
)
SELECT ticker, version, valid_from, lead(valid_from) OVER (PARTITION BY ticker ORDER BY version) AS valid_to,
       company_name, sector, industry, country, exchange, downloads
FROM versions"""
)

# Lines of every export file with the place of each named column, and the first bar to land per key.
VENDOR_BARS_SQL = """
files AS (
    SELECT file_id, ticker, landed_at, string_split(replace(content, chr(13) || chr(10), chr(10)), chr(10)) AS lines,
           string_split(replace(lower(lines[1]), ' ', '_'), ',') AS names
    FROM vendor_files
),
file_lines AS (
    SELECT file_id, ticker, landed_at, names, unnest(lines[2:]) AS line, unnest(range(1, len(lines))) AS line_no
    FROM files WHERE list_contains(names, 'date') AND list_contains(names, 'close')
),
cells AS (SELECT *, string_split(line, ',') AS cells FROM file_lines),
named AS (
    SELECT file_id, ticker, landed_at, line_no,
           cells[list_position(names, 'date')] AS day,
           cells[list_position(names, 'open')] AS open,
           cells[list_position(names, 'high')] AS high,
           cells[list_position(names, 'low')] AS low,
           cells[list_position(names, 'close')] AS close,
           cells[list_position(names, 'volume')] AS volume,
           cells[list_position(names, 'dividends')] AS dividends,
           cells[list_position(names, 'stock_splits')] AS stock_splits
    FROM cells
),
vendor_bars AS (
    SELECT TRY_CAST(substr(day, 1, 10) AS DATE) AS date, ticker,
           TRY_CAST(open AS DOUBLE) AS open, TRY_CAST(high AS DOUBLE) AS high, TRY_CAST(low AS DOUBLE) AS low,
           TRY_CAST(close AS DOUBLE) AS close, TRY_CAST(trunc(TRY_CAST(volume AS DOUBLE)) AS BIGINT) AS volume,
           TRY_CAST(dividends AS DOUBLE) AS dividends, TRY_CAST(stock_splits AS DOUBLE) AS stock_splits
    FROM named
    WHERE regexp_matches(day, '^[0-9]{4}-[0-9]{2}-[0-9]{2}') AND TRY_CAST(substr(day, 1, 10) AS DATE) IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY ticker, date ORDER BY landed_at, file_id, line_no) = 1
)"""

VENDOR_FILE_LOAD_SQL = "WITH " + VENDOR_BARS_SQL + "\nSELECT * FROM vendor_bars"

REJECTED_VENDOR_FILES_SQL = (
    "WITH "
    + VENDOR_BARS_SQL
    + """
SELECT DISTINCT file_id, ticker FROM files
WHERE NOT coalesce(list_contains(names, 'date') AND list_contains(names, 'close'), false)"""
)

ADJUSTED_PRICE_BUILD_SQL = (
    "WITH "
    + VENDOR_BARS_SQL
    + """,
events AS (
    SELECT *, CASE WHEN stock_splits > 0 THEN stock_splits ELSE 1 END AS s,
           CASE WHEN dividends > 0 THEN dividends ELSE 0 END AS d,
           last_value(CASE WHEN close > 0 THEN close END IGNORE NULLS) OVER (
               PARTITION BY ticker ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS p
    FROM vendor_bars
),
factors AS (SELECT *, CASE WHEN 1 / s - d / p > 0 THEN 1 / s - d / p ELSE 1 / s END AS f FROM events),
adjusted AS (
    SELECT *, coalesce(product(f) OVER later, 1) AS by_price, coalesce(product(s) OVER later, 1) AS by_volume
    FROM factors
    WINDOW later AS (PARTITION BY ticker ORDER BY date ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING)
),
returns AS (
    SELECT *,
           CASE WHEN close > 0 AND lag(close) OVER w > 0 THEN s * close / lag(close) OVER w - 1 END AS price_return,
           CASE WHEN close > 0 AND lag(close) OVER w > 0
                THEN close * by_price / lag(close * by_price) OVER w - 1 END AS total_return
    FROM adjusted WINDOW w AS (PARTITION BY ticker ORDER BY date)
)
SELECT date, ticker, open * by_price AS open, high * by_price AS high, low * by_price AS low,
       close * by_price AS close, volume * by_volume AS volume, close AS traded_close,
       CASE WHEN abs(price_return) <= 1e-12 THEN 0 ELSE price_return END AS price_return,
       CASE WHEN abs(total_return) <= 1e-12 THEN 0 ELSE total_return END AS total_return
FROM returns"""
)
