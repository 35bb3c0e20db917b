"""Named refresh jobs: upsert newly landed downloads and rebuild only the affected tickers.

State (the bars with their arrival order, and the mart) is kept below the
session's shared work folder in hash buckets of ticker. A step writes the
buckets it touches to new folders and publishes them last, so nothing is
written over a path being read, a step that stops half way changes nothing,
and lineage is cut at every step.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tickerframe.operators import refresh
from tickerframe.plans.tables import LANDED_BARS_SQL, landed, mart_sql, metadata
from tickerframe.sources.sinks import BucketedTable, new_work_path

def incremental_mart_refresh(spark: SparkSession, base_dir: str, cutoff: str = "2026-07-01 00:00:00") -> DataFrame:
    """Mart after upserting the downloads landed at or after ``cutoff`` (latest arrival wins).

    The stored state is the first-arrival prices and the mart of the rows
    landed before ``cutoff``; the refresh rebuilds only tickers with updates.
    """
    raw = landed(spark, base_dir).price_bars
    # One row per universe ticker, used by both mart builds.
    meta = metadata(spark, base_dir).cache()
    work = new_work_path(spark, "refresh")
    bars, marts = BucketedTable(spark, f"{work}/bars"), BucketedTable(spark, f"{work}/mart")
    for updates, newest in ((refresh.before(raw, cutoff), False), (refresh.at_or_after(raw, cutoff), True)):
        touched = refresh.upsert_bucketed_bars(bars, updates, newest)
        if touched:
            refresh.rebuild_bucketed_mart(bars, marts, touched, meta)
    mart = refresh.read_bucketed_mart(marts, meta)
    meta.unpersist()
    return mart


def daily_refresh_replay(spark: SparkSession, base_dir: str, work: str | None = None) -> DataFrame:
    """Replay every loader run in start order as one daily refresh each; return the final mart.

    Each run's refresh upserts its downloads into the bar state (latest
    arrival wins) and rebuilds the mart rows of those tickers. The stored mart
    keeps the result of every refresh, so it can be read as it was after any
    run (:func:`tickerframe.operators.refresh.read_bucketed_mart`) and then
    equals a rebuild over the bars applied so far. Tickers don't depend on one
    another, so the refreshes of all runs are worked out side by side.
    """
    t = landed(spark, base_dir)
    # One row per universe ticker.
    meta = metadata(spark, base_dir).cache()
    work = work or new_work_path(spark, "replay")
    bars = BucketedTable(spark, f"{work}/bars")
    marts = BucketedTable(spark, f"{work}/mart")
    touched = refresh.upsert_bucketed_bars(bars, t.price_bars, newest=True, runs=t.load_runs)
    if touched:
        refresh.rebuild_bucketed_mart(bars, marts, touched, meta)
    mart = refresh.read_bucketed_mart(marts, meta)
    meta.unpersist()
    return mart


# ---------------------------------------------------------------------------
# Results of the jobs above stated in SQL (DuckDB, over the landed tables
# registered as views under their names): the mart over the bars a refresh
# ends with, built in one pass.
# ---------------------------------------------------------------------------

INCREMENTAL_MART_REFRESH_SQL = (
    "WITH "
    + mart_sql(
        LANDED_BARS_SQL
        + """,
clean AS (SELECT * FROM landed_bars WHERE ticker IS NOT NULL AND trading_date IS NOT NULL),
stored AS (
    SELECT * FROM clean WHERE fetched_at < TIMESTAMPTZ '2026-07-01 00:00:00+00'
    QUALIFY row_number() OVER (PARTITION BY ticker, trading_date ORDER BY fetched_at, fetch_id, line_no) = 1
),
updated AS (
    SELECT * FROM clean WHERE fetched_at >= TIMESTAMPTZ '2026-07-01 00:00:00+00'
    QUALIFY row_number() OVER (
        PARTITION BY ticker, trading_date ORDER BY fetched_at DESC, fetch_id DESC, line_no DESC) = 1
),
bars AS (
    SELECT trading_date AS date, ticker, open, high, low, close, volume FROM updated
    UNION ALL
    SELECT trading_date AS date, ticker, open, high, low, close, volume FROM stored s
    WHERE NOT EXISTS (SELECT 1 FROM updated u WHERE u.ticker = s.ticker AND u.trading_date = s.trading_date)
)"""
    )
    + "\nSELECT date, ticker, company_name, sector, industry, price, daily_return, cum_return, volatility,"
    + " drawdown, sharpe_ratio, cagr FROM mart"
)

DAILY_REFRESH_REPLAY_SQL = (
    "WITH "
    + mart_sql(
        LANDED_BARS_SQL
        + """,
bars AS (
    SELECT trading_date AS date, ticker, open, high, low, close, volume FROM landed_bars
    WHERE ticker IS NOT NULL AND trading_date IS NOT NULL AND run_id IN (SELECT run_id FROM load_runs)
    QUALIFY row_number() OVER (
        PARTITION BY ticker, trading_date ORDER BY fetched_at DESC, fetch_id DESC, line_no DESC) = 1
)"""
    )
    + "\nSELECT date, ticker, company_name, sector, industry, price, daily_return, cum_return, volatility,"
    + " drawdown, sharpe_ratio, cagr FROM mart"
)
