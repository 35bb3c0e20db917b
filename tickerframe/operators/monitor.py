"""Monitoring of the loader: runs, download attempts, coverage and delivery defects.

All of these are aggregations keyed by run, download, ticker or (ticker, day);
Spark combines them per partition before the shuffle, so the index ticker,
downloaded in every run, never lands in one task whole.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickerframe import schemas
from tickerframe.functions.columns import trading_day


def load_run_summary(load_runs: DataFrame, fetch_log: DataFrame, raw: DataFrame) -> DataFrame:
    """Per loader run: attempts by status, landed rows, tickers with rows, and whether it stopped early."""
    status = F.col("status")
    attempts = fetch_log.groupBy("run_id").agg(
        F.count(F.lit(1)).alias("attempts"),
        F.count_if(status == "ok").alias("ok_attempts"),
        F.count_if(status == "empty").alias("empty_attempts"),
        F.count_if(status == "error").alias("error_attempts"),
    )
    landed = raw.groupBy("run_id").agg(
        F.count(F.lit(1)).alias("bar_rows"), F.count_distinct("ticker").alias("tickers_with_bars")
    )
    out = load_runs.join(attempts, "run_id", "left").join(landed, "run_id", "left")
    zero = F.lit(0).cast("bigint")
    return out.select(
        "run_id",
        "started_at",
        "finished_at",
        "mode",
        *[
            F.coalesce(F.col(c), zero).alias(c)
            for c in ("attempts", "ok_attempts", "empty_attempts", "error_attempts", "bar_rows", "tickers_with_bars")
        ],
        F.col("finished_at").isNull().alias("stopped"),
    )


def latest_attempts(fetch_log: DataFrame) -> DataFrame:
    """Each ticker's latest download attempt by (started_at, fetch_id)."""
    order = F.struct("started_at", "fetch_id")
    return fetch_log.groupBy("ticker").agg(
        F.max_by("status", order).alias("last_status"), F.max_by("started_at", order).alias("last_attempt_at")
    )


def refetch_worklist(universe: DataFrame, fetch_log: DataFrame) -> DataFrame:
    """Universe tickers whose latest attempt was not ``ok``, or that were never attempted."""
    out = universe.select("ticker").join(latest_attempts(fetch_log), "ticker", "left")
    return out.where(F.col("last_status").isNull() | (F.col("last_status") != "ok")).select(
        "ticker", "last_status", "last_attempt_at"
    )


def universe_coverage(universe: DataFrame, bars: DataFrame, metadata: DataFrame, fetch_log: DataFrame) -> DataFrame:
    """Per universe ticker: loaded bar count and span, profile presence and latest download status."""
    spans = bars.groupBy("ticker").agg(
        F.count(F.lit(1)).alias("bars"), F.min("date").alias("first_date"), F.max("date").alias("last_date")
    )
    profiled = metadata.select("ticker", F.lit(True).alias("_p"))
    out = (
        universe.select("ticker")
        .join(spans, "ticker", "left")
        .join(profiled, "ticker", "left")
        .join(latest_attempts(fetch_log).select("ticker", "last_status"), "ticker", "left")
    )
    return out.select(
        "ticker",
        F.coalesce("bars", F.lit(0).cast("bigint")).alias("bars"),
        "first_date",
        "last_date",
        F.coalesce("_p", F.lit(False)).alias("has_profile"),
        "last_status",
    )


def stale_tickers(bars: DataFrame, as_of: date | str, max_age: int = 7) -> DataFrame:
    """Tickers whose newest bar is older than ``as_of - max_age`` days."""
    as_of_d = F.lit(as_of).cast("date")
    last = bars.groupBy("ticker").agg(F.max("date").alias("last_date"))
    return last.where(F.col("last_date") < F.date_sub(as_of_d, max_age)).select(
        "ticker", "last_date", F.datediff(as_of_d, F.col("last_date")).cast("int").alias("days_stale")
    )


def restated_bars(raw: DataFrame) -> DataFrame:
    """(ticker, day) keys whose landed closes differ between downloads.

    Versions count distinct closes; first and last close follow arrival order.
    """
    rows = raw.select(
        "ticker", trading_day("date").alias("date"), "close", F.struct(*schemas.ARRIVAL_ORDER).alias("_arrival")
    ).where(F.col("ticker").isNotNull() & F.col("date").isNotNull() & F.col("close").isNotNull() & ~F.isnan("close"))
    agg = rows.groupBy("ticker", "date").agg(
        F.min_by("close", "_arrival").alias("first_close"),
        F.max_by("close", "_arrival").alias("last_close"),
        F.count_distinct("close").alias("versions"),
    )
    return agg.where(F.col("versions") >= 2)


def duplicate_deliveries(raw: DataFrame) -> DataFrame:
    """Downloads with at least one line landed more than once.

    ``copies`` is rows / lines when every line occurs equally often, else
    NULL; ``ticker`` is the download's single non-NULL ticker, else NULL.
    """
    lines = raw.groupBy("fetch_id", "line_no").agg(
        F.count(F.lit(1)).alias("_n"), F.min("ticker").alias("_t0"), F.max("ticker").alias("_t1")
    )
    per_fetch = lines.groupBy("fetch_id").agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum("_n").alias("rows"),
        F.min("_n").alias("_lo"),
        F.max("_n").alias("_hi"),
        F.min("_t0").alias("_t0"),
        F.max("_t1").alias("_t1"),
    )
    return per_fetch.where(F.col("_hi") > 1).select(
        "fetch_id",
        F.when(F.col("_t0") == F.col("_t1"), F.col("_t0")).alias("ticker"),
        "lines",
        F.col("rows").cast("bigint").alias("rows"),
        F.when(F.col("_lo") == F.col("_hi"), (F.col("rows") / F.col("lines")).cast("bigint")).alias("copies"),
    )
