"""Fixed schemas of the landed inputs and of the published relations."""

from __future__ import annotations

from pyspark.sql import types as T

PRICE_BARS = T.StructType(
    [
        T.StructField("fetch_id", T.LongType()),
        T.StructField("line_no", T.IntegerType()),
        T.StructField("run_id", T.LongType()),
        T.StructField("ticker", T.StringType()),
        T.StructField("fetched_at", T.TimestampType()),
        T.StructField("date", T.StringType()),
        T.StructField("open", T.DoubleType()),
        T.StructField("high", T.DoubleType()),
        T.StructField("low", T.DoubleType()),
        T.StructField("close", T.DoubleType()),
        T.StructField("volume", T.LongType()),
    ]
)

PROFILES = T.StructType(
    [
        T.StructField("fetch_id", T.LongType()),
        T.StructField("ticker", T.StringType()),
        T.StructField("fetched_at", T.TimestampType()),
        T.StructField("payload", T.StringType()),
    ]
)

FETCH_LOG = T.StructType(
    [
        T.StructField("fetch_id", T.LongType()),
        T.StructField("run_id", T.LongType()),
        T.StructField("ticker", T.StringType()),
        T.StructField("started_at", T.TimestampType()),
        T.StructField("status", T.StringType()),
        T.StructField("message", T.StringType()),
    ]
)

LOAD_RUNS = T.StructType(
    [
        T.StructField("run_id", T.LongType()),
        T.StructField("started_at", T.TimestampType()),
        T.StructField("finished_at", T.TimestampType()),
        T.StructField("mode", T.StringType()),
        T.StructField("history_start", T.DateType()),
        T.StructField("host", T.StringType()),
    ]
)

UNIVERSE = T.StructType(
    [
        T.StructField("ticker", T.StringType()),
        T.StructField("fallback_name", T.StringType()),
        T.StructField("added_on", T.DateType()),
    ]
)

VENDOR_FILES = T.StructType(
    [
        T.StructField("file_id", T.LongType()),
        T.StructField("ticker", T.StringType()),
        T.StructField("landed_at", T.TimestampType()),
        T.StructField("content", T.StringType()),
    ]
)

LANDED = {
    "price_bars": PRICE_BARS,
    "profiles": PROFILES,
    "fetch_log": FETCH_LOG,
    "load_runs": LOAD_RUNS,
    "universe": UNIVERSE,
    "vendor_files": VENDOR_FILES,
}

# market_prices: one clean bar per (ticker, date).
MARKET_PRICES = T.StructType(
    [
        T.StructField("date", T.DateType()),
        T.StructField("ticker", T.StringType()),
        T.StructField("open", T.DoubleType()),
        T.StructField("high", T.DoubleType()),
        T.StructField("low", T.DoubleType()),
        T.StructField("close", T.DoubleType()),
        T.StructField("volume", T.LongType()),
    ]
)
MARKET_PRICE_COLUMNS = [f.name for f in MARKET_PRICES.fields]

# Arrival order of a landed bar row: earlier rows sort first.
ARRIVAL_ORDER = ["fetched_at", "fetch_id", "line_no"]

# company_metadata: one profile per ticker.
COMPANY_METADATA = T.StructType(
    [
        T.StructField("ticker", T.StringType()),
        T.StructField("company_name", T.StringType()),
        T.StructField("sector", T.StringType()),
        T.StructField("industry", T.StringType()),
        T.StructField("market_cap", T.LongType()),
        T.StructField("country", T.StringType()),
        T.StructField("exchange", T.StringType()),
    ]
)
COMPANY_METADATA_COLUMNS = [
    "ticker",
    "company_name",
    "sector",
    "industry",
    "market_cap",
    "country",
    "exchange",
]

MART_COLUMNS = [
    "date",
    "ticker",
    "company_name",
    "sector",
    "industry",
    "price",
    "daily_return",
    "cum_return",
    "volatility",
    "drawdown",
    "sharpe_ratio",
    "cagr",
]
