"""Turn landed vendor downloads into clean tables.

Landed bar rows carry their arrival order ``(fetched_at, fetch_id, line_no)``.
Deduplication keeps one row per key by that order: it is a ``row_number() == 1``
filter, which Spark plans with a partial per-partition limit before the shuffle,
so repeated downloads of the same ticker are thinned out map-side and the
shuffle is keyed on ``(ticker, date)``, which spreads even a ticker that holds a
large share of all rows.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickerframe import schemas
from tickerframe.functions.columns import nan_to_null, trading_day, valid_trading_day
from tickerframe.functions.profile import payload_map, profile_fields

PRICE_COLUMNS = ("open", "high", "low", "close")


# ---------------------------------------------------------------------------
# Per-download batch helpers (vendor frames arriving one ticker at a time)
# ---------------------------------------------------------------------------


def normalize_columns(df: DataFrame) -> DataFrame:
    """Lower-case column names and turn spaces into ``_`` (``Adj Close`` -> ``adj_close``).

    Vendor frames with a two-level header arrive flattened as ``level0.level1``
    or ``level0,level1``; only the first level is kept.
    """
    names = []
    for name in df.columns:
        first = re.split(r"[.,]", name, maxsplit=1)[0] if ("." in name or "," in name) else name
        names.append(first.strip().lower().replace(" ", "_"))
    return df.toDF(*names)


def tag_ticker(df: DataFrame, ticker: str | None = None) -> DataFrame:
    """Add the symbol of a per-ticker batch as a ``ticker`` column."""
    if ticker is None:
        if "ticker" not in df.columns:
            raise ValueError("batch has no ticker column and no ticker was given")
        return df
    return df.withColumn("ticker", F.lit(ticker))


def select_ohlcv(df: DataFrame) -> DataFrame:
    """Keep the seven bar columns in fixed order with fixed types; NaN prices become NULL."""
    cols: list[Column] = [F.col("date").cast("date").alias("date"), F.col("ticker").cast("string")]
    for c in PRICE_COLUMNS:
        cols.append(nan_to_null(F.col(c).cast("double")).alias(c))
    cols.append(F.col("volume").cast("bigint").alias("volume"))
    return df.select(cols)


def union_batches(dfs: Iterable[DataFrame]) -> DataFrame:
    """Bag union of batches matched by column name; missing columns become NULL."""
    out = None
    for df in dfs:
        out = df if out is None else out.unionByName(df, allowMissingColumns=True)
    if out is None:
        raise ValueError("no batches to union")
    return out


def normalize_dates(df: DataFrame, column: str = "date") -> DataFrame:
    """Replace a vendor date text column by its local trading day (DATE)."""
    return df.withColumn(column, trading_day(column))


# ---------------------------------------------------------------------------
# Landed bar rows
# ---------------------------------------------------------------------------


def bar_dates(raw: DataFrame) -> DataFrame:
    """One row per landed row: fetch_id, line_no, ticker and its trading_date."""
    return raw.select("fetch_id", "line_no", "ticker", trading_day("date").alias("trading_date"))


def clean_bars(raw: DataFrame) -> DataFrame:
    """Usable landed rows with the trading day as ``date`` and NaN prices as NULL.

    Rows without a ticker or a readable date are dropped. Arrival columns are
    kept for deduplication.
    """
    return raw.select(
        trading_day("date").alias("date"),
        "ticker",
        *[nan_to_null(c).alias(c) for c in PRICE_COLUMNS],
        "volume",
        "run_id",
        *schemas.ARRIVAL_ORDER,
    ).where(F.col("ticker").isNotNull() & F.col("date").isNotNull())


def _arrival(newest: bool) -> list[Column]:
    return [F.col(c).desc() if newest else F.col(c).asc() for c in schemas.ARRIVAL_ORDER]


def keep_one_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column],
) -> DataFrame:
    """Keep the first row of each key by ``order`` (a top-1 per group)."""
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("_pick", F.row_number().over(w)).where(F.col("_pick") == 1).drop("_pick")


def dedup_bars(bars: DataFrame, newest: bool = False) -> DataFrame:
    """One bar per (ticker, date): the first arrival wins, or the last with ``newest``.

    Exact repeated rows share their arrival order, so they count once.
    """
    return keep_one_per_key(bars, ["ticker", "date"], _arrival(newest))


def market_prices(raw: DataFrame, newest: bool = False) -> DataFrame:
    """The market_prices table from landed rows: clean, deduplicate, project."""
    return dedup_bars(clean_bars(raw), newest).select(schemas.MARKET_PRICE_COLUMNS)


def market_prices_with_arrival(raw: DataFrame, newest: bool = False) -> DataFrame:
    """As :func:`market_prices`, keeping the winning row's arrival columns."""
    return dedup_bars(clean_bars(raw), newest).select(*schemas.MARKET_PRICE_COLUMNS, *schemas.ARRIVAL_ORDER)


# ---------------------------------------------------------------------------
# Download attempts
# ---------------------------------------------------------------------------


def usable_fetch_ids(raw: DataFrame) -> DataFrame:
    """Distinct fetch ids that landed at least one row with a ticker and a readable date."""
    return (
        raw.where(F.col("ticker").isNotNull() & valid_trading_day("date"))
        .select("fetch_id")
        .distinct()
    )


def failed_fetches(fetch_log: DataFrame, raw: DataFrame) -> DataFrame:
    """Download attempts that delivered no usable bars, with a reason.

    ``error`` and ``empty`` come from the attempt's status; ``no_rows`` is an
    ``ok`` attempt without a single usable landed row.
    """
    usable = usable_fetch_ids(raw).withColumn("_usable", F.lit(True))
    reason = (
        F.when(F.col("status") == "error", "error")
        .when(F.col("status") == "empty", "empty")
        .when(F.col("_usable").isNull(), "no_rows")
    )
    return (
        fetch_log.join(usable, "fetch_id", "left")
        .select("fetch_id", "run_id", "ticker", "started_at", reason.alias("reason"))
        .where(F.col("reason").isNotNull())
    )


def accepted_bars(raw: DataFrame, fetch_log: DataFrame) -> DataFrame:
    """Landed rows of attempts that were not rejected (tolerant load input).

    Rows of attempts that reported an error or came back empty are skipped.
    An ``ok`` attempt without a usable row is rejected too, but its rows are
    dropped by the load anyway, so only the attempt log is consulted here and
    the landed rows are read once.
    """
    failed = fetch_log.where(F.col("status").isin("error", "empty")).select("fetch_id")
    return raw.join(failed, "fetch_id", "left_anti")


def tolerant_split(raw: DataFrame, fetch_log: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split a load into (market_prices of the usable downloads, rejected attempts with a reason).

    A download that failed, came back empty or landed no usable row is
    skipped and reported instead of failing the whole load.
    """
    return market_prices(accepted_bars(raw, fetch_log)), failed_fetches(fetch_log, raw)


# ---------------------------------------------------------------------------
# Company profiles
# ---------------------------------------------------------------------------


def parse_profiles(profiles: DataFrame, universe: DataFrame) -> DataFrame:
    """Flatten every profile download; ``valid`` marks payloads that are JSON objects."""
    labels = universe.select("ticker", "fallback_name")
    parsed = profiles.join(labels, "ticker", "left").withColumn("_m", payload_map("payload"))
    return parsed.select(
        "fetch_id",
        "ticker",
        "fetched_at",
        F.col("_m").isNotNull().alias("valid"),
        *profile_fields("_m", "fallback_name"),
    )


def rejected_profiles(profiles: DataFrame) -> DataFrame:
    """Quarantine: profile downloads whose payload is not a JSON object."""
    return profiles.where(payload_map("payload").isNull()).select("fetch_id", "ticker", "fetched_at", "payload")


def company_metadata(profiles: DataFrame, universe: DataFrame, newest: bool = False) -> DataFrame:
    """One profile per universe ticker from its valid downloads.

    The first download by ``(fetched_at, fetch_id)`` wins, or the newest with
    ``newest=True``. Universe tickers without a valid profile are absent.
    """
    labels = universe.select("ticker", "fallback_name")
    parsed = (
        profiles.join(labels, "ticker", "inner")
        .withColumn("_m", payload_map("payload"))
        .where(F.col("_m").isNotNull())
    )
    order = [F.col(c).desc() if newest else F.col(c).asc() for c in ("fetched_at", "fetch_id")]
    winner = keep_one_per_key(parsed, ["ticker"], order)
    return winner.select("ticker", *profile_fields("_m", "fallback_name"))
