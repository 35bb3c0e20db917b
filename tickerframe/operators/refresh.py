"""Incremental refresh of the prices and the mart.

One new bar changes the lifetime CAGR on every row of its ticker, and vendors
restate older prices, so a refresh rebuilds whole tickers: those with any
update are recomputed from their complete bar history, and the others stay as
they are stored. The result equals a full rebuild.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tickerframe import schemas
from tickerframe.operators import ingest
from tickerframe.operators.mart import build_mart
from tickerframe.sources.sinks import BucketedTable, new_work_path, write_table

BAR_STATE_COLUMNS = [*schemas.MARKET_PRICE_COLUMNS, *schemas.ARRIVAL_ORDER]


def empty_bar_state(spark) -> DataFrame:
    """Bar state with no rows: market_prices columns plus the winning row's arrival."""
    fields = list(schemas.MARKET_PRICES.fields) + [schemas.PRICE_BARS[c] for c in schemas.ARRIVAL_ORDER]
    return spark.createDataFrame([], T.StructType(fields))


def utc_instant(text: str):
    """A timestamp literal read as UTC when it names no zone (``2026-07-01 00:00:00``).

    Landed arrival times are instants; reading a zone-less cutoff in UTC keeps
    a refresh's split independent of the session time zone.
    """
    has_zone = bool(re.search(r"(Z|[+-]\d{2}:?\d{2})$", text.strip()))
    return F.lit(text if has_zone else f"{text.strip()}Z").cast("timestamp")


def before(raw: DataFrame, cutoff: str) -> DataFrame:
    """Landed rows that arrived before ``cutoff`` (UTC unless it names a zone)."""
    return raw.where(F.col("fetched_at") < utc_instant(cutoff))


def at_or_after(raw: DataFrame, cutoff: str) -> DataFrame:
    """Landed rows that arrived at or after ``cutoff`` (UTC unless it names a zone)."""
    return raw.where(F.col("fetched_at") >= utc_instant(cutoff))


@dataclass(frozen=True)
class Update:
    """What a merge of landed rows touched: bucket numbers, and the tickers that received rows.

    After a merge run by run ``tickers`` has a row for each refresh of a
    ticker, with the runs from which and until which its result holds.
    """

    buckets: list[int]
    tickers: DataFrame
    by_run: bool = False

    def __bool__(self) -> bool:
        return bool(self.buckets)


def refreshes_by_run(rows: DataFrame, runs: DataFrame) -> DataFrame:
    """Each ticker's refreshes, one for every loader run that brought it rows, numbered from 1 in start order.

    The result of a refresh holds from the run ``since`` until the run
    ``replaced``, which is NULL for the last of the ticker's ``refreshes``.
    """
    run = F.struct("started_at", "run_id")
    in_turn = Window.partitionBy("ticker").orderBy("since")
    brought = rows.groupBy("ticker", "run_id").agg(F.count(F.lit(1)).alias("rows"))
    return brought.join(runs.select("run_id", "started_at"), "run_id").select(
        "ticker", "run_id", "rows", run.alias("since")
    ).withColumns({
        "refresh": F.row_number().over(in_turn),
        "refreshes": F.count(F.lit(1)).over(Window.partitionBy("ticker")).cast("int"),
        "replaced": F.lead("since").over(in_turn),
    })


def _winners_by_refresh(rows: DataFrame, newest: bool) -> DataFrame:
    """The bar that holds for each (ticker, date) from one ``refresh`` on, up to the one before ``until``."""
    in_turn = Window.partitionBy("ticker", "date").orderBy("refresh")
    so_far = in_turn.rangeBetween(Window.unboundedPreceding, Window.currentRow)
    content = [c for c in BAR_STATE_COLUMNS if c not in ("ticker", "date", *schemas.ARRIVAL_ORDER)]
    arrived = F.struct(*schemas.ARRIVAL_ORDER, *content)
    held = rows.select(
        "ticker", "date", "refresh", (F.max if newest else F.min)(arrived).over(so_far).alias("_bar"),
        F.lead("refresh").over(in_turn).alias("_next"), "refreshes",
    )
    # The rows of one refresh have the same winner; the last of them stays.
    return held.where("_next IS NULL OR _next > refresh").select(
        "ticker", "date", "_bar.*", "refresh", F.coalesce("_next", F.col("refreshes") + 1).alias("until")
    )


def upsert_bucketed_bars(bars: BucketedTable, updates_raw: DataFrame, newest: bool, runs: DataFrame | None = None) -> Update:
    """Merge landed rows into a bucketed bar state.

    With ``runs``, the loader's runs, the rows of each run are merged as a
    refresh of its own, in start order, into a new table that keeps the state
    after every run. Rows of other runs are left out. All runs are merged
    together, so the number of Spark jobs doesn't depend on theirs.

    Per (ticker, date) the earliest arrival wins, or the latest with
    ``newest=True``. Only the buckets holding a ticker of the update are read
    and rewritten. Either merge is idempotent, so a retried step reaches the
    same state. Without a usable landed row nothing is written.
    """
    rows = ingest.clean_bars(updates_raw).select(*BAR_STATE_COLUMNS, *(["run_id"] if runs is not None else []))
    # One row for each ticker of the update, stored as the merge and the mart's rebuild both need it.
    path = new_work_path(bars.spark, "updated-tickers")
    received = rows.groupBy("ticker").agg(F.count(F.lit(1)).alias("rows")) if runs is None else refreshes_by_run(rows, runs)
    write_table(received, path)
    tickers = bars.spark.read.parquet(path)
    bars.size_for(tickers.agg(F.sum("rows")).first()[0] or 0)
    touched = bars.buckets_of(tickers)
    if runs is not None:
        if bars.read() is not None:
            raise ValueError("runs are merged one by one into a new table only")
        if touched:
            numbered = rows.join(tickers.select("ticker", "run_id", "refresh", "refreshes"), ["ticker", "run_id"])
            bars.replace_buckets(bars.with_bucket(_winners_by_refresh(numbered, newest)), ["ticker", "date"])
        return Update(touched, tickers, by_run=True)
    if touched:
        rows, current = bars.with_bucket(rows), bars.read_buckets(touched)
        merged = rows if current is None else current.unionByName(rows)
        kept = ingest.dedup_bars(merged, newest).select(*BAR_STATE_COLUMNS, bars.BUCKET)
        bars.replace_buckets(kept, ["ticker", "date"])
    return Update(touched, tickers.select("ticker"))


def rebuild_bucketed_mart(bars: BucketedTable, marts: BucketedTable, update: Update, metadata: DataFrame) -> None:
    """Rebuild the mart rows of every updated ticker from its whole bar history.

    Other tickers in the touched buckets are copied as they are stored. After
    a merge run by run, each refresh of a ticker is built from the bars held
    then, and its rows are stored with the runs between which they hold.
    """
    marts.align_with(bars)
    if update.by_run:
        held = bars.read_buckets(update.buckets)
        held = held.withColumn("refresh", F.explode(F.sequence("refresh", F.col("until") - 1)))
        spans = update.tickers.select("ticker", "refresh", "since", "replaced")
        built = build_mart(held, metadata, ["ticker", "refresh"]).join(spans, ["ticker", "refresh"])
        marts.replace_buckets(marts.with_bucket(built), ["ticker", "date"])
        return
    history = bars.read_buckets(update.buckets).join(update.tickers, "ticker", "left_semi")
    rebuilt = marts.with_bucket(build_mart(history.select(schemas.MARKET_PRICE_COLUMNS), metadata))
    stored = marts.read_buckets(update.buckets)
    if stored is not None:
        rebuilt = rebuilt.unionByName(stored.join(update.tickers, "ticker", "left_anti"))
    marts.replace_buckets(rebuilt, ["ticker", "date"])


def read_bucketed_mart(marts: BucketedTable, metadata: DataFrame, after: Column | None = None) -> DataFrame:
    """The whole bucketed mart, or an empty mart before the first step.

    A mart built run by run is read as it was after the last run, or after the
    run ``after``, a struct of its ``started_at`` and ``run_id``.
    """
    current = marts.read()
    if current is None:
        current = build_mart(empty_bar_state(metadata.sparkSession).select(schemas.MARKET_PRICE_COLUMNS), metadata)
    elif "replaced" in current.columns:
        last = F.col("replaced").isNull()
        current = current.where(last if after is None else (F.col("since") <= after) & (last | (F.col("replaced") > after)))
    return current.select(schemas.MART_COLUMNS)
