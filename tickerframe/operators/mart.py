"""The analytics mart: every bar with company fields and full-history metrics.

The mart is built as stacked window columns over the prices, partitioned by
ticker, so prices are shuffled once for all series (the equivalent of five
left joins on ``(date, ticker)`` plus a CAGR join). Company fields come from a
left join on ticker; the metadata has one row per ticker, and the join
strategy is left to adaptive execution, which broadcasts it only when its
measured size allows.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickerframe import schemas
from tickerframe.operators import series


def stage_prices(prices: DataFrame, keys: Sequence[str] = ("ticker",)) -> DataFrame:
    """Staged prices: the bar columns used by the models (no ``open``)."""
    return prices.select("date", *keys, "high", "low", "close", "volume")


def stage_metadata(metadata: DataFrame) -> DataFrame:
    """Staged metadata: name, classification and market cap (no country, exchange)."""
    return metadata.select("ticker", "company_name", "sector", "industry", "market_cap")


def enrich_metadata(df: DataFrame, metadata: DataFrame) -> DataFrame:
    """Left join name, sector and industry; unknown tickers stay with NULLs."""
    return df.join(metadata.select("ticker", "company_name", "sector", "industry"), "ticker", "left")


def build_mart(prices: DataFrame, metadata: DataFrame, keys: Sequence[str] = ("ticker",)) -> DataFrame:
    """One mart row per bar: price, return, cumulative return, volatility, drawdown, Sharpe, CAGR.

    Several states of a ticker's history are series of their own when ``keys``
    name what tells them apart; those columns follow the mart's.
    """
    metrics = series.series_metrics(stage_prices(prices, keys), keys)
    mart = enrich_metadata(metrics.withColumnRenamed("close", "price"), metadata)
    return mart.select(*schemas.MART_COLUMNS, *(k for k in keys if k != "ticker"))


def intermediate_relations(prices: DataFrame, metadata: DataFrame) -> dict[str, DataFrame]:
    """The staged and intermediate relations of the model, by name."""
    stg_prices = stage_prices(prices)
    returns = series.daily_returns(stg_prices)
    cum = series.cumulative_returns(returns)
    return {
        "stg_prices": stg_prices,
        "stg_metadata": stage_metadata(metadata),
        "i_returns": returns.select("date", "ticker", "close", "prev_close", "daily_return"),
        "i_cumulative": cum.select("date", "ticker", "close", "prev_close", "daily_return", "cum_return"),
        "i_volatility": series.rolling_volatility(returns).select("date", "ticker", "volatility"),
        "i_drawdown": series.return_drawdown(cum).select("date", "ticker", "cum_return", "running_max", "drawdown"),
        "i_sharpe": series.rolling_sharpe(returns).select("date", "ticker", "sharpe_ratio"),
        "i_cagr": series.lifetime_cagr(cum).select("ticker", "final_cum_return", "start_date", "end_date", "cagr"),
    }


def list_tickers(mart: DataFrame) -> DataFrame:
    """Distinct tickers, benchmark included, in binary ascending order."""
    return mart.select("ticker").distinct().orderBy("ticker")


HISTORY_COLUMNS = [
    "date",
    "ticker",
    "price",
    "daily_return",
    "cum_return",
    "volatility",
    "drawdown",
    "cagr",
    "sharpe_ratio",
]


def ticker_history(
    mart: DataFrame,
    ticker: str,
    start: date | str | None = None,
    end: date | str | None = None,
) -> DataFrame:
    """One ticker's mart metrics by date; each bound is optional and inclusive.

    Over a stored mart the ticker and date predicates reach the Parquet scan.
    Over a mart built in the same plan, Catalyst pushes the ticker filter below
    the windows (it is a partition key) but keeps the date filter above them,
    so returns still use earlier prices.
    """
    cond = F.col("ticker") == F.lit(ticker)
    if start is not None:
        cond = cond & (F.col("date") >= F.lit(start).cast("date"))
    if end is not None:
        cond = cond & (F.col("date") <= F.lit(end).cast("date"))
    return mart.where(cond).select(HISTORY_COLUMNS).orderBy("date")
