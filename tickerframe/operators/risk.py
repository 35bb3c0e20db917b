"""Risk figures beside the mart: beta to a benchmark, monthly returns, and falls from a peak."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickerframe.config import VOLATILITY_WINDOW
from tickerframe.operators.moments import trailing_pairs
from tickerframe.operators.series import ROUNDING

# A bar is under water when its drawdown is below this; nearer ones are rounding.
UNDER_WATER = -1e-9


def rolling_beta(returns: DataFrame, benchmark: str, window: int = VOLATILITY_WINDOW) -> DataFrame:
    """Beta and correlation of each ticker's last ``window`` daily returns with the benchmark's of the same dates.

    Only bars on which both have a return count, ``pairs`` of them. Beta is
    NULL with under two pairs or a constant benchmark, the correlation also
    where the ticker's returns are constant. The benchmark's returns, one row
    per trading day, are broadcast. A task holds one ticker's pairs at a time.
    """

    def of_ticker(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by("date")
        found = trailing_pairs(rows["own"].to_numpy(), rows["market"].to_numpy(), window)
        pairs, own, market, together = found
        with np.errstate(divide="ignore", invalid="ignore"):
            beta, correlation = together / market, together / (np.sqrt(own) * np.sqrt(market))
        unknown = (pairs < 2) | (market == 0)
        return pa.table({
            "date": rows["date"], "ticker": rows["ticker"], "pairs": pairs,
            "beta": pa.array(beta, mask=unknown), "correlation": pa.array(correlation, mask=unknown | (own == 0)),
        })

    market = returns.where(F.col("ticker") == benchmark).select("date", F.col("daily_return").alias("market"))
    joined = returns.where(F.col("ticker") != benchmark).join(F.broadcast(market), "date", "left")
    paired = joined.select("date", "ticker", F.col("daily_return").alias("own"), "market")
    return paired.groupBy("ticker").applyInArrow(
        of_ticker, "date date, ticker string, pairs long, beta double, correlation double"
    )


def monthly_returns(returns: DataFrame) -> DataFrame:
    """Compounded return and number of returns of each ticker and calendar month with a bar.

    A month's first return starts from the last bar before it.
    """
    growth = F.product(1 + F.col("daily_return")) - 1
    by_month = returns.groupBy("ticker", F.trunc("date", "month").alias("month"))
    months = by_month.agg(F.count("daily_return").alias("days"), growth.alias("growth"))
    exact = F.when(F.abs("growth") < ROUNDING, F.lit(0.0)).otherwise(F.col("growth"))
    return months.select("ticker", "month", "days", F.when(F.col("days") > 0, exact).alias("month_return"))


def drawdown_episodes(drawdowns: DataFrame) -> DataFrame:
    """Each fall of a ticker's wealth below its peak, from the peak to the trough and back.

    Takes the bars that have a return, with ``drawdown`` relative to peak
    wealth. An episode is a longest run of bars under water; without a
    recovery it lasts to the ticker's last bar.
    """
    by_date = Window.partitionBy("ticker").orderBy("date")
    under = F.col("drawdown") < UNDER_WATER
    marked = drawdowns.select("ticker", "date", "drawdown", under.alias("under")).withColumns(
        {
            "peak_date": F.last(F.when(~under, F.col("date")), ignorenulls=True).over(by_date),
            "back": F.when(~F.lead("under").over(by_date), F.lead("date").over(by_date)),
        }
    )
    episode = Window.partitionBy("ticker", "peak_date")
    runs = marked.where("under").withColumn("depth", F.min("drawdown").over(episode))
    lowest = F.when(F.col("drawdown") <= F.col("depth") - UNDER_WATER, F.col("date"))
    episodes = runs.groupBy("ticker", "peak_date").agg(
        F.min(lowest).alias("trough_date"),
        F.max("back").alias("recovery_date"),
        F.min("depth").alias("depth"),
        F.max("date").alias("last_date"),
    )
    length = F.datediff(F.coalesce("recovery_date", "last_date"), "peak_date").cast("long")
    return episodes.select("ticker", "peak_date", "trough_date", "recovery_date", "depth", length.alias("length_days"))
