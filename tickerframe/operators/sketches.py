"""Return quantiles of any span of months from one stored summary per sector and month."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickerframe.operators.sectors import with_sector

# Values kept at each level of a summary: ranks are off by about 0.1 %, and a summary stays near 100 kB.
SKETCH_SIZE = 4000

PROBABILITIES = (0.05, 0.5, 0.95)


def month_sketches(returns: DataFrame, metadata: DataFrame) -> DataFrame:
    """One summary of the daily returns per sector and calendar month: ``(sector, month, n, sketch)``.

    Partitions are summarised before the shuffle, so a large sector costs no
    more than its number of partitions.
    """
    rows = returns.where(F.col("daily_return").isNotNull()).select("ticker", "date", "daily_return")
    by_month = with_sector(rows, metadata).groupBy("sector", F.trunc("date", "month").alias("month"))
    return by_month.agg(
        F.count(F.lit(1)).alias("n"), F.kll_sketch_agg_double("daily_return", F.lit(SKETCH_SIZE)).alias("sketch")
    )


def _points(probabilities: Sequence[float]) -> list[Column]:
    return [
        F.kll_sketch_get_quantile_double("sketch", F.lit(float(p))).alias(f"p{round(p * 100):02d}") for p in probabilities
    ]


def span_quantiles(
    stored: DataFrame, first: date | str, last: date | str, probabilities: Sequence[float] = PROBABILITIES
) -> DataFrame:
    """Return quantiles per sector over the months from ``first`` to ``last``, from stored summaries."""
    months = stored.where(F.col("month").between(F.trunc(F.lit(first).cast("date"), "month"), F.lit(last).cast("date")))
    merged = months.groupBy("sector").agg(F.sum("n").alias("n"), F.kll_merge_agg_double("sketch").alias("sketch"))
    return merged.select("sector", "n", *_points(probabilities))


def trailing_quantiles(stored: DataFrame, months: int = 12, probabilities: Sequence[float] = PROBABILITIES) -> DataFrame:
    """Return quantiles per sector over each stored month and the calendar months before it, ``months`` in all."""
    number = F.year("month") * 12 + F.month("month")
    span = Window.partitionBy("sector").orderBy(number).rangeBetween(1 - months, Window.currentRow)
    merged = stored.select(
        "sector", "month", F.sum("n").over(span).alias("n"), F.kll_merge_agg_double("sketch").over(span).alias("sketch")
    )
    return merged.select("sector", "month", "n", *_points(probabilities))
