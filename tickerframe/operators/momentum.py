"""Test of the momentum effect: do past winners keep winning?"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickerframe.operators.series import ROUNDING

LOOKBACK_MONTHS = 12
GROUPS = 5


def momentum_scores(monthly: DataFrame, months: int = LOOKBACK_MONTHS) -> DataFrame:
    """Each ticker's growth over the ``months`` before a month, and its return in that month.

    A ticker has a score for a month when it has a return in every one of the
    months before it; ``month_return`` is NULL where it then has none.
    """
    by_month = Window.partitionBy("ticker").orderBy("month")
    following = F.add_months("month", 1)
    unbroken = F.lag("month", months - 1).over(by_month) == F.add_months("month", 1 - months)
    growth = F.product(1 + F.col("month_return")).over(by_month.rowsBetween(1 - months, 0))
    next_return = F.when(F.lead("month").over(by_month) == following, F.lead("month_return").over(by_month))
    scored = monthly.where("month_return IS NOT NULL").select(
        "ticker",
        following.alias("month"),
        F.round(growth, 9).alias("score"),
        next_return.alias("month_return"),
        unbroken.alias("unbroken"),
    )
    return scored.where("unbroken").drop("unbroken")


def with_rank(scores: DataFrame) -> DataFrame:
    """Add each ticker's ``rank`` by score within its month, from 1, and the month's number of ``ranked`` tickers.

    Scores are counted in narrow steps first. A row's rank is the count of all
    lower steps plus its place within its own step, so no task sorts a whole
    month.
    """
    stepped = scores.withColumn("step", F.round("score", 3))
    counts = stepped.groupBy("month", "step").agg(F.count(F.lit(1)).alias("in_step"))
    month = Window.partitionBy("month")
    lower = month.orderBy("step").rowsBetween(Window.unboundedPreceding, -1)
    steps = counts.select(
        "month",
        "step",
        F.coalesce(F.sum("in_step").over(lower), F.lit(0)).alias("below"),
        F.sum("in_step").over(month).alias("ranked"),
    )
    place = F.row_number().over(Window.partitionBy("month", "step").orderBy("score", "ticker"))
    return stepped.join(steps, ["month", "step"]).withColumn("rank", F.col("below") + place).drop("step", "below")


def momentum_backtest(monthly: DataFrame, benchmark: str, groups: int = GROUPS) -> DataFrame:
    """Monthly mean return and growth of tickers grouped by their return over the year before.

    Group 1 holds the tickers that did worst, the last group those that did
    best. The benchmark is not ranked; its return of the month, one row per
    month, is broadcast beside the groups'.
    """
    ranked = with_rank(momentum_scores(monthly.where(F.col("ticker") != benchmark)))
    group = F.floor((F.col("rank") - 1) * groups / F.col("ranked")).cast("int") + 1
    held = ranked.where("month_return IS NOT NULL").groupBy("month", group.alias("grp"))
    means = held.agg(F.count(F.lit(1)).alias("tickers"), F.avg("month_return").alias("mean"))
    average: Column = F.when(F.abs("mean") <= ROUNDING, 0.0).otherwise(F.col("mean"))
    followed = means.withColumn("avg_return", average)
    market = monthly.where(F.col("ticker") == benchmark).select("month", F.col("month_return").alias("bench_return"))
    so_far = Window.partitionBy("grp").orderBy("month").rowsBetween(Window.unboundedPreceding, 0)
    return followed.join(F.broadcast(market), "month", "left").select(
        "month",
        "grp",
        "tickers",
        "avg_return",
        "bench_return",
        F.product(1 + F.col("avg_return")).over(so_far).alias("growth"),
    )
