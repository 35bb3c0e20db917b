"""Facts as they were on a bar's day: an as-of join of two growing tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickerframe.operators.series import ROUNDING


def carry_forward(rows: DataFrame, facts: DataFrame, columns: Sequence[str], order: str, key: str = "ticker") -> DataFrame:
    """Add to each row its key's fact on or before its date, and ``assumed``.

    ``facts`` hold the key, ``date``, ``columns`` and ``order``, by which the
    highest fact of one day wins. Rows before their key's first fact take that
    one, and ``assumed`` is true for them. Keys without facts get NULL.

    Both sides may grow without bound: they are stacked, sorted once by key and
    date, and the last fact is carried forward along the way.
    """
    fact = F.struct(F.col(order).alias("_order"), *(F.col(c) for c in columns))
    stacked = rows.withColumn("_fact", F.lit(None).cast(facts.select(fact.alias("f")).schema["f"].dataType)).unionByName(
        facts.select(key, "date", fact.alias("_fact")), allowMissingColumns=True
    )
    # Facts come before the rows of their day.
    in_order = Window.partitionBy(key).orderBy("date", F.col("_fact").isNull(), "_fact._order")
    so_far = in_order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    whole = in_order.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    known = stacked.withColumns({
        "_is_row": F.col("_fact").isNull(),
        "_known": F.last("_fact", ignorenulls=True).over(so_far),
        "_first": F.first("_fact", ignorenulls=True).over(whole),
    })
    return known.where("_is_row").select(
        *rows.columns, *(F.coalesce("_known", "_first")[c].alias(c) for c in columns),
        (F.col("_known").isNull() & F.col("_first").isNotNull()).alias("assumed"),
    )


def sector_returns(returns: DataFrame) -> DataFrame:
    """Add ``sector_return``: the mean ``daily_return`` of all bars with the same date and sector.

    One row for each day and sector is joined back, so a large sector gathers
    no more than its partial sums.
    """
    mean = F.avg("daily_return")
    by_day = returns.where("sector is not null").groupBy("date", "sector").agg(
        F.when(F.abs(mean) < ROUNDING, 0.0).otherwise(mean).alias("sector_return")
    )
    return returns.join(by_day, ["date", "sector"], "left")
