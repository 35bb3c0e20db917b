"""Bars as traded from raw vendor export files, and their adjustment for splits and dividends.

A file is the text of one ticker's export, about a year of lines. Spark splits
each file into lines and cells inside the scan stage, so files of any column
layout load in one pass, and only parsed bars are shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickerframe.functions.columns import finite_number, trading_day, whole_number
from tickerframe.operators.ingest import PRICE_COLUMNS, keep_one_per_key
from tickerframe.operators.series import ROUNDING

VENDOR_BAR_COLUMNS = ["date", "ticker", *PRICE_COLUMNS, "volume", "dividends", "stock_splits"]


def _with_lines(files: DataFrame) -> DataFrame:
    """Files with their ``lines`` and the column ``names`` of the first one (``Stock Splits`` -> ``stock_splits``)."""
    split = files.withColumn("lines", F.split("content", "\r?\n"))
    header = F.translate(F.lower(F.get("lines", F.lit(0))), " ", "_")
    return split.withColumn("names", F.split(header, ","))


def _is_export() -> Column:
    """True when a file names the columns that every bar needs."""
    return F.array_contains("names", "date") & F.array_contains("names", "close")


def rejected_files(files: DataFrame) -> DataFrame:
    """Files that are no price export, such as error pages: ``file_id`` and ``ticker``, once each."""
    unusable = _with_lines(files).where(~F.coalesce(_is_export(), F.lit(False)))
    return unusable.select("file_id", "ticker").distinct()


def vendor_bars(files: DataFrame) -> DataFrame:
    """One bar as traded per ticker and trading day; the file that landed first wins.

    Columns are found by name, whatever their order. Lines without a readable
    date are skipped, and cells that are absent or no finite number are NULL.
    """
    named = ["date", *PRICE_COLUMNS, "volume", "dividends", "stock_splits"]
    # A column's place is the same in all lines of a file, so it is looked up once, before the lines are taken apart.
    places = [(F.array_position("names", name) - 1).cast("int").alias(f"{name}_at") for name in named]
    exports = _with_lines(files).where(_is_export()).select("ticker", "landed_at", "file_id", "lines", *places)
    lines = exports.select("*", F.posexplode("lines").alias("line_no", "line")).where("line_no > 0")
    # NULL for the place -1 of an absent column, and for places after a short line's end.
    texts = lines.withColumn("cells", F.split("line", ",")).withColumns({name: F.get("cells", f"{name}_at") for name in named})

    bars = texts.select(
        trading_day("date").alias("date"),
        "ticker",
        *[finite_number(name).alias(name) for name in PRICE_COLUMNS],
        whole_number("volume").alias("volume"),
        finite_number("dividends").alias("dividends"),
        finite_number("stock_splits").alias("stock_splits"),
        "landed_at",
        "file_id",
        "line_no",
    ).where(F.col("date").isNotNull())
    order = [F.col(name).asc() for name in ("landed_at", "file_id", "line_no")]
    return keep_one_per_key(bars, ["ticker", "date"], order).select(VENDOR_BAR_COLUMNS)


def adjusted_bars(traded: DataFrame) -> DataFrame:
    """Bars as traded, adjusted for every later split and dividend, with price and total returns.

    A bar's own factor takes its split and its dividend, relative to the last
    price before it, out of all earlier prices, so a ticker's newest bar keeps
    its traded prices. ``price_return`` corrects for splits only,
    ``total_return`` counts dividends as reinvested. The product over later
    bars is a running product in descending date order.
    """
    by_date = Window.partitionBy("ticker").orderBy("date")
    later = Window.partitionBy("ticker").orderBy(F.desc("date")).rowsBetween(Window.unboundedPreceding, -1)
    split = F.when(F.col("stock_splits") > 0, F.col("stock_splits")).otherwise(1.0)
    dividend = F.when(F.col("dividends") > 0, F.col("dividends")).otherwise(0.0)
    price = F.when(F.col("close") > 0, F.col("close"))
    kept = 1 / F.col("split") - F.col("dividend") / F.col("last_price")

    factors = (
        traded.withColumns({"split": split, "dividend": dividend, "price": price})
        .withColumns(
            {
                "last_price": F.last("price", ignorenulls=True).over(by_date.rowsBetween(Window.unboundedPreceding, -1)),
                "prev_price": F.lag("price").over(by_date),
            }
        )
        .withColumn("factor", F.when(kept > 0, kept).otherwise(1 / F.col("split")))
    )
    scaled = factors.withColumns(
        {
            "price_scale": F.coalesce(F.product("factor").over(later), F.lit(1.0)),
            "volume_scale": F.coalesce(F.product("split").over(later), F.lit(1.0)),
        }
    )

    def growth(ratio: Column) -> Column:
        return F.when(F.abs(ratio - 1) <= ROUNDING, 0.0).otherwise(ratio - 1)

    return scaled.select(
        "date",
        "ticker",
        *[(F.col(name) * F.col("price_scale")).alias(name) for name in PRICE_COLUMNS],
        (F.col("volume") * F.col("volume_scale")).alias("volume"),
        F.col("close").alias("traded_close"),
        growth(F.col("split") * F.col("price") / F.col("prev_price")).alias("price_return"),
        growth(F.col("price") / (F.col("prev_price") * F.col("factor"))).alias("total_return"),
    )
