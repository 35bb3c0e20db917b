"""Read landed vendor tables with fixed schemas.

Every reader takes a path and a format, so the same job runs over Parquet,
CSV or JSON landings. Schemas are never inferred.
"""

from __future__ import annotations

import os
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerframe import schemas


def _table_path(base_dir: str, name: str, fmt: str) -> str:
    return os.path.join(base_dir, f"{name}.{fmt}")


def _exists(spark: SparkSession, path: str) -> bool:
    jpath = spark._jvm.org.apache.hadoop.fs.Path(path)
    return bool(jpath.getFileSystem(spark._jsc.hadoopConfiguration()).exists(jpath))


def read_landed(spark: SparkSession, path: str, name: str, fmt: str = "parquet", **options) -> DataFrame:
    """Read one landed table with its fixed schema."""
    reader = spark.read.schema(schemas.LANDED[name]).format(fmt)
    if fmt == "csv":
        reader = reader.option("header", "true")
    for key, value in options.items():
        reader = reader.option(key, value)
    return reader.load(path)


FORMATS = ("parquet", "csv", "json")


@dataclass(frozen=True)
class LandedTables:
    """The landed inputs of one deployment, read lazily from a folder.

    Each table is ``<name>.<fmt>`` (a file or a folder of part files). With
    ``fmt=None`` the format of each table is the first of Parquet, CSV and
    JSON that is present, so jobs run unchanged over any of those landings.
    """

    spark: SparkSession
    base_dir: str
    fmt: str | None = None

    def table_format(self, name: str) -> str:
        if self.fmt is not None:
            return self.fmt
        for fmt in FORMATS:
            if _exists(self.spark, _table_path(self.base_dir, name, fmt)):
                return fmt
        return FORMATS[0]

    def table(self, name: str) -> DataFrame:
        fmt = self.table_format(name)
        return read_landed(self.spark, _table_path(self.base_dir, name, fmt), name, fmt)

    @property
    def price_bars(self) -> DataFrame:
        return self.table("price_bars")

    @property
    def profiles(self) -> DataFrame:
        return self.table("profiles")

    @property
    def fetch_log(self) -> DataFrame:
        return self.table("fetch_log")

    @property
    def load_runs(self) -> DataFrame:
        return self.table("load_runs")

    @property
    def universe(self) -> DataFrame:
        return self.table("universe")

    @property
    def vendor_files(self) -> DataFrame:
        return self.table("vendor_files")


def scan_prices(
    prices: DataFrame,
    universe: DataFrame,
    start: date | str,
    end: date | str | None = None,
) -> DataFrame:
    """Bars of universe tickers with ``start <= date`` and, if given, ``date < end``.

    The universe is matched exactly with a semi join, so no universe column
    leaks into the result and a ticker without bars gives no rows. The date
    bounds are plain column predicates and reach a stored, date-sorted table's
    scan as pushed filters.
    """
    cond = F.col("date") >= F.lit(start).cast("date")
    if end is not None:
        cond = cond & (F.col("date") < F.lit(end).cast("date"))
    return prices.where(cond).join(universe.select("ticker"), "ticker", "left_semi").select(
        schemas.MARKET_PRICE_COLUMNS
    )
