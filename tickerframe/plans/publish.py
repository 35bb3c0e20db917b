"""The daily batch: load the landed downloads, then publish the models over the stored tables.

This is the order a deployment runs each day: the loaders replace
``market_prices`` and ``company_metadata`` (skipping and reporting failed
downloads and unparseable profiles), and the models are then built from
those stored tables, not from the landed files, so the mart always matches
the published inputs.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

from tickerframe import schemas
from tickerframe.operators import ingest
from tickerframe.plans.metrics import publish_models
from tickerframe.plans.tables import landed
from tickerframe.sources.sinks import path_exists, replace_table


def publish_all(spark: SparkSession, base_dir: str, target_dir: str) -> dict[str, int]:
    """Run the daily batch over ``base_dir`` into ``target_dir``; returns the rows written per table.

    Tables below ``target_dir``: ``market_prices``, ``company_metadata``,
    ``mart_prices``, and the reports ``rejected_fetches`` and
    ``rejected_profiles``. A load with no surviving row leaves its previous
    table in place, and the mart is then built from that table.
    """
    t = landed(spark, base_dir)
    tables = ("market_prices", "company_metadata", "mart_prices", "rejected_fetches", "rejected_profiles")
    paths = {name: f"{target_dir.rstrip('/')}/{name}" for name in tables}
    prices, rejected = ingest.tolerant_split(t.price_bars, t.fetch_log)
    replace_table(rejected, paths["rejected_fetches"], keep_when_empty=False)
    replace_table(ingest.rejected_profiles(t.profiles), paths["rejected_profiles"], keep_when_empty=False)
    written = {
        "market_prices": replace_table(prices, paths["market_prices"], sort_by=["ticker", "date"]),
        "company_metadata": replace_table(
            ingest.company_metadata(t.profiles, t.universe), paths["company_metadata"], sort_by=["ticker"]
        ),
    }
    if not path_exists(spark, paths["market_prices"]):
        written["mart_prices"] = 0
        return written
    stored_prices = spark.read.schema(schemas.MARKET_PRICES).parquet(paths["market_prices"])
    if path_exists(spark, paths["company_metadata"]):
        stored_meta = spark.read.parquet(paths["company_metadata"])
    else:
        stored_meta = spark.createDataFrame([], schemas.COMPANY_METADATA)
    written["mart_prices"] = publish_models(stored_prices, stored_meta, paths["mart_prices"])
    return written
