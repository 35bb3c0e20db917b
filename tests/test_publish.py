"""Loads that publish tables, on a small landing of made-up downloads."""

from __future__ import annotations

import datetime as dt
import os

import pytest

from tickerframe import schemas
from tickerframe.plans import loads, metrics

AT = dt.datetime(2026, 1, 5)
BACKFILL, DAILY = 1, 2


def landing(spark, folder, backfill_status: str = "ok") -> str:
    """One backfill download of AA with two bars and one daily download of BB with one."""
    rows = {
        "load_runs": [
            (BACKFILL, AT, AT, "backfill", AT.date(), "host"),
            (DAILY, AT, AT, "daily", AT.date(), "host"),
        ],
        "fetch_log": [
            (10, BACKFILL, "AA", AT, "ok", None),
            (11, BACKFILL, "CC", AT, backfill_status, None),
            (12, DAILY, "BB", AT, "error", "timed out"),
        ],
        "price_bars": [
            (10, 0, BACKFILL, "AA", AT, "2026-01-02", 1.0, 1.0, 1.0, 1.0, 5),
            (10, 1, BACKFILL, "AA", AT, "2026-01-03", 2.0, 2.0, 2.0, 2.0, 5),
            (12, 0, DAILY, "BB", AT, "2026-01-02", 3.0, 3.0, 3.0, 3.0, 5),
        ],
        "profiles": [(20, "AA", AT, '{"longName": "A", "sector": "Energy"}'), (21, "BB", AT, '{"longName": ')],
        "universe": [("AA", "a", AT.date()), ("BB", "b", AT.date())],
    }
    for name, table in rows.items():
        path = os.path.join(folder, f"{name}.parquet")
        spark.createDataFrame(table, schemas.LANDED[name]).write.parquet(path)
    return str(folder)


def test_a_clean_backfill_replaces_the_bars_and_a_failed_one_leaves_them(spark, tmp_path):
    target = str(tmp_path / "bars")
    clean = landing(spark, tmp_path / "clean")
    assert loads.strict_backfill_load(spark, clean).count() == 2
    assert loads.publish_strict_backfill(spark, clean, target) == 2
    failed = landing(spark, tmp_path / "failed", backfill_status="error")
    assert loads.strict_backfill_load(spark, failed).count() == 0
    with pytest.raises(loads.StrictLoadError):
        loads.publish_strict_backfill(spark, failed, target)
    assert {(r.ticker, r.close) for r in spark.read.parquet(target).collect()} == {("AA", 1.0), ("AA", 2.0)}


def test_prices_and_company_metadata_are_published_with_their_rejects(spark, tmp_path):
    base = landing(spark, tmp_path / "landed")
    prices, companies, quarantine = (str(tmp_path / name) for name in ("prices", "companies", "quarantine"))
    assert loads.publish_market_prices(spark, base, prices) == spark.read.parquet(prices).count() == 3
    for _ in range(2):
        assert loads.publish_company_metadata(spark, base, companies, quarantine) == 1
    assert [(r.ticker, r.company_name) for r in spark.read.parquet(companies).collect()] == [("AA", "A")]
    assert [r.fetch_id for r in spark.read.parquet(quarantine).collect()] == [21]


def test_models_over_bars_without_a_ticker_are_not_published(spark, tmp_path):
    target = str(tmp_path / "mart")
    bars = [(AT.date(), ticker, 1.0, 1.0, 1.0, 1.0, 5) for ticker in ("AA", None)]
    companies = spark.createDataFrame([], schemas.COMPANY_METADATA)
    assert metrics.publish_models(spark.createDataFrame(bars[:1], schemas.MARKET_PRICES), companies, target) == 1
    with pytest.raises(metrics.PublishCheckError):
        metrics.publish_models(spark.createDataFrame(bars, schemas.MARKET_PRICES), companies, target)
    assert spark.read.parquet(target).count() == 1
