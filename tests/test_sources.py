"""Landed files in other formats and the per-download batch helpers."""

from __future__ import annotations

import math
import os
import tempfile
from datetime import date

from pyspark.sql import functions as F

from conftest import data_dir
from tickerframe.operators import ingest
from tickerframe.sources.landed import LandedTables, read_landed


def test_csv_and_json_landings_load_the_same_prices(spark):
    parquet = LandedTables(spark, data_dir("sf0.001"))
    expected = ingest.market_prices(parquet.price_bars)
    folder = tempfile.mkdtemp(prefix="landed-formats-")
    parquet.price_bars.write.option("header", "true").csv(os.path.join(folder, "price_bars.csv"))
    parquet.price_bars.write.json(os.path.join(folder, "price_bars.json"))
    for fmt in ("csv", "json"):
        got = ingest.market_prices(LandedTables(spark, folder, fmt).price_bars)
        assert got.exceptAll(expected).count() == 0 and expected.exceptAll(got).count() == 0, fmt
    # Without a format, each table is read in the first format present (CSV here).
    assert LandedTables(spark, folder).table_format("price_bars") == "csv"


def test_read_landed_never_infers_a_schema(spark):
    folder = tempfile.mkdtemp(prefix="landed-schema-")
    path = os.path.join(folder, "universe.csv")
    spark.createDataFrame([("7", "Seven", "2024-01-02")], "ticker STRING, fallback_name STRING, added_on STRING").write.option(
        "header", "true"
    ).csv(path)
    df = read_landed(spark, path, "universe", "csv")
    assert [(f.name, f.dataType.simpleString()) for f in df.schema.fields] == [
        ("ticker", "string"),
        ("fallback_name", "string"),
        ("added_on", "date"),
    ]
    assert df.collect()[0].added_on == date(2024, 1, 2)


def test_vendor_batches_normalise_and_union(spark):
    # Two made-up vendor downloads of one ticker each, as a client library returns them.
    first = spark.createDataFrame(
        [("2024-01-02 16:00:00-05:00", 1.0, 2.0, 0.5, 1.5, 1.4, 10), ("2024-01-03 00:00:00", 1.5, 2.5, 1.0, float("nan"), 2.0, 11)],
        "`Date` STRING, `Open` DOUBLE, `High` DOUBLE, `Low` DOUBLE, `Close` DOUBLE, `Adj Close` DOUBLE, `Volume` BIGINT",
    )
    second = spark.createDataFrame(
        [("2024-01-02T00:00:00Z", 5.0, 6.0, 4.0, 5.5)],
        "`Date` STRING, `Open` DOUBLE, `High` DOUBLE, `Low` DOUBLE, `Close` DOUBLE",
    )
    batches = [
        ingest.tag_ticker(ingest.normalize_dates(ingest.normalize_columns(b)), t)
        for b, t in ((first, "AAA"), (second, "BBB"))
    ]
    assert "adj_close" in ingest.normalize_columns(first).columns
    bars = ingest.select_ohlcv(ingest.union_batches(batches))
    assert bars.columns == ["date", "ticker", "open", "high", "low", "close", "volume"]
    rows = {(r.ticker, r.date): r for r in bars.collect()}
    assert rows[("AAA", date(2024, 1, 2))].close == 1.5
    assert rows[("AAA", date(2024, 1, 3))].close is None
    assert rows[("BBB", date(2024, 1, 2))].volume is None
    assert not any(isinstance(r.close, float) and math.isnan(r.close) for r in rows.values())


def test_trading_day_ignores_clock_and_offset(spark):
    texts = [
        "2024-01-02",
        "2024-01-02 00:00:00",
        "2024-01-02 23:30:00-05:00",
        "2024-01-02 16:00:00-04:00",
        "2024-01-02T00:00:00Z",
        "2024-02-30",
        "24-01-02",
        "garbage",
        None,
    ]
    df = spark.createDataFrame([(t,) for t in texts], "date STRING")
    got = [r.date for r in ingest.normalize_dates(df).collect()]
    assert got == [date(2024, 1, 2)] * 5 + [None] * 4


def test_profile_payloads_flatten_by_json_type(spark):
    from tickerframe.operators.ingest import parse_profiles

    # Made-up vendor payloads: escaped text, numbers of several JSON types, a quoted
    # number, explicit nulls, absent keys, an empty object, a cut-off object and an array.
    payloads = [
        '{"longName": "\\u00c9toile SA", "sector": "Tech", "marketCap": 1.2E9}',
        '{"longName": null, "marketCap": "123"}',
        '{"sector": null, "marketCap": 42}',
        '{"marketCap": true, "industry": "Mills"}',
        '{"marketCap": 1234567.9, "country": "Norlund", "exchange": "XNM"}',
        "{}",
        '{"longName": "Cut',
        "[1, 2]",
    ]
    profiles = spark.createDataFrame(
        [(i, "A", payload) for i, payload in enumerate(payloads)], "fetch_id BIGINT, ticker STRING, payload STRING"
    ).withColumn("fetched_at", F.current_timestamp())
    universe = spark.createDataFrame([("A", "Fallback", None)], "ticker STRING, fallback_name STRING, added_on DATE")
    got = {r.fetch_id: r for r in parse_profiles(profiles, universe).collect()}
    assert [got[i].valid for i in range(8)] == [True] * 6 + [False, False]
    assert [got[i].company_name for i in range(8)] == ["Étoile SA", None, "Fallback", "Fallback", "Fallback", "Fallback", None, None]
    assert [got[i].market_cap for i in range(8)] == [1200000000, None, 42, None, 1234567, None, None, None]
    assert (got[0].sector, got[2].sector, got[3].industry) == ("Tech", None, "Mills")
    assert (got[4].country, got[4].exchange) == ("Norlund", "XNM")


def test_command_line_runs_a_job(spark):
    from tickerframe.__main__ import main, named_jobs

    assert {"mart_build", "kpi_panel", "daily_price_load"} <= set(named_jobs())
    out = os.path.join(tempfile.mkdtemp(prefix="cli-"), "kpis")
    assert main(["kpi_panel", data_dir("sf0.001"), out]) == 0
    assert spark.read.parquet(out).columns[:2] == ["ticker", "range"]


def test_jobs_run_over_a_csv_landing(spark):
    from tickerframe.plans import metrics

    base = data_dir("sf0.001")
    parquet = LandedTables(spark, base)
    folder = tempfile.mkdtemp(prefix="csv-landing-")
    for name in ("price_bars", "profiles", "fetch_log", "load_runs", "universe"):
        # CSV keeps empty strings apart from NULLs only when told to quote them.
        parquet.table(name).write.option("header", "true").option("emptyValue", "\"\"").csv(
            os.path.join(folder, f"{name}.csv")
        )
    got, expected = metrics.mart_build(spark, folder), metrics.mart_build(spark, base)
    assert got.exceptAll(expected).count() == 0 and expected.exceptAll(got).count() == 0
