"""Vendor files, adjusted bars, profile history and momentum ranks on small made-up rows."""

from __future__ import annotations

import datetime as dt
import os

import pytest

from tickerframe import schemas
from tickerframe.operators import momentum, profiles, vendor
from tickerframe.plans import loads


def at(hour: int) -> dt.datetime:
    return dt.datetime(2026, 1, 5, hour)


# Made-up exports: a shuffled layout with a second header line, a corrected copy, and an error page.
FILES = [
    (
        1,
        "AA",
        at(1),
        "Close,Stock Splits,Date,Volume,Close,Open\n,AA,,AA,AA,AA\n10.5,0.0,2024-01-02,1200.7,99,\n"
        "1e1,2.0,2024-01-03 00:00:00-05:00,,99,NaN\nbroken,0,2024-02-30,1,1,1\ninf,0,2024-01-04",
    ),
    (2, "AA", at(2), "Date,Close\r\n2024-01-02,11\r\n2024-01-05,-3\r\n"),
    (2, "AA", at(2), "Date,Close\r\n2024-01-02,11\r\n2024-01-05,-3\r\n"),
    (3, "BB", at(1), "<html>Too Many Requests</html>"),
    (4, "BB", at(1), ""),
    (5, "CC", at(1), "Date,Open\n2024-01-02,5"),
]


def landing(spark, folder, files) -> str:
    spark.createDataFrame(files, schemas.VENDOR_FILES).write.parquet(os.path.join(folder, "vendor_files.parquet"))
    return str(folder)


def test_vendor_bars_find_columns_by_name_and_keep_the_first_landed(spark):
    files = spark.createDataFrame(FILES, schemas.VENDOR_FILES)
    bars = {r.date.day: r for r in vendor.vendor_bars(files).collect()}
    assert sorted(bars) == [2, 3, 4, 5]
    assert (bars[2].close, bars[2].open, bars[2].volume, bars[2].high) == (10.5, None, 1200, None)
    assert (bars[3].close, bars[3].open, bars[3].stock_splits) == (10.0, None, 2.0)
    assert (bars[4].close, bars[4].volume) == (None, None)
    assert bars[5].close == -3.0
    assert sorted(map(tuple, vendor.rejected_files(files).collect())) == [(3, "BB"), (4, "BB"), (5, "CC")]


def test_column_places_are_found_once_per_file_not_per_line(spark):
    bars = vendor.vendor_bars(spark.createDataFrame(FILES, schemas.VENDOR_FILES))
    plan = bars._jdf.queryExecution().executedPlan().toString()
    of_lines, of_files = plan.split("Generate posexplode", 1)
    assert "array_position" not in of_lines and "array_position" in of_files


def test_vendor_files_without_text_or_ticker_and_with_short_lines(spark):
    # Made-up exports.
    rows = [
        (1, "AA", at(1), None),
        (2, None, at(1), "open,date,close,volume\n1,2024-01-02\n\n2,2024-01-03,3,4,5\n,,,"),
        (None, None, None, "date,close\n2024-01-03,7"),
    ]
    bars = vendor.vendor_bars(spark.createDataFrame(rows, schemas.VENDOR_FILES)).orderBy("date").collect()
    assert [(b.date.day, b.ticker, b.open, b.close, b.volume) for b in bars] == [(2, None, 1.0, None, None), (3, None, None, 7.0, None)]


def test_publishing_without_a_bar_keeps_the_previous_bars(spark, tmp_path):
    target, rejects = str(tmp_path / "bars"), str(tmp_path / "rejects")
    full = landing(spark, tmp_path / "full", FILES)
    assert loads.publish_vendor_bars(spark, full, target, rejects) == 4
    assert spark.read.parquet(rejects).count() == 3
    pages_only = landing(spark, tmp_path / "pages", FILES[3:4])
    assert loads.publish_vendor_bars(spark, pages_only, target, rejects) == 0
    assert spark.read.parquet(target).count() == 4
    assert spark.read.parquet(rejects).count() == 1


def test_splits_and_dividends_are_taken_out_of_earlier_prices(spark):
    days = [dt.date(2024, 1, d) for d in (2, 3, 4)]
    rows = [
        (days[0], "AA", 100.0, 100.0, 100.0, 100.0, 10, 0.0, 0.0),
        (days[1], "AA", 50.0, 50.0, 50.0, 50.0, 20, 0.0, 2.0),
        (days[2], "AA", 45.0, 45.0, 45.0, 45.0, 20, 5.0, 0.0),
    ]
    columns = "date DATE, ticker STRING, open DOUBLE, high DOUBLE, low DOUBLE, close DOUBLE, volume BIGINT, "
    traded = spark.createDataFrame(rows, columns + "dividends DOUBLE, stock_splits DOUBLE")
    first, split, paid = vendor.adjusted_bars(traded).orderBy("date").collect()
    assert [first.close, split.close, paid.close] == pytest.approx([45.0, 45.0, 45.0])
    assert [first.volume, split.volume] == [20.0, 20.0]
    assert (first.price_return, split.price_return, split.total_return, paid.total_return) == (None, 0.0, 0.0, 0.0)
    assert paid.price_return == pytest.approx(-0.1)


def test_a_profile_that_changes_back_starts_a_new_version(spark):
    sectors = ["Energy", "Energy", None, None, "Energy"]
    rows = [(i, "AA", at(i), True, "A", sector, None, None, "US", "X") for i, sector in enumerate(sectors)]
    rows += [rows[1], (9, "AA", at(2), False, None, None, None, None, None, None), (10, "ZZ", *rows[0][2:])]
    schema = (
        "fetch_id BIGINT, ticker STRING, fetched_at TIMESTAMP, valid BOOLEAN, company_name STRING, sector STRING, "
        "industry STRING, market_cap BIGINT, country STRING, exchange STRING"
    )
    universe = spark.createDataFrame([("AA",)], "ticker STRING")
    versions = profiles.profile_versions(spark.createDataFrame(rows, schema), universe).orderBy("version").collect()
    assert [(v.version, v.sector, v.downloads) for v in versions] == [(1, "Energy", 2), (2, None, 2), (3, "Energy", 1)]
    assert [v.valid_to for v in versions] == [versions[1].valid_from, versions[2].valid_from, None]


def test_ranks_run_through_a_month_across_steps_and_ties(spark):
    month = dt.date(2024, 1, 1)
    scores = [("D", 1.0), ("C", 1.0), ("B", 0.9994), ("A", 1.0004), ("E", 3.0), ("F", 0.2)]
    rows = spark.createDataFrame([(month, t, s) for t, s in scores], "month DATE, ticker STRING, score DOUBLE")
    ranked = momentum.with_rank(rows).orderBy("rank").collect()
    assert [r.ticker for r in ranked] == ["F", "B", "C", "D", "A", "E"]
    assert [r["rank"] for r in ranked] == [1, 2, 3, 4, 5, 6] and {r.ranked for r in ranked} == {6}
