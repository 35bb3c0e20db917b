"""Properties of the jobs: approximate quantiles against a brute force, plan shape, invariances."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from conftest import data_dir
from tickerframe.operators import ingest, mart, series
from tickerframe.plans import checks, metrics, periods, tables


def test_approx_quantiles_against_sorted_returns(spark):
    base = data_dir("sf0.01")
    got = periods.approx_sector_return_quantiles(spark, base).toPandas()
    rows = (
        tables.mart(spark, base)
        .where(F.col("daily_return").isNotNull())
        .drop("sector")
        .join(tables.metadata(spark, base).select("ticker", "sector").where(F.col("sector").isNotNull()), "ticker")
        .select("sector", F.year("date").alias("year"), "daily_return")
        .toPandas()
    )
    groups = {k: sorted(g["daily_return"]) for k, g in rows.groupby(["sector", "year"])}
    assert len(got) == len(groups)
    for rec in got.itertuples():
        values = groups[(rec.sector, rec.year)]
        n = len(values)
        assert rec.n == n
        assert rec.p05 <= rec.p50 <= rec.p95
        for p, q in ((0.05, rec.p05), (0.5, rec.p50), (0.95, rec.p95)):
            assert q in values
            lo = values.index(q)
            hi = n - 1 - values[::-1].index(q)
            # Some position holding the value lies within 0.01 * n of p * n.
            assert lo - 0.01 * n - 1 <= p * n <= hi + 0.01 * n + 1


def test_violation_rows_match_suite_counts(spark):
    base = data_dir("odd")
    counts = {(r.relation, r.column_name, r.check_name): r.failures for r in checks.data_quality_suite(spark, base).collect()}
    rows = checks.data_quality_violations(spark, base).groupBy("relation", "column_name", "check_name").count()
    found = {(r.relation, r.column_name, r.check_name): r["count"] for r in rows.collect()}
    assert len(counts) == 19
    assert {k: v for k, v in counts.items() if v} == found


def test_checks_catch_planted_defects(spark):
    from tickerframe.operators import quality

    prices = spark.createDataFrame(
        [("2024-01-02", "A"), ("2024-01-02", "A"), (None, "B"), ("2024-01-03", None)], "date STRING, ticker STRING"
    )
    meta = spark.createDataFrame([("A",), ("A",)], "ticker STRING")
    assert quality.check_not_null(prices, "date").count() == 1
    assert quality.check_not_null(prices, "ticker").count() == 1
    assert quality.check_unique(prices, ["date", "ticker"]).count() == 2
    assert quality.check_unique(meta, "ticker").count() == 2
    assert [r.ticker for r in quality.check_relationships(prices, meta, "ticker").collect()] == ["B"]
    m = spark.createDataFrame([(1.5,), (-2.0,), (None,), (0.0,)], "drawdown DOUBLE")
    assert sorted(r.drawdown for r in quality.check_thresholds(m, "drawdown", -1.0, 0.0).collect()) == [-2.0, 1.5]


def test_mart_ignores_row_order_and_partitioning(spark):
    base = data_dir("sf0.01")
    raw = tables.landed(spark, base).price_bars
    meta = tables.metadata(spark, base)
    a = mart.build_mart(ingest.market_prices(raw), meta)
    b = mart.build_mart(ingest.market_prices(raw.repartition(7).orderBy(F.rand(3))), meta)
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_scaling_prices_keeps_returns(spark):
    base = data_dir("sf0.01")
    bars = tables.bars(spark, base)
    scaled = bars.withColumn("close", F.col("close") * 3.0)
    r1 = series.daily_returns(bars).select("ticker", "date", F.col("daily_return").alias("a"))
    r2 = series.daily_returns(scaled).select("ticker", "date", F.col("daily_return").alias("b"))
    joined = r1.join(r2, ["ticker", "date"]).collect()
    assert len(joined) == bars.count()
    for row in joined:
        assert (row.a is None) == (row.b is None)
        if row.a is not None:
            assert math.isclose(row.a, row.b, rel_tol=1e-9, abs_tol=1e-12)


def test_wealth_drawdown_in_unit_interval(spark):
    df = metrics.wealth_drawdown(spark, data_dir("sf0.01"))
    bad = df.where(F.col("drawdown").isNotNull() & (F.col("running_max") > -1) & ~F.col("drawdown").between(-1, 0))
    assert bad.count() == 0


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_mart_plan_shape(spark):
    base = data_dir("sf0.01")
    plan = _plan(metrics.mart_build(spark, base))
    price_exchanges = [ln for ln in plan.splitlines() if "Exchange hashpartitioning" in ln]
    # Bars: one exchange on (ticker, date) to deduplicate, one on ticker for every series;
    # metadata: one exchange on ticker. The mart side is not exchanged again for the join.
    assert len(price_exchanges) == 3, plan
    # Repeated downloads of one ticker spread over partitions by trading day before deduplication.
    assert any("hashpartitioning(ticker" in ln and ", date" in ln for ln in price_exchanges), plan
    assert "SinglePartition" not in plan
    for forbidden in ("BatchEvalPython", "ArrowEvalPython", "BroadcastNestedLoopJoin", "CartesianProduct"):
        assert forbidden not in plan


@pytest.mark.parametrize(
    "job",
    [periods.kpi_panel, periods.benchmark_comparison_series, periods.monthly_kpi_snapshots, checks.data_quality_suite],
)
def test_no_python_or_nested_loops(spark, job):
    plan = _plan(job(spark, data_dir("sf0.001")))
    for forbidden in ("BatchEvalPython", "ArrowEvalPython", "BroadcastNestedLoopJoin", "CartesianProduct"):
        assert forbidden not in plan
    # Every window and aggregate is keyed: nothing funnels rows into one task.
    if job is not checks.data_quality_suite:
        assert "SinglePartition" not in plan


def test_hot_ticker_spreads_over_dedup_partitions(spark):
    from datetime import date, datetime, timedelta

    from tickerframe import schemas

    # Made-up landing where one ticker holds most rows: 40 downloads of the same 60 days.
    days = [date(2024, 1, 1) + timedelta(days=d) for d in range(60)]
    rows = [
        (fetch, line, 1, "HOT", datetime(2026, 1, 1) + timedelta(minutes=fetch), day.isoformat(), 1.0, 1.0, 1.0, 10.0 + fetch, 1)
        for fetch in range(40)
        for line, day in enumerate(days)
    ]
    rows.append((1000, 0, 1, "COLD", datetime(2026, 1, 1), "2024-01-01", 1.0, 1.0, 1.0, 5.0, 1))
    raw = spark.createDataFrame(rows, schemas.PRICE_BARS)
    prices = ingest.market_prices(raw)
    assert prices.count() == 61
    # The first download wins every day of the hot ticker.
    assert prices.where("ticker = 'HOT'").agg(F.max("close")).first()[0] == 10.0
    # Keyed on (ticker, date), the hot ticker's rows land in several shuffle partitions.
    cleaned = ingest.clean_bars(raw).where("ticker = 'HOT'")
    spread = cleaned.repartition(8, "ticker", "date").groupBy(F.spark_partition_id()).count().count()
    assert spread > 1


def test_unstated_jobs_on_empty_landing(spark, empty_landing):
    assert periods.approx_sector_return_quantiles(spark, empty_landing).count() == 0
    assert checks.data_quality_violations(spark, empty_landing).count() == 0


@pytest.mark.parametrize(
    "job",
    [
        metrics.mart_build,
        periods.kpi_panel,
        periods.kpi_vs_benchmark,
        periods.benchmark_asof_alignment,
        periods.benchmark_comparison_series,
        periods.sector_performance,
        periods.calendar_mismatch_report,
        checks.data_quality_suite,
    ],
)
def test_price_rows_are_read_once(spark, job):
    import re

    df = job(spark, data_dir("sf0.001"))
    df.write.format("noop").mode("overwrite").save()
    df.collect()
    final = df._jdf.queryExecution().executedPlan().toString().split("Initial Plan")[0]
    bar_scans = [ln for ln in final.splitlines() if "FileScan parquet" in ln and "line_no" in ln]
    # Scans limited to the benchmark's downloads are small; every other scan of bars counts.
    wide = [ln for ln in bar_scans if not re.search(r"PushedFilters: \[[^]]*EqualTo\(ticker,", ln) or "Not(EqualTo" in ln]
    assert len(wide) == 1, "\n".join(bar_scans)


def test_slices_hold_exactly_the_rows_within_their_bounds(spark):
    from datetime import date

    from tickerframe.config import LOOKBACK_RANGES
    from tickerframe.operators import period

    rows = tables.mart_metrics(spark, data_dir("odd")).select("ticker", "date", "price", "daily_return")
    as_ofs = period.month_ends(date(2025, 6, 30), date(2026, 12, 31))

    def bounded(days: list) -> DataFrame:
        specs = [(a, label, length) for a in days for label, length in LOOKBACK_RANGES]
        bounds = spark.createDataFrame(specs, "as_of DATE, range STRING, days INT")
        return rows.join(bounds, F.expr("date BETWEEN date_sub(as_of, days) AND as_of"))

    joined = period.lookback_slices(rows, as_ofs)
    expected = bounded(as_ofs).select(joined.columns)
    assert joined.count() > 0
    assert joined.exceptAll(expected).count() == 0 and expected.exceptAll(joined).count() == 0
    one = period.lookback_slices(rows, "2026-12-31")
    expected = bounded([date(2026, 12, 31)]).select(one.columns)
    assert one.columns == ["range", *rows.columns]
    assert one.exceptAll(expected).count() == 0 and expected.exceptAll(one).count() == 0
