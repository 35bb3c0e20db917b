"""Data-quality checks.

Each check returns the violating rows, so an empty result passes. The suite
runs the declared key checks of the published relations and reports one
``(relation, column_name, check_name, failures)`` row per check; all of its
counts are one Spark job, and relations derived from the same bars share their
shuffles through exchange reuse.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickerframe.functions.columns import trading_day


def check_not_null(df: DataFrame, column: str) -> DataFrame:
    """Rows whose ``column`` is NULL."""
    return df.where(F.col(column).isNull())


def check_unique(df: DataFrame, columns: str | Sequence[str]) -> DataFrame:
    """Rows whose non-NULL value of ``columns`` occurs more than once."""
    cols = [columns] if isinstance(columns, str) else list(columns)
    present = df.where(reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in cols]))
    repeated = present.groupBy(*cols).count().where(F.col("count") > 1).select(*cols)
    return present.join(repeated, cols, "left_semi")


def check_relationships(child: DataFrame, parent: DataFrame, column: str, parent_column: str | None = None) -> DataFrame:
    """Child rows with a non-NULL ``column`` that has no parent row (exact match)."""
    pc = parent_column or column
    keys = parent.select(F.col(pc).alias(column)).where(F.col(column).isNotNull()).distinct()
    return child.where(F.col(column).isNotNull()).join(keys, column, "left_anti")


def check_thresholds(df: DataFrame, column: str, low: float | None, high: float | None) -> DataFrame:
    """Rows whose non-NULL ``column`` lies outside ``[low, high]`` (a bound may be open)."""
    c = F.col(column)
    out = F.lit(False)
    if low is not None:
        out = out | (c < F.lit(low))
    if high is not None:
        out = out | (c > F.lit(high))
    return df.where(c.isNotNull() & out)


# Plausible bounds of mart values, inclusive; price must be positive.
METRIC_BOUNDS = {
    "daily_return": (-0.95, 20.0),
    "volatility": (0.0, 10.0),
    "drawdown": (-1.0, 0.0),
    "sharpe_ratio": (-50.0, 50.0),
}


def metric_threshold_violations(mart: DataFrame, bounds: dict[str, tuple[float, float]] | None = None) -> DataFrame:
    """One row per (ticker, date, metric) whose non-NULL value lies outside its bounds.

    Prices are reported when not positive. The metrics are unpivoted in one
    pass over the mart, with no shuffle.
    """
    bounds = bounds or METRIC_BOUNDS
    checks: list[Column] = [
        F.when(F.col("price") <= 0, F.struct(F.lit("price").alias("metric"), F.col("price").alias("value")))
    ]
    for metric, (low, high) in bounds.items():
        c = F.col(metric)
        checks.append(
            F.when((c < F.lit(low)) | (c > F.lit(high)), F.struct(F.lit(metric).alias("metric"), c.alias("value")))
        )
    hits = F.filter(F.array(*checks), lambda x: x.isNotNull())
    return mart.select("ticker", "date", F.explode(hits).alias("_v")).select(
        "ticker", "date", F.col("_v.metric").alias("metric"), F.col("_v.value").alias("value")
    )


def _reasons(df: DataFrame, reasons: Iterable[tuple[str, Column]], keep: Sequence[str]) -> DataFrame:
    fired = [F.when(cond, F.lit(name)) for name, cond in reasons]
    hits = F.filter(F.array(*fired), lambda x: x.isNotNull())
    return df.select(*keep, F.explode(hits).alias("reason"))


def landed_key_violations(raw: DataFrame) -> DataFrame:
    """One row per landed bar row and missing key: ``ticker`` NULL, ``date`` NULL or unreadable."""
    reasons = [
        ("ticker", F.col("ticker").isNull()),
        ("date", trading_day("date").isNull()),
    ]
    return _reasons(raw, reasons, ["fetch_id", "line_no"]).withColumnRenamed("reason", "column_name")


def landed_duplicate_keys(raw: DataFrame) -> DataFrame:
    """(ticker, trading day) keys held by more than one landed row, with row and download counts."""
    rows = raw.select("ticker", trading_day("date").alias("date"), "fetch_id").where(
        F.col("ticker").isNotNull() & F.col("date").isNotNull()
    )
    return (
        rows.groupBy("ticker", "date")
        .agg(F.count(F.lit(1)).alias("rows"), F.count_distinct("fetch_id").alias("fetches"))
        .where(F.col("rows") > 1)
    )


def orphan_tickers(bars: DataFrame, metadata: DataFrame) -> DataFrame:
    """Distinct bar tickers with no metadata row, with their bar counts."""
    counts = bars.groupBy("ticker").agg(F.count(F.lit(1)).alias("bars"))
    return check_relationships(counts, metadata, "ticker")


def price_sanity_violations(raw: DataFrame) -> DataFrame:
    """One row per landed bar row and failed sanity rule.

    Rules: ``close_nan``, ``close_not_positive``, ``high_below_low``,
    ``close_outside_range``, ``open_outside_range``, ``negative_volume``.
    Comparisons with a NULL or NaN operand never fire (Spark orders NaN above
    every number, so NaN operands are blanked first).
    """
    o, h, lo, c = (F.nanvl(F.col(x), F.lit(None).cast("double")) for x in ("open", "high", "low", "close"))
    reasons = [
        ("close_nan", F.isnan("close")),
        ("close_not_positive", c <= 0),
        ("high_below_low", h < lo),
        ("close_outside_range", (c > h) | (c < lo)),
        ("open_outside_range", (o > h) | (o < lo)),
        ("negative_volume", F.col("volume") < 0),
    ]
    return _reasons(raw, [(n, F.coalesce(cond, F.lit(False))) for n, cond in reasons], ["fetch_id", "line_no", "ticker"])


# The declared key checks of the published relations: (relation, column, check).
SERIES_RELATIONS = ("i_returns", "i_cumulative", "i_volatility", "i_drawdown", "i_sharpe")
DECLARED_CHECKS = (
    [("stg_prices", "date", "not_null"), ("stg_prices", "ticker", "not_null")]
    + [("stg_prices", "ticker", "relationships")]
    + [("stg_metadata", "ticker", "not_null"), ("stg_metadata", "ticker", "unique")]
    + [(rel, col, "not_null") for rel in SERIES_RELATIONS for col in ("date", "ticker")]
    + [("i_cagr", "ticker", "not_null"), ("i_cagr", "ticker", "unique")]
    + [("mart_prices", "date", "not_null"), ("mart_prices", "ticker", "not_null")]
)

RELATIONSHIPS = {("stg_prices", "ticker"): ("stg_metadata", "ticker")}


def _violations(relations: dict[str, DataFrame], relation: str, column: str, check: str) -> DataFrame:
    df = relations[relation]
    if check == "not_null":
        return check_not_null(df, column)
    if check == "unique":
        return check_unique(df, column)
    if check == "relationships":
        parent, parent_col = RELATIONSHIPS[(relation, column)]
        return check_relationships(df, relations[parent], column, parent_col)
    raise ValueError(f"unknown check {check}")


def quality_suite(
    relations: dict[str, DataFrame],
    checks: Sequence[tuple[str, str, str]] = DECLARED_CHECKS,
) -> DataFrame:
    """One row per declared check with its number of violating rows.

    All NULL checks of one relation are counted in a single pass over it
    (one ``count_if`` per column); unique and relationship checks count their
    violating rows. The relations share their upstream shuffles, which Spark
    runs once and reuses.
    """
    parts = []
    not_null: dict[str, list[str]] = {}
    for rel, col, chk in checks:
        if chk == "not_null":
            not_null.setdefault(rel, []).append(col)
        else:
            parts.append(
                _violations(relations, rel, col, chk)
                .agg(F.count(F.lit(1)).alias("failures"))
                .select(F.lit(rel).alias("relation"), F.lit(col).alias("column_name"), F.lit(chk).alias("check_name"), "failures")
            )
    for rel, cols in not_null.items():
        counts = relations[rel].agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in cols])
        parts.append(
            counts.unpivot([], cols, "column_name", "failures").select(
                F.lit(rel).alias("relation"), "column_name", F.lit("not_null").alias("check_name"), "failures"
            )
        )
    return reduce(DataFrame.unionByName, parts)


def quality_violations(
    relations: dict[str, DataFrame],
    checks: Sequence[tuple[str, str, str]] = DECLARED_CHECKS,
) -> DataFrame:
    """The violating rows of every check, each as JSON text beside the check's name."""
    parts = [
        _violations(relations, rel, col, chk).select(
            F.lit(rel).alias("relation"),
            F.lit(col).alias("column_name"),
            F.lit(chk).alias("check_name"),
            F.to_json(F.struct("*")).alias("row"),
        )
        for rel, col, chk in checks
    ]
    return reduce(DataFrame.unionByName, parts)
