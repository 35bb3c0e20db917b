"""Scalar column expressions. All of them run inside Spark's generated code."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

_DATE_PREFIX = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}"
_DECIMAL = r"^\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$"


def trading_day(date_text: str | Column) -> Column:
    """Trading day of a vendor date text.

    The calendar date written in the first ten characters (``YYYY-MM-DD``) is the
    local trading day; a time of day, ``T``, ``Z`` or UTC offset after it never
    shifts the day. NULL when the text is NULL or those characters are not a
    valid date.
    """
    text = F.col(date_text) if isinstance(date_text, str) else date_text
    return F.when(text.rlike(_DATE_PREFIX), F.substring(text, 1, 10).try_cast("date"))


def valid_trading_day(date_text: str | Column) -> Column:
    """True when the vendor date text yields a trading day."""
    return trading_day(date_text).isNotNull()


def nan_to_null(col: str | Column) -> Column:
    """Replace a floating NaN with NULL; Spark orders NaN above every number."""
    c = F.col(col) if isinstance(col, str) else col
    return F.nanvl(c, F.lit(None).cast("double"))


def positive_or_null(col: str | Column) -> Column:
    """The value when it is a positive number, else NULL."""
    c = F.col(col) if isinstance(col, str) else col
    return F.when(c > 0, c)


def annualise(col: Column, periods: int) -> Column:
    """Scale a per-period statistic by the square root of periods per year."""
    return col * F.lit(math.sqrt(periods))


def finite_number(text: str | Column) -> Column:
    """The finite decimal number that a text holds, as DOUBLE; NULL for any other text."""
    t = F.col(text) if isinstance(text, str) else text
    value = F.when(t.rlike(_DECIMAL), t.try_cast("double"))
    return F.when(F.abs(value) < F.lit(math.inf), value)


def whole_number(text: str | Column) -> Column:
    """The number that a text holds without its fraction, as BIGINT (``1200.0`` and ``1.2E3`` give 1200)."""
    t = F.col(text) if isinstance(text, str) else text
    value = finite_number(t)
    return F.coalesce(t.try_cast("bigint"), F.when(F.abs(value) < F.lit(9.2e18), value.cast("bigint")))
