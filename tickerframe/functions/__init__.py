"""Column expressions shared by the operators."""

from tickerframe.functions.columns import (
    annualise,
    nan_to_null,
    positive_or_null,
    trading_day,
    valid_trading_day,
)
from tickerframe.functions.profile import profile_fields

__all__ = [
    "annualise",
    "nan_to_null",
    "positive_or_null",
    "profile_fields",
    "trading_day",
    "valid_trading_day",
]
