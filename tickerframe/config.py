"""Default constants of the analytics.

The values below are the conventions the dashboard and the mart use.
"""

from __future__ import annotations

# Yearly risk-free rate and trading periods per year used for Sharpe ratios and
# for annualising volatility.
RISK_FREE_RATE = 0.04
PERIODS_PER_YEAR = 252

# Trailing frames, in bars, of the full-history mart metrics.
VOLATILITY_WINDOW = 252
SHARPE_WINDOW = 30

# Dashboard lookback ranges: label and length in calendar days.
LOOKBACK_RANGES = (
    ("1M", 30),
    ("6M", 180),
    ("1Y", 365),
    ("3Y", 1095),
    ("5Y", 1825),
)

# Period rolling volatility: trailing valid returns and the minimum count shown.
PERIOD_VOL_WINDOW = 30
PERIOD_VOL_MIN_PERIODS = 5

# Period CAGR floors the span at this many years.
MIN_CAGR_YEARS = 0.01

# Days per year used by every CAGR.
DAYS_PER_YEAR = 365
