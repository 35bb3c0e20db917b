"""tickerframe: risk and return analytics on daily price bars, as Spark DataFrame functions.

The package is layered:

* ``sources``   read landed vendor files with fixed schemas and publish tables.
* ``functions`` column expressions shared by the operators (date parsing, guards).
* ``operators`` ``DataFrame -> DataFrame`` building blocks (load, series, periods,
  benchmark comparison, sectors, data quality, load monitoring).
* ``plans``     named jobs that read a folder of landed tables and compose operators.
* ``streaming`` Structured Streaming jobs that keep published tables current.
"""

from tickerframe.config import (
    LOOKBACK_RANGES,
    PERIODS_PER_YEAR,
    RISK_FREE_RATE,
)

__all__ = ["LOOKBACK_RANGES", "PERIODS_PER_YEAR", "RISK_FREE_RATE"]
