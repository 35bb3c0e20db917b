"""Compare a Spark result with a DuckDB result as multisets of rows.

Rows are matched after sorting on every non-floating column and then on the
floating ones; floating values must agree within a small relative tolerance,
NULL must meet NULL, and every other value must be equal.
"""

from __future__ import annotations

import datetime as dt
import math

import pandas as pd


def _norm_value(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, pd.Timestamp):
        if v.tzinfo is not None:
            v = v.tz_convert("UTC").tz_localize(None)
        return v.isoformat()
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return pd.Timestamp(v).isoformat()
    if isinstance(v, dt.date):
        return pd.Timestamp(v).isoformat()
    if hasattr(v, "item"):
        return v.item()
    return v


def _rows(df: pd.DataFrame) -> list[tuple]:
    return [tuple(_norm_value(v) for v in row) for row in df.astype(object).itertuples(index=False, name=None)]


def _is_float_col(values: list) -> bool:
    present = [v for v in values if v is not None]
    return bool(present) and all(isinstance(v, float) for v in present)


def _sort_key(row: tuple, float_cols: set[int]):
    exact = tuple((v is None, "" if v is None else str(v) if not isinstance(v, (int, float)) else v)
                  for i, v in enumerate(row) if i not in float_cols)
    approx = tuple((v is None, 0.0 if v is None else round(v, 6)) for i, v in enumerate(row) if i in float_cols)
    return exact + approx


def assert_same_rows(actual: pd.DataFrame, expected: pd.DataFrame, rel: float = 1e-9, abs_tol: float = 1e-12) -> None:
    assert list(actual.columns) == list(expected.columns), (list(actual.columns), list(expected.columns))
    a, e = _rows(actual), _rows(expected)
    assert len(a) == len(e), f"row count {len(a)} != {len(e)}"
    ncol = len(actual.columns)
    float_cols = {
        i for i in range(ncol) if _is_float_col([r[i] for r in a]) or _is_float_col([r[i] for r in e])
    }
    a.sort(key=lambda r: _sort_key(r, float_cols))
    e.sort(key=lambda r: _sort_key(r, float_cols))
    bad = []
    for ra, re_ in zip(a, e):
        for i in range(ncol):
            x, y = ra[i], re_[i]
            if x is None or y is None:
                ok = x is None and y is None
            elif i in float_cols:
                ok = math.isclose(float(x), float(y), rel_tol=rel, abs_tol=abs_tol)
            else:
                ok = x == y
            if not ok:
                bad.append((actual.columns[i], ra, re_))
                break
        if len(bad) >= 5:
            break
    assert not bad, "mismatched rows:\n" + "\n".join(f"{c}: {x}\n   vs {y}" for c, x, y in bad)
