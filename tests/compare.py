"""Comparing a Spark result with a reference result, order-free and float-tolerant."""

from __future__ import annotations

import datetime as dt
import math

import pandas as pd


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else v
    if isinstance(v, pd.Timestamp):
        return v.date() if v == v.normalize() else v.to_pydatetime()
    if isinstance(v, dt.datetime) and v == dt.datetime(v.year, v.month, v.day):
        return v.date()
    if hasattr(v, "item"):
        return _norm(v.item())
    return v


def _key(row):
    out = []
    for v in row:
        if v is None:
            out.append((0, ""))
        elif isinstance(v, float):
            out.append((1, f"{v:.6e}"))
        else:
            out.append((2, str(v)))
    return out


def rows_of(pdf: pd.DataFrame, cols: list[str]) -> list[tuple]:
    sub = pdf[cols].astype(object).where(pdf[cols].notna(), None)
    return sorted((tuple(_norm(v) for v in r) for r in sub.itertuples(index=False)), key=_key)


def assert_same_rows(spark_df, ref: pd.DataFrame, rel: float = 1e-9, cols=None) -> None:
    """Assert equal multisets of rows over ``cols`` (default: the Spark columns)."""
    got = spark_df.toPandas()
    cols = list(cols or got.columns)
    missing = [c for c in cols if c not in ref.columns]
    assert not missing, f"reference lacks columns {missing}"
    a, b = rows_of(got, cols), rows_of(ref, cols)
    assert len(a) == len(b), f"row counts differ: spark {len(a)} vs reference {len(b)}"
    for i, (ra, rb) in enumerate(zip(a, b)):
        for c, x, y in zip(cols, ra, rb):
            if isinstance(x, float) or isinstance(y, float):
                assert x is not None and y is not None or x is y, f"row {i} {c}: {x} vs {y}"
                if x is not None:
                    assert math.isclose(x, y, rel_tol=rel, abs_tol=1e-12), f"row {i} {c}: {x} vs {y}"
            else:
                assert x == y, f"row {i} {c}: {x!r} vs {y!r}"
