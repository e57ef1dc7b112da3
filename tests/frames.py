"""Order-free comparison of query results with expected rows."""

from __future__ import annotations

import datetime
import math

import numpy as np
import pandas as pd


def _plain(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, (np.ndarray, list, tuple)):
        return tuple(_plain(x) for x in v)
    if isinstance(v, (pd.Timestamp, np.datetime64, datetime.datetime, datetime.date)):
        t = pd.Timestamp(v)
        if t.tzinfo is not None:
            t = t.tz_convert("UTC").tz_localize(None)
        return t.strftime("%Y-%m-%d %H:%M:%S.%f")
    if isinstance(v, np.generic):
        return v.item()
    return v


def rows(df: pd.DataFrame) -> list[tuple]:
    return [tuple(_plain(v) for v in r) for r in df.astype(object).itertuples(index=False, name=None)]


def _equal(a, b) -> bool:
    if isinstance(a, float) or isinstance(b, float):
        if a is None or b is None:
            return a is b
        return math.isclose(float(a), float(b), rel_tol=1e-12, abs_tol=1e-12)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_equal(x, y) for x, y in zip(a, b))
    return a == b


def assert_same_rows(got: pd.DataFrame, expected: pd.DataFrame, ordered: bool = False) -> None:
    assert list(got.columns) == list(expected.columns), (list(got.columns), list(expected.columns))
    g, e = rows(got), rows(expected)
    assert len(g) == len(e), f"{len(g)} rows, expected {len(e)}"
    if not ordered:
        g, e = sorted(g, key=repr), sorted(e, key=repr)
    for x, y in zip(g, e):
        assert len(x) == len(y) and all(_equal(u, v) for u, v in zip(x, y)), f"{x} != {y}"
