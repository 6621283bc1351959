"""Order-insensitive comparison of a Spark result with a DuckDB result."""

from __future__ import annotations

import datetime as dt
import math

import numpy as np
import pandas as pd


def _norm(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, (np.floating,)):
        return None if np.isnan(v) else float(v)
    if isinstance(v, (np.integer,)):
        return int(v)
    if isinstance(v, (np.bool_,)):
        return bool(v)
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime().replace(tzinfo=None)
    if isinstance(v, dt.date) and not isinstance(v, dt.datetime):
        return dt.datetime(v.year, v.month, v.day)
    if isinstance(v, np.ndarray):
        return tuple(_norm(x) for x in v.tolist())
    if isinstance(v, list):
        return tuple(_norm(x) for x in v)
    return v


def _close(a, b, rel=1e-6, abs_=1e-6):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, rel, abs_) for x, y in zip(a, b))
    if isinstance(a, bool) or isinstance(b, bool):
        return bool(a) == bool(b)
    if isinstance(a, (int, float)) and isinstance(b, (int, float)):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_)
    if hasattr(a, "isoformat") and hasattr(b, "isoformat"):
        return str(a)[:19] == str(b)[:19]
    return a == b


def _sort_key(row):
    out = []
    for v in row:
        if v is None:
            out.append((0, ""))
        elif isinstance(v, float):
            out.append((1, f"{round(v, 6):+.6e}"))
        else:
            out.append((1, str(v)))
    return out


def assert_frames_match(spark_df, duck_df: pd.DataFrame, columns=None, key=None, rel=1e-6):
    got = spark_df.toPandas()
    cols = columns or list(duck_df.columns)
    missing = [c for c in cols if c not in got.columns]
    assert not missing, f"missing columns {missing}; have {list(got.columns)}"
    g_rows = [tuple(_norm(v) for v in r) for r in got[cols].itertuples(index=False, name=None)]
    d_rows = [tuple(_norm(v) for v in r) for r in duck_df[cols].itertuples(index=False, name=None)]
    assert len(g_rows) == len(d_rows), f"row count {len(g_rows)} != {len(d_rows)}"
    if key:
        idx = [cols.index(k) for k in key]
        g_rows.sort(key=lambda r: _sort_key([r[i] for i in idx]))
        d_rows.sort(key=lambda r: _sort_key([r[i] for i in idx]))
    else:
        g_rows.sort(key=_sort_key)
        d_rows.sort(key=_sort_key)
    bad = []
    for a, b in zip(g_rows, d_rows):
        if not all(_close(x, y, rel) for x, y in zip(a, b)):
            bad.append((a, b))
    assert not bad, f"{len(bad)} rows differ, first: spark={bad[0][0]} duck={bad[0][1]}"
