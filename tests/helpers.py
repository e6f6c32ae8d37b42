"""Comparison helpers for tests: rows of two result tables equal up to order and float noise."""

from __future__ import annotations

import datetime

import numpy as np
import pandas as pd


def _norm(df: pd.DataFrame) -> pd.DataFrame:
    df = df.copy()
    for c in df.columns:
        df[c] = df[c].map(lambda v: tuple(v) if isinstance(v, (list, np.ndarray)) else
                          (pd.Timestamp(v) if isinstance(v, (datetime.date, datetime.datetime, pd.Timestamp)) else v))
    return df


def frame_diff(a: pd.DataFrame, b: pd.DataFrame, rtol: float = 1e-9, atol: float = 1e-6) -> str | None:
    """None when both frames hold the same rows (any order), else a short description."""
    if list(a.columns) != list(b.columns):
        return f"columns {list(a.columns)} != {list(b.columns)}"
    if len(a) != len(b):
        return f"row count {len(a)} != {len(b)}"
    a, b = _norm(a), _norm(b)
    for c in a.columns:
        if (a[c].dtype.kind == "f") != (b[c].dtype.kind == "f"):
            a[c], b[c] = a[c].astype(float), b[c].astype(float)

    def integral(s: pd.Series) -> bool:
        v = s.dropna().to_numpy(dtype=float)
        return bool(np.all(v == np.round(v)))

    key = [c for c in a.columns
           if (a[c].dtype.kind != "f" and b[c].dtype.kind != "f") or (integral(a[c]) and integral(b[c]))]
    if key:
        a = a.sort_values(key, kind="mergesort", na_position="first").reset_index(drop=True)
        b = b.sort_values(key, kind="mergesort", na_position="first").reset_index(drop=True)
    for c in a.columns:
        x, y = a[c], b[c]
        if x.dtype.kind == "f" or y.dtype.kind == "f":
            xv, yv = x.astype(float).to_numpy(), y.astype(float).to_numpy()
            ok = np.isclose(xv, yv, rtol=rtol, atol=atol, equal_nan=True)
            if not ok.all():
                return f"column {c}: {xv[~ok][:3]} != {yv[~ok][:3]}"
        else:
            xs = [str(v) for v in x.astype(object).where(x.notna(), None)]
            ys = [str(v) for v in y.astype(object).where(y.notna(), None)]
            bad = [i for i, (p, q) in enumerate(zip(xs, ys)) if p != q]
            if bad:
                return f"column {c}: {[xs[i] for i in bad[:3]]} != {[ys[i] for i in bad[:3]]}"
    return None
