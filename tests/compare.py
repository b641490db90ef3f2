"""Comparing a Spark result with a DuckDB statement over the same tables."""

from __future__ import annotations

import os

import duckdb
import numpy as np
import pandas as pd

LANDED = ("bar_feed", "vn_quotes_raw", "kline_payloads", "macro_series", "instruments", "watchlist", "model_scores")


def duckdb_result(tables_dir: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    for name in LANDED:
        path = os.path.join(tables_dir, f"{name}.parquet")
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).df()


def _normalise(df: pd.DataFrame) -> pd.DataFrame:
    out = df.copy()
    for c in out.columns:
        s = out[c]
        if pd.api.types.is_datetime64_any_dtype(s):
            out[c] = pd.to_datetime(s).astype("datetime64[us]")
        elif pd.api.types.is_bool_dtype(s) or s.dtype == object and s.dropna().map(type).eq(bool).all() and len(s.dropna()):
            out[c] = s.astype("boolean")
        elif pd.api.types.is_numeric_dtype(s):
            out[c] = s.astype("float64") + 0.0
    return out


def sort_rows(df: pd.DataFrame) -> pd.DataFrame:
    df = _normalise(df)
    floats = [c for c in df.columns if pd.api.types.is_float_dtype(df[c])]
    exact = [c for c in df.columns if c not in floats]
    keys = exact + floats
    return df.sort_values(keys, na_position="first", kind="mergesort").reset_index(drop=True)


def assert_same(actual: pd.DataFrame, expected: pd.DataFrame, rtol: float = 1e-9, atol: float = 1e-9) -> None:
    assert list(actual.columns) == list(expected.columns), (list(actual.columns), list(expected.columns))
    assert len(actual) == len(expected), f"{len(actual)} rows, expected {len(expected)}"
    a, e = sort_rows(actual), sort_rows(expected)
    for c in a.columns:
        x, y = a[c], e[c]
        if pd.api.types.is_float_dtype(x):
            xv, yv = x.to_numpy(dtype="float64"), y.to_numpy(dtype="float64")
            both_nan = np.isnan(xv) & np.isnan(yv)
            close = np.isclose(xv, yv, rtol=rtol, atol=atol) | both_nan
            bad = np.where(~close)[0]
            assert len(bad) == 0, f"column {c}: {len(bad)} rows differ, first {a.iloc[bad[0]].to_dict()} vs {e.iloc[bad[0]].to_dict()}"
        else:
            xs = x.astype(object).where(x.notna(), None).tolist()
            ys = y.astype(object).where(y.notna(), None).tolist()
            bad = [i for i, (p, q) in enumerate(zip(xs, ys)) if p != q]
            assert not bad, f"column {c}: {len(bad)} rows differ, first {xs[bad[0]]!r} vs {ys[bad[0]]!r}"
