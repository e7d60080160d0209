"""Compare a Spark result with a DuckDB statement over the same tables."""

from __future__ import annotations

import glob
import os

import datetime

import duckdb
import pandas as pd


def _scalar(v):
    if isinstance(v, float):
        if v != v:
            return None
        return int(v) if v.is_integer() else round(v, 6)
    if isinstance(v, datetime.datetime):
        return pd.Timestamp(v).value // 1000
    if isinstance(v, datetime.date):
        return pd.Timestamp(v).value // 1000
    if hasattr(v, "__len__") and not isinstance(v, str):
        return tuple(_scalar(x) for x in v)
    return v


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for path in glob.glob(os.path.join(data_dir, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(df: pd.DataFrame) -> pd.DataFrame:
    out = df.copy()
    for c in out.columns:
        s = out[c]
        if isinstance(s.dtype, pd.DatetimeTZDtype):
            s = s.dt.tz_convert("UTC").dt.tz_localize(None)
        if pd.api.types.is_datetime64_any_dtype(s):
            out[c] = s.astype("datetime64[us]").astype("int64").where(s.notna(), None).astype("object")
        else:
            out[c] = s.astype("object").map(lambda v: None if v is None or (not hasattr(v, "__len__") and pd.isna(v)) else _scalar(v))
    return out


def assert_same(got: pd.DataFrame, expected: pd.DataFrame) -> None:
    assert list(got.columns) == list(expected.columns), (list(got.columns), list(expected.columns))
    g = _norm(got)
    e = _norm(expected)
    assert len(g) == len(e), f"{len(g)} rows, expected {len(e)}"
    if len(g) == 0:
        return
    key = lambda df: df.astype(str).apply(lambda r: "\x1f".join(r), axis=1)
    gs = g.assign(_k=key(g)).sort_values("_k").drop(columns="_k").reset_index(drop=True)
    es = e.assign(_k=key(e)).sort_values("_k").drop(columns="_k").reset_index(drop=True)
    diff = (gs.astype(str) != es.astype(str)).any(axis=1)
    if diff.any():
        i = diff.idxmax()
        raise AssertionError(f"{int(diff.sum())} rows differ; first:\n got {gs.iloc[i].to_dict()}\n exp {es.iloc[i].to_dict()}")


def check_query(spark, fn, sql: str, data_dir: str) -> None:
    got = fn(spark, data_dir).toPandas()
    expected = duck(data_dir).execute(sql).df()
    assert_same(got, expected)
