"""Compare a Spark result with SQL stating the expected result, run by DuckDB over the same tables."""

from __future__ import annotations

import datetime
import math
import os

import duckdb
import pandas as pd

from marketframe.sources.tables import INPUT_TABLES


def duck(base: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    for name in INPUT_TABLES:
        path = os.path.join(base, f"{name}.parquet")
        if os.path.exists(path):
            files = f"{path}/*.parquet" if os.path.isdir(path) else path
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{files}')")
    return con.execute(sql).df()


def _norm(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return v
    if hasattr(v, "item"):
        try:
            return _norm(v.item())
        except (ValueError, TypeError):
            pass
    if isinstance(v, (pd.Timestamp, datetime.datetime, datetime.date)):
        return pd.Timestamp(v)
    if isinstance(v, bool):
        return v
    if isinstance(v, int):
        return float(v)
    return v


def _rows(pdf: pd.DataFrame, columns):
    out = []
    for rec in pdf[list(columns)].itertuples(index=False, name=None):
        out.append(tuple(_norm(v) for v in rec))
    return out


def _key(row):
    return tuple((v is None, type(v).__name__, round(v, 6) if isinstance(v, float) else v) for v in row)


def assert_same(spark_df, expected: pd.DataFrame, rel=1e-9, abs_=1e-9):
    got = spark_df.toPandas()
    assert list(got.columns) == list(expected.columns), (list(got.columns), list(expected.columns))
    a = sorted(_rows(got, got.columns), key=_key)
    b = sorted(_rows(expected, expected.columns), key=_key)
    assert len(a) == len(b), f"row count {len(a)} != {len(b)}"
    for ra, rb in zip(a, b):
        for va, vb, name in zip(ra, rb, got.columns):
            if isinstance(va, float) or isinstance(vb, float):
                assert va is not None and vb is not None or va is vb, (name, ra, rb)
                if va is not None:
                    assert math.isclose(float(va), float(vb), rel_tol=rel, abs_tol=abs_), (name, ra, rb)
            else:
                assert va == vb, (name, ra, rb)
