"""Order-insensitive comparison of a Spark result with a DuckDB reference query."""

from __future__ import annotations

import math
import os

import duckdb
import pandas as pd

TABLES = ["systems", "stations", "demand_train", "demand_test", "station_status"]


def duckdb_result(data_dir: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(data_dir, t + '.parquet')}')")
    return con.execute(sql).fetchdf()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else v
    if hasattr(v, "isoformat"):
        return str(pd.Timestamp(v))
    try:
        if pd.isna(v):
            return None
    except (TypeError, ValueError):
        pass
    if hasattr(v, "item"):
        return v.item()
    return v


def _key(row):
    out = []
    for v in row:
        if v is None:
            out.append((0, ""))
        elif isinstance(v, bool):
            out.append((1, str(int(v))))
        elif isinstance(v, int):
            out.append((1, str(v)))
        elif isinstance(v, float):
            out.append((1, str(int(v)) if v.is_integer() and abs(v) < 1e15 else f"{v:.6g}"))
        else:
            out.append((2, str(v)))
    return out


def rows_of(df: pd.DataFrame) -> list[tuple]:
    return [tuple(_norm(v) for v in r) for r in df.itertuples(index=False, name=None)]


def assert_same_rows(spark_df, expected: pd.DataFrame, rel: float = 1e-7, abs_tol: float = 1e-9) -> None:
    got = spark_df.toPandas()
    assert list(got.columns) == list(expected.columns), (list(got.columns), list(expected.columns))
    a = sorted(rows_of(got), key=_key)
    b = sorted(rows_of(expected), key=_key)
    assert len(a) == len(b), f"{len(a)} rows, expected {len(b)}"
    for ra, rb in zip(a, b):
        for x, y in zip(ra, rb):
            if x is None or y is None:
                assert x is None and y is None, (ra, rb)
            elif isinstance(x, (int, float)) and isinstance(y, (int, float)) and not isinstance(x, bool):
                assert math.isclose(float(x), float(y), rel_tol=rel, abs_tol=abs_tol), (ra, rb)
            else:
                assert str(x) == str(y), (ra, rb)
