"""Order-insensitive comparison of a Spark result with a DuckDB query result."""

from __future__ import annotations

import math

import pandas as pd


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, 9)
    if hasattr(v, "isoformat"):
        return v.isoformat()[:10] if not hasattr(v, "hour") or (v.hour, v.minute, v.second) == (0, 0, 0) else v.isoformat()
    if isinstance(v, (bool,)):
        return bool(v)
    try:
        import numpy as np

        if isinstance(v, np.generic):
            return _norm(v.item())
    except ImportError:
        pass
    return v


def rows_of_spark(df) -> list[tuple]:
    return [tuple(_norm(x) for x in r) for r in df.collect()]


def rows_of_duck(con, sql: str, columns: list[str]) -> list[tuple]:
    cols = ", ".join(f'"{c}"' for c in columns)
    res = con.execute(f"SELECT {cols} FROM ({sql}) AS q").fetchall()
    return [tuple(_norm(x) for x in r) for r in res]


def _key(row):
    return tuple((x is None, str(type(x).__name__), x if x is not None else 0) for x in row)


def assert_same_rows(spark_df, con, sql: str) -> int:
    """Assert both sides hold the same multiset of rows (floats compared to 9 places)."""
    cols = spark_df.columns
    a = sorted(rows_of_spark(spark_df), key=_key)
    b = sorted(rows_of_duck(con, sql, cols), key=_key)
    if a != b:
        sa, sb = set(a), set(b)
        only_a = [r for r in a if r not in sb][:10]
        only_b = [r for r in b if r not in sa][:10]
        raise AssertionError(
            f"rows differ: spark {len(a)} vs duckdb {len(b)}\ncolumns {cols}\nonly spark: {only_a}\nonly duckdb: {only_b}"
        )
    return len(a)


def frame(rows, columns) -> pd.DataFrame:
    return pd.DataFrame(rows, columns=columns)
