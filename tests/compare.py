"""Helpers to compare a Spark job with its reference SQL run in DuckDB."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb
import pandas as pd

from sentivol.schemas import RAW_TABLES


def duckdb_connection(source_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in RAW_TABLES:
        path = os.path.join(source_dir, f"{name}.parquet")
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm_value(v, digits: int):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        if v == 0:
            return 0.0
        return float(f"{v:.{digits}g}")
    if isinstance(v, pd.Timestamp):
        v = v.to_pydatetime()
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(_norm_value(x, digits) for x in v)
    if hasattr(v, "item"):
        return _norm_value(v.item(), digits)
    return v


def normalized_rows(rows, digits: int = 9) -> list[tuple]:
    out = [tuple(_norm_value(v, digits) for v in r) for r in rows]
    return sorted(out, key=lambda r: tuple((x is None, str(x)) for x in r))


def spark_rows(df) -> list[tuple]:
    return [tuple(r) for r in df.collect()]


def duck_rows(con, sql: str, columns: list[str]) -> list[tuple]:
    rel = con.sql(sql)
    names = rel.columns
    missing = [c for c in columns if c not in names]
    if missing:
        raise AssertionError(f"reference SQL lacks columns {missing}; has {names}")
    picked = con.sql(f"SELECT {', '.join(f'\"{c}\"' for c in columns)} FROM ({sql})")
    return picked.fetchall()


def differences(spark_df, con, sql: str, digits: int = 9, show: int = 3) -> str:
    """Empty when equal; otherwise a short description of the first differences."""
    cols = spark_df.columns
    a = normalized_rows(spark_rows(spark_df), digits)
    b = normalized_rows(duck_rows(con, sql, cols), digits)
    if a == b:
        return ""
    sa, sb = set(a), set(b)
    only_a = [r for r in a if r not in sb][:show]
    only_b = [r for r in b if r not in sa][:show]
    return (f"spark {len(a)} rows, sql {len(b)} rows; only spark: {only_a}; only sql: {only_b}")
