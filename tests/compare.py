"""Helpers that compare a Spark result with a DuckDB statement over the same tables."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb

RAW_TABLES = ("shop_events", "event_redelivery", "clean_event_archive", "segment_groups")


def duck_connection(data_dir: str) -> duckdb.DuckDBPyConnection:
    """An in-memory DuckDB with the data folder's tables registered as views."""
    con = duckdb.connect()
    for t in RAW_TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 6) + 0.0
    if isinstance(v, decimal.Decimal):
        return round(float(v), 6) + 0.0
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def normalized_rows(rows) -> list[tuple]:
    """Rows with floats rounded to 6 places (and -0.0 as 0.0), sorted, NULLs comparable."""
    out = [tuple(_norm(v) for v in r) for r in rows]
    return sorted(out, key=lambda r: tuple((x is None, str(x)) for x in r))


def spark_rows(df) -> list[tuple]:
    """Normalized rows of a Spark DataFrame."""
    return normalized_rows(tuple(r) for r in df.collect())


def duck_rows(con, sql: str, columns: list[str]) -> list[tuple]:
    """Rows of a DuckDB statement, its columns picked in ``columns`` order."""
    cols = ", ".join(f'"{c}"' for c in columns)
    return normalized_rows(con.sql(f"SELECT {cols} FROM ({sql})").fetchall())


def diff(left: list[tuple], right: list[tuple], limit: int = 5) -> str:
    """A short description of the rows only one side has."""
    ls, rs = set(left), set(right)
    only_l = [r for r in left if r not in rs][:limit]
    only_r = [r for r in right if r not in ls][:limit]
    return f"{len(left)} vs {len(right)} rows\nonly spark: {only_l}\nonly sql: {only_r}"
