"""Runs reference SQL in DuckDB and brings rows into a form that can be compared."""

from __future__ import annotations

import datetime as dt
import decimal
import math

import duckdb

TABLES = ("stream_snapshots", "response_pages", "game_catalog", "dashboard_requests")


def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables_dir}/{t}.parquet')")
    return con


def normal(value):
    """A comparable form of one value from Spark or DuckDB."""
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return ("ts", value.isoformat())
    if isinstance(value, (float, decimal.Decimal)):
        f = float(value)
        return ("num", None if math.isnan(f) else round(f, 6))
    if isinstance(value, int) and not isinstance(value, bool):
        return ("num", float(value))
    if isinstance(value, (list, tuple)):
        return ("list", tuple(normal(v) for v in value))
    return ("v", value)


def as_multiset(rows) -> list:
    return sorted((tuple(normal(v) for v in row) for row in rows), key=repr)
