"""Shared helpers: a DuckDB view of a table folder and order-free result comparison."""

from __future__ import annotations

import datetime as dt
import json
import math
from collections import Counter

import duckdb

TABLE_NAMES = (
    "event_records",
    "event_lines",
    "ingest_commits",
    "domain_lines",
    "country_codes",
    "event_codes",
    "store_documents",
)


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLE_NAMES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{folder}/{name}.parquet')")
    return con


def _norm(value, digits: int):
    if isinstance(value, float):
        if math.isnan(value):
            return "NaN"
        if math.isinf(value):
            return "inf" if value > 0 else "-inf"
        if value == 0:
            return 0.0
        return float(f"{value:.{digits}g}")
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return value.isoformat()
    if isinstance(value, dt.date):
        return value.isoformat()
    if hasattr(value, "asDict"):
        return tuple((k, _norm(v, digits)) for k, v in value.asDict().items())
    if isinstance(value, dict):
        return tuple((k, _norm(v, digits)) for k, v in value.items())
    if isinstance(value, (list, tuple)):
        return tuple(_norm(v, digits) for v in value)
    if isinstance(value, str) and value[:1] in "{[":
        try:
            parsed = json.loads(value)
        except ValueError:
            return value
        return ("json", _norm(_json_numbers(parsed), digits))
    return value


def _json_numbers(value):
    """Tone values are numbers written as text; compare them as numbers."""
    if isinstance(value, dict):
        return {k: _json_numbers(v) for k, v in sorted(value.items())}
    if isinstance(value, list):
        return [_json_numbers(v) for v in value]
    if isinstance(value, int) and not isinstance(value, bool):
        return float(value)
    return value


def spark_rows(df, digits: int = 9) -> Counter:
    return Counter(tuple(_norm(v, digits) for v in row) for row in df.collect())


def duck_rows(con, query: str, digits: int = 9) -> Counter:
    return Counter(tuple(_norm(v, digits) for v in row) for row in con.execute(query).fetchall())


def diff(left: Counter, right: Counter, limit: int = 5) -> str:
    only_left = list((left - right).elements())[:limit]
    only_right = list((right - left).elements())[:limit]
    return f"only spark: {only_left}\nonly sql: {only_right}"
