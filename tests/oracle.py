"""Compare a Spark DataFrame with a DuckDB statement over the same tables."""

from __future__ import annotations

import datetime as dt
import decimal
import math

import duckdb

TABLES = ("reading_log", "order_feed", "raw_files", "api_calls", "order_exports")


def duckdb_rows(sql: str, root: str, tables=TABLES) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in tables:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{root}/{t}.parquet')")
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    return names, cur.fetchall()


def _canon(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, decimal.Decimal):
        v = float(v)
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return v
    if isinstance(v, int):
        return float(v)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None).isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(_canon(x) for x in v)
    if isinstance(v, dict):
        return tuple(_canon(x) for x in v.values())
    if hasattr(v, "asDict"):
        return tuple(_canon(x) for x in v)
    return v


def _sort_key(row):
    return tuple(
        (0, "") if x is None else (1, round(x, 4) if isinstance(x, float) else repr(x)) for x in row
    )


def _close(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-6)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y) for x, y in zip(a, b))
    return a == b


def compare(df, sql: str, root: str, tables=TABLES) -> str | None:
    """None when equal as multisets of rows (floats within 1e-9 relative), else a message."""
    names, expected = duckdb_rows(sql, root, tables)
    got_names = df.columns
    if [n.lower() for n in names] != [n.lower() for n in got_names]:
        return f"columns differ: spark {got_names} duckdb {names}"
    got = sorted((tuple(_canon(x) for x in r) for r in df.collect()), key=_sort_key)
    exp = sorted((tuple(_canon(x) for x in r) for r in expected), key=_sort_key)
    if len(got) != len(exp):
        return f"row counts differ: spark {len(got)} duckdb {len(exp)}"
    for g, e in zip(got, exp):
        if not _close(g, e):
            return f"first difference: spark {g} duckdb {e}"
    return None
