"""Helpers to compare a Spark result with DuckDB SQL over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import math
from decimal import Decimal
from pathlib import Path

import duckdb

SQL_DIR = Path(__file__).resolve().parent.parent / "fencewatch" / "plans" / "sql"

TABLES = [
    "feed_polls",
    "feed_rows",
    "boundary_files",
    "incident_state",
    "sent_ledger",
    "short_links",
    "delivery_receipts",
]


def norm(v):
    """A comparable, hashable form of one value from Spark or DuckDB."""
    if v is None:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 9)
    if isinstance(v, Decimal):
        return v.normalize()
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, dict):
        return tuple(norm(x) for x in v.values())
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if hasattr(v, "asDict"):
        return tuple(norm(x) for x in v)
    return v


def rows_of(records) -> list:
    return sorted((tuple(norm(x) for x in r) for r in records), key=repr)


def duckdb_rows(sql: str, root: str) -> tuple[list[str], list]:
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{root}/{t}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, rows_of(cur.fetchall())


def spark_rows(df, columns: list[str]) -> list:
    return rows_of(df.select(*columns).collect())


def diff(a: list, b: list, limit: int = 5) -> str:
    sa, sb = set(a), set(b)
    only_a = sorted(sa - sb, key=repr)[:limit]
    only_b = sorted(sb - sa, key=repr)[:limit]
    return f"only in spark {len(sa - sb)}: {only_a}\nonly in sql {len(sb - sa)}: {only_b}"
