"""Comparison helpers shared by the tests."""

from __future__ import annotations

import os
from decimal import Decimal

import duckdb

TABLES = ["agent_roster", "deal_export", "mandate_export", "landing_files", "market_pages", "department_ref"]


def normalise(v):
    if v is None:
        return None
    if isinstance(v, (float, Decimal)):
        return round(float(v), 6)
    if isinstance(v, (list, tuple)):
        return tuple(normalise(x) for x in v)
    if hasattr(v, "isoformat"):
        return v.isoformat()
    return v


def as_bag(rows) -> list:
    return sorted((tuple(normalise(x) for x in r) for r in rows), key=repr)


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def assert_same_rows(df, sql: str, data_dir: str):
    got = as_bag(tuple(r) for r in df.collect())
    want = as_bag(duck(data_dir).execute(sql).fetchall())
    assert len(got) == len(want), (len(got), len(want))
    assert got == want
