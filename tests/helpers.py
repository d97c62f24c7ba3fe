"""Comparison helpers for query results."""

from __future__ import annotations

import math
from decimal import Decimal

import duckdb

TABLES = ["txn_lines", "acct_lines", "txn_store", "acct_store", "fraud_cases"]


def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for name in TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{tables_dir}/{name}.parquet')")
    return con


def _norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 9)
    if isinstance(v, Decimal):
        return v.normalize() if v == v.to_integral_value() else v
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def rows_of(df) -> list[tuple]:
    return sorted((tuple(_norm(v) for v in r) for r in df.collect()), key=repr)


def sql_rows(con, sql: str) -> list[tuple]:
    return sorted((tuple(_norm(v) for v in r) for r in con.sql(sql).fetchall()), key=repr)


def assert_same_rows(got: list[tuple], expected: list[tuple], float_tol: float = 1e-9) -> None:
    assert len(got) == len(expected), f"{len(got)} rows != {len(expected)} expected"
    for g, e in zip(got, expected):
        assert len(g) == len(e)
        for a, b in zip(g, e):
            if isinstance(a, float) and isinstance(b, float):
                assert math.isclose(a, b, rel_tol=float_tol, abs_tol=float_tol), (g, e)
            elif isinstance(a, (Decimal, int)) and isinstance(b, (Decimal, int)):
                assert Decimal(a) == Decimal(b), (g, e)
            else:
                assert a == b, (g, e)
