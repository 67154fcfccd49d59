"""Helpers to compare a Spark result with DuckDB SQL over the same raw tables."""

from __future__ import annotations

import datetime as dt
import decimal
import math

import duckdb

from skyway.sources.tables import RAW_TABLES, table_path


def duckdb_rows(source_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for name in RAW_TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{table_path(source_dir, name)}')")
    cur = con.execute(sql)
    columns = [d[0] for d in cur.description]
    return columns, cur.fetchall()


def _norm(value, digits: int):
    if value is None:
        return None
    if isinstance(value, float):
        if math.isnan(value):
            return "nan"
        return round(value, digits)
    if isinstance(value, decimal.Decimal):
        return round(float(value), digits)
    if isinstance(value, (list, tuple)):
        return tuple(_norm(v, digits) for v in value)
    if isinstance(value, dt.datetime):
        return value.replace(tzinfo=None)
    return value


def normalized(rows, digits: int = 6) -> list[tuple]:
    out = [tuple(_norm(v, digits) for v in row) for row in rows]
    return sorted(out, key=lambda r: tuple((v is None, str(v)) for v in r))


def assert_same_rows(spark_df, source_dir: str, sql: str, digits: int = 6) -> None:
    columns, expected = duckdb_rows(source_dir, sql)
    actual = [tuple(r[c] for c in columns) for r in spark_df.collect()]
    exp, act = normalized(expected, digits), normalized(actual, digits)
    assert len(act) == len(exp), f"row count {len(act)} != {len(exp)}"
    diffs = [(a, e) for a, e in zip(act, exp) if a != e]
    assert not diffs, f"{len(diffs)} rows differ, first: {diffs[:3]}"
