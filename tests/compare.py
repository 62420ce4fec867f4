"""Compare a Spark DataFrame with a DuckDB statement over the same raw tables, as multisets."""

from __future__ import annotations

import datetime
import decimal
import math

import duckdb
from pyspark.sql import DataFrame

from starlayer.plans.tables import RAW_TABLES


def _norm(v):
    if isinstance(v, float):
        return ("nan",) if math.isnan(v) else float(f"{v:.9g}")
    if isinstance(v, decimal.Decimal):
        return float(f"{float(v):.9g}")
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, datetime.datetime):
        return v.replace(tzinfo=None)
    return v


def _key(row):
    return tuple((x is None, repr(x)) for x in row)


def duck_over(src: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in (*[spec.name for spec in RAW_TABLES], "events"):
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{src}/{t}.parquet')")
    return con


def rows_of(df: DataFrame) -> list[tuple]:
    return sorted((tuple(_norm(x) for x in r) for r in df.collect()), key=_key)


def sql_rows(src: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duck_over(src)
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, sorted((tuple(_norm(x) for x in r) for r in cur.fetchall()), key=_key)


def assert_matches(df: DataFrame, src: str, sql: str) -> None:
    cols, expected = sql_rows(src, sql)
    assert df.columns == cols
    got = rows_of(df)
    assert len(got) == len(expected)
    assert got == expected
