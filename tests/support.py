"""Comparison helpers: Spark results against DuckDB over the same tables."""

from __future__ import annotations

import datetime as dt
import math

import duckdb

TABLES = (
    "arrival_records",
    "arrival_records_text",
    "states",
    "countries",
    "arrival_modes",
    "visa_categories",
    "visa_types",
    "port_codes",
    "airport_codes",
)


def duckdb_for(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        con.sql(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables_dir}/{t}.parquet')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        if v == int(v) and abs(v) < 2**53:
            return int(v)
        return round(v, 6)
    if isinstance(v, dt.datetime):
        return v.date() if v.time() == dt.time(0) else v
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "item"):
        return _norm(v.item())
    return v


def _key(row):
    return tuple((x is None, str(type(x)), x if x is not None else 0) for x in row)


def normalise(rows) -> list[tuple]:
    return sorted((tuple(_norm(v) for v in r) for r in rows), key=_key)


def spark_rows(df):
    return normalise(tuple(r) for r in df.collect())


def duck_rows(con, sql):
    rel = con.sql(sql)
    return rel.columns, normalise(rel.fetchall())


def assert_same(df, con, sql, name=""):
    cols, expected = duck_rows(con, sql)
    assert [c.lower() for c in df.columns] == [c.lower() for c in cols], f"{name}: columns {df.columns} != {cols}"
    got = spark_rows(df)
    if got != expected:
        missing = [r for r in expected if r not in set(got)][:5]
        extra = [r for r in got if r not in set(expected)][:5]
        raise AssertionError(f"{name}: {len(got)} rows vs {len(expected)}; missing {missing}; extra {extra}")
