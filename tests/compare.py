"""Helpers that compare a Spark result with reference SQL run in DuckDB."""

from __future__ import annotations

import datetime as dt
import decimal
import os

import duckdb

from openorders.plans.reference_sql import reference_sql
from openorders.sources.tables import TABLES


def _norm(v):
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    if isinstance(v, float):
        return round(v, 6)
    if isinstance(v, decimal.Decimal):
        return round(float(v), 6)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def _key(row):
    return tuple((x is None, repr(type(x)), x if x is not None else 0) for x in row)


def normalised_rows(rows) -> list[tuple]:
    out = [tuple(_norm(v) for v in r) for r in rows]
    return sorted(out, key=lambda r: [(x is None, str(type(x)), str(x)) for x in r])


def duckdb_rows(folder: str, sql: str):
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    return names, cur.fetchall()


def spark_rows(df):
    rows = df.collect()
    return df.columns, [tuple(r) for r in rows]


def assert_matches_reference(df, folder: str, name: str):
    s_cols, s_rows = spark_rows(df)
    d_cols, d_rows = duckdb_rows(folder, reference_sql(name))
    assert s_cols == d_cols, f"{name}: columns {s_cols} != {d_cols}"
    a, b = normalised_rows(s_rows), normalised_rows(d_rows)
    if a != b:
        sa, sb = set(a), set(b)
        only_s = sorted(sa - sb, key=str)[:5]
        only_d = sorted(sb - sa, key=str)[:5]
        raise AssertionError(f"{name}: {len(a)} spark rows vs {len(b)} reference rows; "
                             f"only in spark {only_s}; only in reference {only_d}")
