"""Running the reference SQL in DuckDB and comparing result multisets with Spark."""

from __future__ import annotations

import collections
import datetime as dt
import decimal
import glob
import os

import duckdb


def connect(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for path in glob.glob(os.path.join(folder, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, decimal.Decimal):
        return v.normalize()
    if isinstance(v, float):
        return round(v, 6)
    if isinstance(v, (dt.date, dt.datetime)):
        return v.isoformat()
    if isinstance(v, list):
        return tuple(map(_norm, v))
    return v


def multiset(rows) -> collections.Counter:
    return collections.Counter(tuple(_norm(x) for x in r) for r in rows)


def assert_same(spark_df, con, sql: str) -> None:
    rel = con.execute(sql)
    names = [d[0] for d in rel.description]
    expected = multiset(rel.fetchall())
    assert spark_df.columns == names
    got = multiset(spark_df.collect())
    extra, missing = got - expected, expected - got
    assert not extra and not missing, (list(extra.items())[:3], list(missing.items())[:3])
