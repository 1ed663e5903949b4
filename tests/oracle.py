"""Compare a Spark result with a DuckDB statement over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import decimal
import glob
import os
from collections import Counter

import duckdb


def duckdb_rows(folder: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for path in glob.glob(os.path.join(folder, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def normal(v):
    if isinstance(v, (float, decimal.Decimal)):
        return round(float(v), 6)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return tuple(normal(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, normal(x)) for k, x in v.items()))
    if hasattr(v, "asDict"):
        return normal(v.asDict(recursive=True))
    return v


def assert_same_rows(df, folder: str, sql: str) -> int:
    """Order-insensitive multiset equality of the Spark result and the statement."""
    cols, expected = duckdb_rows(folder, sql)
    assert [c.lower() for c in cols] == [c.lower() for c in df.columns], (cols, df.columns)
    got = Counter(tuple(normal(x) for x in r) for r in df.collect())
    want = Counter(tuple(normal(x) for x in r) for r in expected)
    missing = list((want - got).items())[:5]
    extra = list((got - want).items())[:5]
    assert not missing and not extra, f"missing {missing} extra {extra}"
    return sum(want.values())
