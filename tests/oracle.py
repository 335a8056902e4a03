"""Compare a DataFrame with DuckDB SQL over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import glob
import math
import os
from collections import Counter
from decimal import Decimal

import duckdb


def duck(data_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in glob.glob(os.path.join(data_dir, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def norm(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 9)
    if isinstance(v, Decimal):
        return Decimal(v).normalize() if v == v else v
    return v


def rows_of(records, cols):
    return Counter(tuple(norm(r[c]) if isinstance(r, dict) else norm(r[i]) for i, c in enumerate(cols))
                   for r in records)


def assert_same(df, data_dir: str, sql: str, columns: list[str] | None = None) -> int:
    cols, expected = duck(data_dir, sql)
    columns = columns or cols
    got = [tuple(r[c] for c in columns) for r in df.select(*columns).collect()]
    idx = [cols.index(c) for c in columns]
    exp = Counter(tuple(norm(r[i]) for i in idx) for r in expected)
    act = Counter(tuple(norm(v) for v in r) for r in got)
    if exp != act:
        missing = list((exp - act).elements())[:5]
        extra = list((act - exp).elements())[:5]
        raise AssertionError(f"{sum(exp.values())} expected vs {sum(act.values())} rows; "
                             f"missing {missing}; unexpected {extra}")
    return sum(exp.values())
