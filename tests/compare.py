"""Compare a Spark result with DuckDB running reference SQL over the same tables."""

import math
import os

import duckdb


def _norm(v):
    if isinstance(v, float):
        return "nan" if math.isnan(v) else round(v, 6)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def _key(r):
    return tuple((x is None, str(type(x)), str(x)) for x in r)


def duck_rows(tables: str, sql: str):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for f in os.listdir(tables):
        if f.endswith(".parquet"):
            con.execute(f"CREATE VIEW {f[:-8]} AS SELECT * FROM '{tables}/{f}'")
    rel = con.execute(sql)
    return [d[0] for d in rel.description], rel.fetchall()


def assert_same_rows(df, tables: str, sql: str):
    got = [tuple(_norm(x) for x in r) for r in df.collect()]
    cols, rows = duck_rows(tables, sql)
    idx = [cols.index(c) for c in df.columns]
    exp = [tuple(_norm(r[i]) for i in idx) for r in rows]
    a, b = sorted(got, key=_key), sorted(exp, key=_key)
    sa, sb = set(a), set(b)
    assert a == b, f"spark {len(a)} rows, sql {len(b)}; only spark {list(sa - sb)[:3]}; only sql {list(sb - sa)[:3]}"
