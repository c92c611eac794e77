"""Row comparison helpers shared by the tests."""

import datetime as dt
import decimal
import math
import os

import duckdb


def norm(v, digits=6):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, digits) + 0.0
    if isinstance(v, decimal.Decimal):
        return round(float(v), digits) + 0.0
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, (list, tuple)):
        return tuple(norm(x, digits) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, norm(x, digits)) for k, x in v.items()))
    if hasattr(v, "asDict"):
        return norm(v.asDict(recursive=True), digits)
    return v


def spark_rows(df, digits=6):
    cols = df.columns
    return sorted((tuple(norm(r[c], digits) for c in cols) for r in df.collect()), key=repr), cols


def duckdb_rows(sql, tables_dir, columns, digits=6):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for f in os.listdir(tables_dir):
        if f.endswith(".parquet"):
            con.execute(f"CREATE VIEW {f[:-8]} AS SELECT * FROM read_parquet('{os.path.join(tables_dir, f)}')")
    rel = con.sql(sql)
    names = rel.columns
    out = rel.fetchall()
    idx = [names.index(c) for c in columns]
    return sorted((tuple(norm(r[i], digits) for i in idx) for r in out), key=repr)


def rows_close(got, want, tol=1e-9):
    """Row lists equal, floats within ``tol`` (for values that tie at the
    rounding digit)."""
    if len(got) != len(want):
        return False

    def close(a, b):
        if isinstance(a, float) and isinstance(b, float):
            return math.isclose(a, b, rel_tol=tol, abs_tol=tol)
        if isinstance(a, tuple) and isinstance(b, tuple):
            return len(a) == len(b) and all(close(x, y) for x, y in zip(a, b))
        return a == b

    return all(close(g, w) for g, w in zip(got, want))
