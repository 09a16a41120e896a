"""Compare a Spark result with a DuckDB result as multisets of rows."""

from __future__ import annotations

import datetime as dt
import math

import duckdb

TABLES = ["assessments", "degrees", "run_requests", "run_events"]


def duck(data_dir: str, sql: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    return names, cur.fetchall()


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return ("nan",)
        return ("f", round(v, 6))
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return ("t", v.isoformat())
    if isinstance(v, (list, tuple)):
        return ("l", tuple(_norm(x) for x in v))
    if v is None:
        return ("null",)
    if isinstance(v, bool):
        return ("b", v)
    if isinstance(v, int):
        return ("f", round(float(v), 6))
    return ("s", str(v))


def rows_of_spark(df):
    return df.columns, [tuple(r) for r in df.collect()]


def same(spark_rows, duck_rows, columns=None):
    """Return a description of the first difference, or None when equal as multisets."""
    a = sorted((tuple(_norm(v) for v in r) for r in spark_rows), key=repr)
    b = sorted((tuple(_norm(v) for v in r) for r in duck_rows), key=repr)
    if len(a) != len(b):
        return f"row counts differ: spark {len(a)} duckdb {len(b)}"
    for x, y in zip(a, b):
        if x != y:
            return f"first difference: spark {x} duckdb {y}"
    return None
