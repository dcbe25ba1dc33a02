"""Compare a Spark result with DuckDB SQL over the same snapshot tables."""

from __future__ import annotations

import datetime as dt
import decimal
import glob
import os

import duckdb


def duck(snapshot_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for path in sorted(glob.glob(os.path.join(snapshot_dir, "*.parquet"))):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, decimal.Decimal):
        return round(v, 4).normalize() if v == v else v
    if isinstance(v, float):
        return round(v, 6)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    return v


def _key(row):
    return tuple((x is None, str(type(x)), x if x is not None else 0) for x in row)


def rows_of_spark(df):
    return [tuple(_norm(x) for x in r) for r in df.collect()]


def rows_of_sql(con, sql):
    return [tuple(_norm(x) for x in r) for r in con.execute(sql).fetchall()]


def same_rows(spark_rows, sql_rows, ordered=False):
    a, b = list(spark_rows), list(sql_rows)
    if not ordered:
        a, b = sorted(a, key=_key), sorted(b, key=_key)
    return a == b


def diff(spark_rows, sql_rows, limit=5):
    from collections import Counter
    ca, cb = Counter(spark_rows), Counter(sql_rows)
    only_spark = list((ca - cb).elements())[:limit]
    only_sql = list((cb - ca).elements())[:limit]
    return f"spark-only={only_spark} sql-only={only_sql} (spark {len(spark_rows)} vs sql {len(sql_rows)})"
