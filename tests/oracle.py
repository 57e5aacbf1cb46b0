"""Compare a Spark result with DuckDB running reference SQL on the same tables."""

from __future__ import annotations

import datetime as dt
import glob
import math
import os
from collections import Counter

import duckdb


def duckdb_rows(tables_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for path in glob.glob(os.path.join(tables_dir, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    rel = con.sql(sql)
    return rel.columns, rel.fetchall()


def _norm(v):
    if isinstance(v, float):
        return "nan" if math.isnan(v) else round(v, 9)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, (bytes, bytearray)):
        return bytes(v)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def same_rows(spark_df, tables_dir: str, sql: str) -> tuple[bool, str]:
    cols, expected = duckdb_rows(tables_dir, sql)
    got_cols = spark_df.columns
    if [c.lower() for c in cols] != [c.lower() for c in got_cols]:
        return False, f"columns differ: {got_cols} vs {cols}"
    got = Counter(tuple(_norm(x) for x in r) for r in spark_df.collect())
    exp = Counter(tuple(_norm(x) for x in r) for r in expected)
    if got == exp:
        return True, ""
    only_got = list((got - exp).items())[:3]
    only_exp = list((exp - got).items())[:3]
    return False, f"{sum(got.values())} vs {sum(exp.values())} rows; spark only {only_got}; sql only {only_exp}"
