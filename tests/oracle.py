"""Comparison of Spark results with SQL run in DuckDB over the same Parquet tables."""

from __future__ import annotations

import glob
import math
import os
from collections import Counter
from datetime import date, datetime
from decimal import Decimal

import duckdb


def duck(data_dir: str, sql: str) -> list[tuple]:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for path in glob.glob(os.path.join(data_dir, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v, digits: int):
    if v is None:
        return None
    if isinstance(v, Decimal):
        v = float(v)
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, digits)
    if isinstance(v, datetime):
        return v.replace(tzinfo=None).isoformat(sep=" ")
    if isinstance(v, date):
        return v.isoformat()
    return v


def rows_of(df) -> tuple[list[str], list[tuple]]:
    return df.columns, [tuple(r) for r in df.collect()]


def assert_same_rows(spark_df, data_dir: str, sql: str, digits: int = 6, check_columns: bool = True):
    scols, srows = rows_of(spark_df)
    dcols, drows = duck(data_dir, sql)
    if check_columns:
        assert scols == dcols, f"columns differ: {scols} vs {dcols}"
    a = Counter(tuple(_norm(v, digits) for v in r) for r in srows)
    b = Counter(tuple(_norm(v, digits) for v in r) for r in drows)
    if a != b:
        only_s = list((a - b).elements())[:5]
        only_d = list((b - a).elements())[:5]
        raise AssertionError(
            f"{sum(a.values())} spark rows vs {sum(b.values())} sql rows; "
            f"only in spark: {only_s}; only in sql: {only_d}")
