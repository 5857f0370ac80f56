"""Helpers that compare a Spark result with a DuckDB result as multisets of rows."""

from __future__ import annotations

import datetime as dt
import decimal
import math
from collections import Counter

import duckdb

TABLES = ["return_rows", "return_files", "sheet_list", "workbook_cells",
          "provider_register", "code_list", "line_catalog"]


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    return con


def _norm(v, digits: int):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return float(f"{v:.{digits}g}")
    if isinstance(v, decimal.Decimal):
        return v.normalize()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    if isinstance(v, bool):
        return v
    if isinstance(v, int):
        return v
    if isinstance(v, (dt.datetime, dt.date)):
        return v.isoformat()
    return v


def rows_of(records, digits: int = 12):
    return Counter(tuple(_norm(v, digits) for v in r) for r in records)


def _split(row):
    key = tuple("<float>" if isinstance(v, float) else v for v in row)
    return key, tuple(v for v in row if isinstance(v, float))


def same_rows(a_records, b_records, rel: float = 1e-9) -> bool:
    """Multiset equality of rows; floats match within a relative tolerance."""
    a = sorted((_split(r) for r in rows_of(a_records).elements()), key=repr)
    b = sorted((_split(r) for r in rows_of(b_records).elements()), key=repr)
    if len(a) != len(b):
        return False
    for (ka, fa), (kb, fb) in zip(a, b):
        if ka != kb:
            return False
        for x, y in zip(fa, fb):
            if not (x == y or (x != "nan" and y != "nan" and math.isclose(x, y, rel_tol=rel, abs_tol=1e-12))):
                return False
    return True


def spark_rows(df):
    return [tuple(r) for r in df.collect()]


def duck_rows(con, sql):
    return [tuple(r) for r in con.execute(sql).fetchall()]


def diff(a: Counter, b: Counter, limit: int = 5) -> str:
    only_a = list((a - b).elements())[:limit]
    only_b = list((b - a).elements())[:limit]
    return f"only spark ({sum((a - b).values())}): {only_a}\nonly sql ({sum((b - a).values())}): {only_b}"
