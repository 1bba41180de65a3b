"""Order-insensitive comparison of a Spark result with a DuckDB result."""

from __future__ import annotations

import datetime as dt
import decimal
import math
from collections import Counter

import duckdb

from ledgerloom.schemas import TABLES


def duckdb_over(root: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with every landed table registered as a view."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{root}/{name}.parquet')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return float(v)
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, bool):
        return v
    if isinstance(v, int):
        return v
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    return v


def rows_of_spark(df) -> list[tuple]:
    return [tuple(_norm(x) for x in r) for r in df.collect()]


def rows_of_duckdb(con, sql: str) -> tuple[list[str], list[tuple]]:
    rel = con.sql(sql)
    return rel.columns, [tuple(_norm(x) for x in r) for r in rel.fetchall()]


def _key(row: tuple) -> tuple:
    """Sort key: exact fields as text, floats coarsely rounded."""
    return tuple("~" if v is None else (f"{v:.3f}" if isinstance(v, float) else repr(v)) for v in row)


def _close(a: tuple, b: tuple) -> bool:
    if len(a) != len(b):
        return False
    for x, y in zip(a, b):
        if isinstance(x, float) and isinstance(y, float):
            if not math.isclose(x, y, rel_tol=1e-9, abs_tol=1e-5):
                return False
        elif x != y:
            return False
    return True


def diff(spark_rows: list[tuple], ref_rows: list[tuple], limit: int = 5) -> str | None:
    """None when both are the same multiset of rows (floats within 1e-9
    relative or 1e-5 absolute), else a short description."""
    a, b = Counter(spark_rows), Counter(ref_rows)
    if a == b:
        return None
    left, right = sorted((a - b).elements(), key=_key), sorted((b - a).elements(), key=_key)
    if len(left) == len(right) and all(_close(x, y) for x, y in zip(left, right)):
        return None
    return (f"spark rows {len(spark_rows)}, reference rows {len(ref_rows)}\n"
            f"only in spark: {left[:limit]}\nonly in reference: {right[:limit]}")
