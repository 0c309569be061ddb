"""Order-insensitive comparison of a Spark result with a DuckDB reference query."""

from __future__ import annotations

import datetime as dt
import decimal
import glob
import math
import os

import duckdb


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with every Parquet table of ``folder`` as a view."""
    con = duckdb.connect()
    for path in sorted(glob.glob(os.path.join(folder, "*.parquet"))):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, 6)
    if isinstance(v, decimal.Decimal):
        return round(float(v), 6)
    if isinstance(v, (dt.datetime, dt.date)):
        return v.isoformat()[:10] if type(v) is dt.date else v.replace(tzinfo=None).isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "tolist"):
        return _norm(v.tolist())
    return v


def _key(row):
    return tuple((x is None, str(type(x)), str(x)) for x in row)


def spark_rows(df) -> tuple[list[str], list[tuple]]:
    rows = [tuple(_norm(v) for v in r) for r in df.collect()]
    return df.columns, sorted(rows, key=_key)


def duck_rows(con, sql: str) -> tuple[list[str], list[tuple]]:
    rel = con.sql(sql)
    cols = rel.columns
    rows = [tuple(_norm(v) for v in r) for r in rel.fetchall()]
    return cols, sorted(rows, key=_key)


def assert_same(df, con, sql: str, label: str = "") -> None:
    scols, srows = spark_rows(df)
    dcols, drows = duck_rows(con, sql)
    assert scols == dcols, f"{label}: columns {scols} != {dcols}"
    if srows != drows:
        extra = [r for r in srows if r not in set(drows)][:5]
        missing = [r for r in drows if r not in set(srows)][:5]
        raise AssertionError(
            f"{label}: {len(srows)} rows vs {len(drows)} reference rows; "
            f"only in result {extra}; only in reference {missing}"
        )
