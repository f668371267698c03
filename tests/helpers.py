"""Comparison helpers: run SQL over a table folder in DuckDB and compare row sets."""

from __future__ import annotations

import datetime as dt
import decimal
import glob
import math
import os

import duckdb


def duck(folder: str, sql: str, tables: dict[str, str] | None = None) -> list[tuple]:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for path in glob.glob(os.path.join(folder, "*.parquet")):
        name = os.path.basename(path)[:-len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    for name, path in (tables or {}).items():
        con.execute(f"CREATE OR REPLACE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).fetchall()


def _norm(v):
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, float) and math.isnan(v):
        return "NaN"
    return v


def _key(row):
    return tuple((x is None, str(type(x).__name__), str(x)) for x in row)


def same_rows(actual: list, expected: list, ordered: bool = False, tol: float = 1e-9) -> None:
    a = [tuple(_norm(v) for v in r) for r in actual]
    e = [tuple(_norm(v) for v in r) for r in expected]
    assert len(a) == len(e), f"row count {len(a)} != {len(e)}"
    if not ordered:
        a = sorted(a, key=_key)
        e = sorted(e, key=_key)
    for i, (x, y) in enumerate(zip(a, e)):
        assert len(x) == len(y), f"row {i}: width {len(x)} != {len(y)}"
        for j, (u, w) in enumerate(zip(x, y)):
            if isinstance(u, float) and isinstance(w, (float, int)) and u is not None:
                assert abs(u - w) <= tol * max(1.0, abs(w)), f"row {i} col {j}: {x} != {y}"
            else:
                assert u == w, f"row {i} col {j}: {x} != {y}"


def spark_rows(df) -> list[tuple]:
    return [tuple(r) for r in df.collect()]
