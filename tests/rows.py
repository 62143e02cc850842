"""Row comparison helpers: order-free comparison of result sets with float tolerance,
timestamps normalised to naive UTC."""

from __future__ import annotations

import datetime as dt
import math
from decimal import Decimal


def norm(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, Decimal):
        return float(v)
    if isinstance(v, bool):
        return v
    if isinstance(v, int):
        return v
    return v


def _sort_key(row):
    out = []
    for v in row:
        if v is None:
            out.append((0, ""))
        elif isinstance(v, float):
            out.append((1, round(v, 6)))
        else:
            out.append((2, str(v)))
    return out


def _close(a, b, rel=1e-9, abs_=1e-9):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        if isinstance(a, (int, float)) and isinstance(b, (int, float)):
            if math.isnan(a) or math.isnan(b):
                return math.isnan(a) and math.isnan(b)
            return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_)
        return False
    return a == b


def assert_same_rows(actual, expected, rel=1e-9, abs_=1e-9, ordered=False):
    """Compare two lists of tuples; unordered unless ``ordered``."""
    a = [tuple(norm(v) for v in r) for r in actual]
    e = [tuple(norm(v) for v in r) for r in expected]
    assert len(a) == len(e), f"row count {len(a)} != {len(e)}"
    if not ordered:
        a, e = sorted(a, key=_sort_key), sorted(e, key=_sort_key)
    for i, (x, y) in enumerate(zip(a, e)):
        assert len(x) == len(y), f"row {i}: width {len(x)} != {len(y)}"
        for j, (u, v) in enumerate(zip(x, y)):
            assert _close(u, v, rel, abs_), f"row {i} col {j}: {u!r} != {v!r}\n spark={x}\n sql={y}"


def duckdb_rows(sql: str, folder: str):
    import duckdb

    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in ("flight_snapshots", "forecast_rows", "airport_sites", "flight_polls", "forecast_polls", "aircraft_legs"):
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{folder}/{name}.parquet')")
    return con.execute(sql).fetchall()
