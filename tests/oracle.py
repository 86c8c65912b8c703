"""Run reference SQL in DuckDB over the source tables and compare with a Spark result."""

from __future__ import annotations

import math
from collections import Counter
from datetime import date, datetime
from decimal import Decimal
from pathlib import Path

import duckdb

SOURCE_TABLES = (
    "tc_events", "tc_positions", "devices", "device_vehicle_map", "company_vehicles_new",
    "vehicle_zones", "active_companies", "report_settings", "point_of_interest", "company_drivers",
)


def duck_rows(location: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for name in SOURCE_TABLES:
        path = Path(location) / f"{name}.parquet"
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    return names, cur.fetchall()


def _norm(value):
    if isinstance(value, Decimal):
        return float(value)
    if isinstance(value, datetime):
        return value.replace(tzinfo=None)
    if isinstance(value, (float, date, str, int, bool)) or value is None:
        return value
    return repr(value)


def _exact_part(row) -> tuple:
    """The row with every float replaced by a marker: the part compared exactly."""
    return tuple("<float>" if isinstance(v, float) else v for v in row)


def _floats(row) -> tuple:
    return tuple(v for v in row if isinstance(v, float))


def normalize(rows) -> Counter:
    """Rows as a multiset with floats rounded; for comparisons without float noise."""
    return Counter(
        tuple(round(v, 6) if isinstance(v, float) and not math.isnan(v) else v for v in map(_norm, row))
        for row in rows
    )


def _close(a: tuple, b: tuple) -> bool:
    return all(
        (math.isnan(x) and math.isnan(y)) or math.isclose(x, y, rel_tol=1e-9, abs_tol=1e-9)
        for x, y in zip(a, b)
    )


def diff(spark_rows, sql_rows, limit: int = 5) -> str:
    """Empty when equal as multisets (floats within 1e-9); else a short description.

    Rows are matched on their non-float columns; within each match group the float
    columns are compared in sorted order with a tolerance, since sums in another order
    differ in the last bits.
    """
    def groups(rows):
        out: dict = {}
        for row in rows:
            row = tuple(_norm(v) for v in row)
            out.setdefault(_exact_part(row), []).append(_floats(row))
        return out

    a, b = groups(spark_rows), groups(sql_rows)
    bad_keys = [k for k in set(a) | set(b) if len(a.get(k, [])) != len(b.get(k, []))]
    for key in set(a) & set(b):
        if key in bad_keys:
            continue
        xs, ys = sorted(a[key]), sorted(b[key])
        if not all(_close(x, y) for x, y in zip(xs, ys)):
            bad_keys.append(key)
    if not bad_keys:
        return ""
    n_a = sum(len(v) for v in a.values())
    n_b = sum(len(v) for v in b.values())
    shown = [(k, a.get(k, [])[:2], b.get(k, [])[:2]) for k in bad_keys[:limit]]
    return f"spark {n_a} rows, sql {n_b} rows; differing groups (exact part, spark floats, sql floats): {shown}"
