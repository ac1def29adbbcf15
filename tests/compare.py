"""Compare a Spark result with rows from DuckDB, as multisets.

Doubles are compared with a relative tolerance, since sums of doubles
depend on the order of addition, which differs between engines.
"""

from __future__ import annotations

import datetime
import math

import duckdb

REL_TOL = 1e-9
ABS_TOL = 1e-6


def duck_rows(sql: str, folder: str, tables=("trips", "late_trips", "zone_lookup")):
    con = duckdb.connect()
    for t in tables:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, [tuple(r) for r in cur.fetchall()]


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return ("nan",)
        return ("f", float(f"{v:.6g}"))
    if isinstance(v, (list, tuple)):
        return ("l", tuple(_norm(x) for x in v))
    if v is None:
        return ("null",)
    if isinstance(v, datetime.datetime):
        return ("t", v.isoformat())
    return ("v", v)


def _key(row):
    return tuple(repr(_norm(v)) for v in row)


def _close(a, b) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        try:
            a, b = float(a), float(b)
        except (TypeError, ValueError):
            return False
        if math.isnan(a) or math.isnan(b):
            return math.isnan(a) and math.isnan(b)
        return math.isclose(a, b, rel_tol=REL_TOL, abs_tol=ABS_TOL)
    if isinstance(a, (list, tuple)) and isinstance(b, (list, tuple)):
        return len(a) == len(b) and all(_close(x, y) for x, y in zip(a, b))
    return a == b


def spark_rows(df):
    return [tuple(r) for r in df.collect()]


def diff(spark_result, duck_result, limit: int = 5) -> list[str]:
    """Differences between two row lists; empty when they match."""
    a = sorted(spark_result, key=_key)
    b = sorted(duck_result, key=_key)
    problems = []
    if len(a) != len(b):
        problems.append(f"row count {len(a)} != {len(b)}")
    for x, y in zip(a, b):
        if len(x) != len(y) or not all(_close(p, q) for p, q in zip(x, y)):
            problems.append(f"spark {x}\n   sql {y}")
            if len(problems) >= limit:
                break
    return problems
