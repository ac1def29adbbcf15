"""Reference SQL kept beside the operators.

Some queries have an independent statement of their result in DuckDB's SQL
dialect, in a ``<query>.sql`` file next to the module that implements the
query.  The statements read the raw tables as views named ``trips``,
``late_trips`` and ``zone_lookup``.  Tests run both and compare.
"""

from __future__ import annotations

import os

_HERE = os.path.dirname(os.path.abspath(__file__))
_FOLDERS = ("operators", "plans")

# Streaming jobs whose final result, once every input file is processed,
# equals a batch query's; they share its reference SQL.
STREAMED_AS = {
    "stream_silver_trips": "silver_trips",
    "stream_rejected_quarantine": "rejected_trips_quarantine",
    "stream_monthly_performance": "gold_monthly_performance",
    "stream_zone_performance": "gold_zone_performance",
    "stream_route_performance": "gold_route_performance",
    "stream_layer_retention_by_month": "layer_retention_by_month",
    "stream_late_merge": "merge_late_delivery",
}


def reference_sql(name: str) -> str | None:
    """The reference SQL of query ``name``, or ``None`` if it has none."""
    name = STREAMED_AS.get(name, name)
    for folder in _FOLDERS:
        path = os.path.join(_HERE, folder, f"{name}.sql")
        if os.path.exists(path):
            with open(path) as f:
                return f.read()
    return None


def reference_sql_names() -> list[str]:
    """Names of all queries that have reference SQL."""
    out = []
    for folder in _FOLDERS:
        for fn in os.listdir(os.path.join(_HERE, folder)):
            if fn.endswith(".sql"):
                out.append(fn[: -len(".sql")])
    out += [s for s, batch in STREAMED_AS.items() if batch in out]
    return sorted(out)
