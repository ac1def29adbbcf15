"""Scalar trip expressions.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation and never leave the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _quoted(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def duration_minutes(pickup: str, dropoff: str) -> Column:
    """Whole minutes from ``pickup`` to ``dropoff`` (column names).

    The difference of two zone-less timestamps is a day-time interval;
    dividing it by one minute with ``div`` truncates toward zero and returns
    a long.  So 59 seconds gives 0, 180 min 59 s gives 180 and -90 s gives
    -1.  No session time zone is involved, so a trip across a
    daylight-saving change keeps its wall-clock length (``timestampdiff``
    would apply the zone).  NULL when either end is NULL.
    """
    return F.expr(f"({_quoted(dropoff)} - {_quoted(pickup)}) div interval 1 minute")


def pickup_hour(ts: str | Column) -> Column:
    """Hour of the wall-clock time, 0 to 23, as a long."""
    return F.hour(ts).cast("long")


def pickup_day_of_week(ts: str | Column) -> Column:
    """ISO weekday of the wall-clock time: Monday 1 to Sunday 7, as a long."""
    return (F.weekday(ts) + F.lit(1)).cast("long")


def per_unit(amount: str | Column, units: str | Column) -> Column:
    """``amount / units`` as a double, NULL when ``units`` is 0 or NULL.

    ``try_divide`` keeps the division safe under ANSI mode on uncleaned rows.
    """
    a = F.col(amount) if isinstance(amount, str) else amount
    u = F.col(units) if isinstance(units, str) else units
    return F.try_divide(a.cast("double"), u.cast("double"))
