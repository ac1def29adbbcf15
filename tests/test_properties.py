"""Invariants over generated raw trips (all values made up by Hypothesis)."""

from __future__ import annotations

import datetime as dt
import math

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from meterflow.operators import audit, gold, quality
from meterflow.operators.silver import silver_trips
from rows import ORDINARY, raw, zones

BASE = dt.datetime(2016, 2, 28, 23, 0, 0)

amount = st.one_of(
    st.none(),
    st.sampled_from([0.0, -5.0, 100.0, 500.0, 500.01, float("nan")]),
    st.floats(min_value=-50, max_value=700, allow_nan=False, allow_infinity=False),
)
trip_rows = st.lists(
    st.fixed_dictionaries(
        {
            "start": st.integers(min_value=-86_400, max_value=86_400),
            "seconds": st.one_of(st.none(), st.integers(min_value=-600, max_value=12_000)),
            "trip_distance": amount,
            "fare_amount": amount,
            "total_amount": amount,
            "tip_amount": amount,
            "pulocationid": st.one_of(st.none(), st.integers(min_value=0, max_value=5)),
            "dolocationid": st.one_of(st.none(), st.integers(min_value=0, max_value=5)),
            "month": st.sampled_from(["01", "02"]),
        }
    ),
    max_size=40,
)


def _rows(spec):
    out = []
    for s in spec:
        r = dict(ORDINARY)
        pickup = BASE + dt.timedelta(seconds=s["start"])
        r["tpep_pickup_datetime"] = pickup
        r["tpep_dropoff_datetime"] = None if s["seconds"] is None else pickup + dt.timedelta(seconds=s["seconds"])
        for k in ("trip_distance", "fare_amount", "total_amount", "tip_amount", "pulocationid", "dolocationid", "month"):
            r[k] = s[k]
        out.append(r)
    return out


SETTINGS = settings(max_examples=12, deadline=None, suppress_health_check=list(HealthCheck))
ZONES = [(1, "A", "One", "x"), (2, "A", "Two", "x"), (3, "B", "Three", "y")]


def _close(a, b):
    if a is None or b is None:
        return a is None and b is None
    if math.isnan(a) or math.isnan(b):
        return math.isnan(a) and math.isnan(b)
    return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-6)


@SETTINGS
@given(trip_rows)
def test_cleaned_and_rejected_split_the_input(spark, spec):
    b = raw(spark, _rows(spec))
    kept = silver_trips(b).count()
    assert kept + audit.rejected_trips(b).count() == len(spec)
    impact = quality.cleaning_impact(b, skip=()).first()
    assert (impact.valid_rows or 0) == kept
    assert (impact.valid_rows or 0) + (impact.rejected_rows or 0) <= len(spec)
    if kept:
        assert set(quality.silver_validation(silver_trips(b)).first().asDict().values()) == {0}


@SETTINGS
@given(trip_rows)
def test_summary_totals_equal_cleaned_totals(spark, spec):
    s = silver_trips(raw(spark, _rows(spec)))
    z = zones(spark, ZONES)
    want = s.agg(F.count(F.lit(1)), F.sum("total_amount")).first()
    for table in (gold.gold_monthly_performance(s), gold.gold_zone_performance(s, z), gold.gold_route_performance(s, z)):
        got = table.agg(F.sum("total_trips"), F.sum("total_revenue")).first()
        assert (got[0] or 0) == want[0]
        assert _close(got[1], want[1])


@SETTINGS
@given(trip_rows)
def test_results_do_not_depend_on_partitioning(spark, spec):
    b = raw(spark, _rows(spec))
    z = zones(spark, ZONES)
    one = sorted(map(tuple, gold.gold_zone_performance(silver_trips(b.coalesce(1)), z).collect()), key=repr)
    many = sorted(map(tuple, gold.gold_zone_performance(silver_trips(b.repartition(7)), z).collect()), key=repr)
    assert len(one) == len(many)
    for x, y in zip(one, many):
        assert all(_close(p, q) if isinstance(p, float) else p == q for p, q in zip(x, y))
