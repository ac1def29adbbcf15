"""Cleaning rules on rows at every limit, with NULL and NaN inputs."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from meterflow.functions.rules import DEFAULT_RULES, DRY_RUN_SKIP
from meterflow.operators import audit, quality
from meterflow.operators.silver import silver_trips
from rows import raw, trip

NAN = float("nan")

# case, row, dry-run verdict (True valid, False rejected, None neither),
# kept in the cleaned table, whole minutes
CASES = [
    ("ordinary", trip(), True, True, 10),
    ("zero distance", trip(trip_distance=0.0), False, False, 10),
    ("distance at the limit", trip(trip_distance=100.0), True, True, 10),
    ("distance over the limit", trip(trip_distance=100.01), False, False, 10),
    ("zero fare", trip(fare_amount=0.0), True, True, 10),
    ("negative fare", trip(fare_amount=-0.01), False, False, 10),
    ("NaN fare", trip(fare_amount=NAN), False, False, 10),
    ("zero total", trip(total_amount=0.0), False, False, 10),
    ("total at the limit", trip(total_amount=500.0), True, True, 10),
    ("total over the limit", trip(total_amount=500.01), False, False, 10),
    ("zero duration", trip(0), False, False, 0),
    ("reversed times", trip(-90), False, False, -1),
    ("sub-minute across a minute mark", trip(20), True, False, 0),
    ("exactly one minute", trip(60), True, True, 1),
    ("180 min 59 s", trip(10859), True, True, 180),
    ("181 min", trip(10860), False, False, 181),
    ("NULL fare only", trip(fare_amount=None), None, False, 10),
    ("NULL fare and zero distance", trip(fare_amount=None, trip_distance=0.0), False, False, 10),
    ("NULL dropoff", trip(None), None, False, None),
]


@pytest.fixture(scope="module")
def edge(spark):
    rows = [dict(r, vendorid=i) for i, (_, r, *_x) in enumerate(CASES)]
    return raw(spark, rows)


def test_dry_run_verdicts(edge):
    p = DEFAULT_RULES.keep(skip=DRY_RUN_SKIP)
    got = dict(edge.select("vendorid", p.alias("v")).collect())
    for i, (name, _, verdict, _, _) in enumerate(CASES):
        assert got[i] == verdict, name


def test_cleaned_rows(edge):
    kept = {r.vendor_id: r for r in silver_trips(edge).collect()}
    for i, (name, _, _, in_silver, minutes) in enumerate(CASES):
        assert (i in kept) == in_silver, name
        if in_silver:
            row = kept[i]
            assert row.trip_duration_minutes == minutes, name
            assert row.pickup_hour == 10 and row.pickup_day_of_week == 7, name
            assert row.year == "2015" and row.month == "01", name


def test_dry_run_counts_and_gap(edge):
    impact = quality.cleaning_impact(edge).first()
    verdicts = [c[2] for c in CASES]
    assert impact.total_rows == len(CASES)
    assert impact.valid_rows == verdicts.count(True)
    assert impact.rejected_rows == verdicts.count(False)
    gap = audit.dry_run_gap(edge).first()
    assert gap.silver_rows == sum(c[3] for c in CASES)
    assert gap.gap_rows == 1  # the sub-minute trip
    assert gap.undetermined_rows == verdicts.count(None)


def test_kept_and_rejected_split_the_table(edge):
    kept = silver_trips(edge).count()
    rejected = audit.rejected_trips(edge)
    assert kept + rejected.count() == len(CASES)
    reasons = {r.vendorid: r.reasons for r in rejected.collect()}
    assert reasons[1] == ["distance_positive"]
    assert reasons[6] == ["fare_nonnegative"]
    assert reasons[11] == ["dropoff_after_pickup", "duration_positive"]
    assert reasons[16] == ["missing_input"]
    assert reasons[17] == ["distance_positive", "missing_input"]


def test_rule_flags_verdict(edge):
    flags = {r.vendorid: r for r in audit.cleaning_rule_flags(edge).collect()}
    assert flags[0].verdict == "valid" and flags[0].failed_rules == []
    assert flags[12].verdict == "rejected" and flags[12].failed_rules == ["duration_positive"]
    assert flags[16].verdict == "undetermined"
    assert flags[18].verdict == "undetermined"


def test_validation_of_cleaned_rows_is_all_zero(edge):
    row = quality.silver_validation(silver_trips(edge)).first().asDict()
    assert set(row.values()) == {0}


def test_unit_revenue_is_null_on_zero_divisors(spark):
    df = raw(spark, [trip(0, trip_distance=0.0), trip()])
    from meterflow.operators.silver import trip_unit_revenue

    got = {r.trip_distance: r for r in trip_unit_revenue(df).collect()}
    assert got[0.0].revenue_per_mile is None and got[0.0].revenue_per_minute is None
    assert math.isclose(got[2.0].revenue_per_mile, 6.0)
    assert math.isclose(got[2.0].revenue_per_minute, 1.2)


def test_results_do_not_depend_on_session_time_zone(spark, edge):
    before = sorted(tuple(r) for r in silver_trips(edge).collect())
    zone = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        after = sorted(tuple(r) for r in silver_trips(edge).collect())
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert before == after
