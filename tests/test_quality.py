"""Checks that must notice a fault: dirty rows, lost order, wrong percentiles."""

from __future__ import annotations

import pytest
from meterflow.operators import quality
from meterflow.operators.outliers import outlier_profile_approx
from meterflow.operators.silver import silver_trips
from meterflow.plans import jobs
from meterflow.plans.tables import bronze, zones
from meterflow.sources.conform import ConformError, conform
from pyspark.sql import functions as F
from rows import raw, trip


def test_validation_counts_each_kind_of_dirty_row(spark):
    clean = silver_trips(raw(spark, [trip()]))
    dirty = {
        "invalid_distance": {"trip_distance": 0.0},
        "excessive_distance": {"trip_distance": 1e6},
        "negative_fare": {"fare_amount": -1.0},
        "invalid_total": {"total_amount": 0.0},
        "excessive_total": {"total_amount": 1e6},
        "invalid_duration": {"trip_duration_minutes": 0},
        "excessive_duration": {"trip_duration_minutes": 1_000_000},
    }
    for name, changes in dirty.items():
        rows = clean
        for column, value in changes.items():
            rows = rows.withColumn(column, F.lit(value).cast(clean.schema[column].dataType))
        counts = quality.silver_validation(rows.unionByName(clean)).first().asDict()
        assert {k for k, v in counts.items() if v} == {name} and counts[name] == 1


def test_invalid_values_are_counted_by_kind(spark):
    rows = [
        trip(),
        trip(trip_distance=0.0, total_amount=0.0),
        trip(trip_distance=-1.0, fare_amount=0.0),
        trip(fare_amount=-2.5, total_amount=-3.0),
        trip(0),
        trip(-60),
        trip(None, trip_distance=None, fare_amount=None, total_amount=None),
    ]
    counts = quality.invalid_value_profile(raw(spark, rows)).first().asDict()
    assert counts == {"invalid_distance": 2, "negative_fare": 1, "invalid_total_amount": 2, "invalid_duration": 2}


def test_dry_run_counts_passing_and_failing_rows(spark):
    # A trip of under a minute passes the dry run; a NULL is neither.
    rows = [trip(), trip(30), trip(trip_distance=100.0), trip(trip_distance=100.1), trip(0), trip(total_amount=500.1), trip(fare_amount=None)]
    assert tuple(quality.cleaning_impact(raw(spark, rows)).first()) == (7, 3, 3)


def test_reports_come_in_order(spark, small):
    months = [(r.year, r.month) for r in jobs.monthly_report(spark, small).collect()]
    assert len(months) > 1 and months == sorted(months)
    ranked = [(r.year, r.month, -r.total_trips, r.pickup_location_id) for r in jobs.zone_report(spark, small).collect()]
    assert len(ranked) == 20 and ranked == sorted(ranked)


def test_approximate_percentiles_are_close_in_rank(spark, small):
    trips = bronze(spark, small)
    row = outlier_profile_approx(trips, {"distance": (50, 99)}).first()
    values = sorted(r[0] for r in trips.select("trip_distance").collect() if r[0] is not None)
    assert (row.min_distance, row.max_distance) == (values[0], values[-1])
    for share, got in zip((0.5, 0.99), [v for k, v in row.asDict().items() if k[:3] not in ("min", "max")]):
        below, upto = sum(x < got for x in values), sum(x <= got for x in values)
        assert below - 0.001 * len(values) - 1 <= share * len(values) <= upto + 0.001 * len(values) + 1


def test_preview_shows_rows_of_the_dictionary(spark, small):
    every = [tuple(r) for r in zones(spark, small).collect()]
    shown = [tuple(r) for r in jobs.zone_lookup_preview(spark, small).collect()]
    assert len(shown) == 10 and all(r in every for r in shown)


def test_a_delivery_that_cannot_be_cast_is_refused(spark):
    trips = raw(spark, [trip()])
    with pytest.raises(ConformError, match="missing"):
        conform(trips.drop("fare_amount"))
    with pytest.raises(ConformError, match="cannot cast"):
        conform(trips.withColumn("fare_amount", F.array("fare_amount")))


def test_a_longer_month_is_not_shortened(spark):
    rows = raw(spark, [trip(month="1"), trip(month="012")])
    assert sorted(r.month for r in conform(rows).collect()) == ["01", "012"]
