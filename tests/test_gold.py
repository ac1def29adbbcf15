"""Summary tables and reports on small hand-built cases."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from meterflow.operators import gold, quality, reports
from meterflow.operators.silver import silver_trips
from meterflow.schemas import BRONZE_TRIPS
from rows import raw, trip, zones

ZONES = [
    (1, "Manhattan", "Midtown", "Yellow Zone"),
    (2, "Queens", "JFK Airport", "Airports"),
    (3, "Queens", "JFK Airport", "Airports"),  # a second ID with the same names
    (4, "Bronx", "Fordham", "Boro Zone"),
    (4, "Bronx", "Fordham", "Boro Zone"),  # listed twice
]


@pytest.fixture(scope="module")
def z(spark):
    return zones(spark, ZONES)


def test_unit_revenue_is_a_ratio_of_sums(spark, z):
    cleaned = silver_trips(
        raw(spark, [trip(total_amount=10.0, trip_distance=1.0), trip(total_amount=30.0, trip_distance=9.0)])
    )
    row = gold.gold_monthly_performance(cleaned).first()
    assert row.total_trips == 2
    assert math.isclose(row.revenue_per_mile, 4.0)
    assert math.isclose(row.revenue_per_minute, 2.0)


def test_mean_tip_skips_nulls(spark):
    cleaned = silver_trips(raw(spark, [trip(tip_amount=2.0), trip(tip_amount=None)]))
    row = gold.gold_monthly_performance(cleaned).first()
    assert row.total_trips == 2 and row.average_tip == 2.0


def test_unmatched_and_null_pickups(spark, z):
    cleaned = silver_trips(raw(spark, [trip(pulocationid=999), trip(pulocationid=None), trip()]))
    assert cleaned.count() == 3
    zone_rows = gold.gold_zone_performance(cleaned, z).collect()
    labels = {(r.pickup_location_id, r.pickup_borough, r.pickup_zone) for r in zone_rows}
    assert (999, "Unknown", "Unknown") in labels
    assert (None, "Unknown", "Unknown") in labels
    routes = gold.gold_route_performance(cleaned, z).collect()
    assert {r.pickup_zone for r in routes} == {None, "Midtown"}


def test_duplicated_dictionary_row_doubles_its_trips(spark, z):
    cleaned = silver_trips(raw(spark, [trip(pulocationid=4)]))
    per_zone = gold.gold_zone_performance(cleaned, z).collect()
    assert len(per_zone) == 1 and per_zone[0].total_trips == 2
    u = quality.zone_key_uniqueness(z).first()
    assert u.total_zone_rows == 5 and u.unique_location_ids == 4


def test_ids_sharing_a_name_merge_in_the_name_ranking(spark, z):
    cleaned = silver_trips(raw(spark, [trip(pulocationid=2), trip(pulocationid=3)]))
    per_zone = gold.gold_zone_performance(cleaned, z)
    assert per_zone.count() == 2
    top = reports.top_pickup_zones(per_zone).collect()
    assert [(r.pickup_zone, r.trips) for r in top] == [("JFK Airport", 2)]


def test_route_floor_is_inclusive_over_months(spark):
    rows = []
    for i in range(1000):
        rows.append(trip(pulocationid=1, dolocationid=2, month="01" if i % 2 else "02"))
    for i in range(999):
        rows.append(trip(pulocationid=4, dolocationid=1, month="01" if i % 2 else "02"))
    unique = zones(spark, ZONES[:4])
    routes = gold.gold_route_performance(silver_trips(raw(spark, rows)), unique)
    top = reports.top_revenue_routes(routes).collect()
    assert [(r.pickup_zone, r.dropoff_zone, r.trips) for r in top] == [("Midtown", "JFK Airport", 1000)]


def test_directed_routes(spark, z):
    cleaned = silver_trips(
        raw(
            spark,
            [trip(pulocationid=1, dolocationid=2), trip(pulocationid=2, dolocationid=1), trip(pulocationid=1, dolocationid=1)],
        )
    )
    assert gold.gold_route_performance(cleaned, z).count() == 3


def test_misfiled_pickup_counts_in_its_file_month(spark):
    import datetime as dt

    feb = dt.datetime(2015, 2, 10, 8, 0, 0)
    cleaned = silver_trips(
        raw(spark, [trip(tpep_pickup_datetime=feb, tpep_dropoff_datetime=feb + dt.timedelta(minutes=5))])
    )
    row = gold.gold_monthly_performance(cleaned).first()
    assert (row.year, row.month) == ("2015", "01")


def test_identical_trips_are_both_kept(spark):
    assert silver_trips(raw(spark, [trip(), trip()])).count() == 2


def test_empty_raw_table(spark, z):
    empty = spark.createDataFrame([], BRONZE_TRIPS)
    profile = quality.missing_value_profile(empty).first().asDict()
    assert profile.pop("total_rows") == 0
    assert gold.gold_monthly_performance(silver_trips(empty)).count() == 0


def test_gold_totals_equal_cleaned_totals(spark, small):
    from meterflow.plans.tables import silver, zones as read_zones

    s = silver(spark, small)
    zl = read_zones(spark, small).dropDuplicates(["locationid"])
    want = s.agg(F.count(F.lit(1)), F.sum("total_amount")).first()
    for table in (gold.gold_monthly_performance(s), gold.gold_zone_performance(s, zl), gold.gold_route_performance(s, zl)):
        got = table.agg(F.sum("total_trips"), F.sum("total_revenue")).first()
        assert got[0] == want[0]
        assert math.isclose(got[1], want[1], rel_tol=1e-9)


def test_join_without_broadcast_gives_the_same_rows(spark, small):
    from meterflow.plans.tables import silver, zones as read_zones

    s = silver(spark, small)
    zl = read_zones(spark, small)
    a = sorted(tuple(r) for r in gold.with_route(s, zl).collect())
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        b = sorted(tuple(r) for r in gold.with_route(s, zl).collect())
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    assert a == b


def test_year_over_year_never_jumps_a_missing_year(spark):
    monthly = spark.createDataFrame(
        [("2014", "01", 10, 100.0), ("2016", "01", 20, 300.0), ("2017", "01", 30, 300.0), ("2017", "02", 5, 50.0)],
        "year string, month string, total_trips long, total_revenue double",
    )
    got = {(r.year, r.month): r for r in reports.yoy_monthly_trend(monthly).collect()}
    assert got[("2016", "01")].prior_trips is None
    assert got[("2017", "01")].prior_trips == 20 and got[("2017", "01")].trips_change_pct == 50.0
    assert got[("2017", "01")].revenue_change_pct == 0.0
    assert got[("2017", "02")].prior_trips is None
