"""Vehicles in use and free, and demand to expect, from hand-made trips."""

from __future__ import annotations

import datetime as dt

from meterflow.operators import fleet, forecast
from meterflow.operators.silver import silver_trips
from meterflow.plans import pipeline
from meterflow.plans.reconcile import reconcile_stored_tables
from rows import raw, trip, zones


def _trip(start: str, end: str, **changes) -> dict:
    times = {"tpep_pickup_datetime": dt.datetime.fromisoformat(start), "tpep_dropoff_datetime": dt.datetime.fromisoformat(end)}
    return trip(**times | changes)


def test_peak_over_midnight_and_with_touching_trips(spark):
    rows = [
        _trip("2015-01-01 23:50:00", "2015-01-02 00:10:00"),
        _trip("2015-01-01 23:55:00", "2015-01-02 00:00:00"),
        _trip("2015-01-02 00:10:00", "2015-01-02 00:20:00"),
        _trip("2015-01-02 08:00:00", "2015-01-02 08:10:00"),
        _trip("2015-01-02 08:10:00", "2015-01-02 08:30:00"),
        _trip("2015-01-02 23:30:00", "2015-01-03 00:00:00"),
        _trip("2015-01-05 10:00:00", "2015-01-05 10:30:00"),
        _trip("2015-01-05 10:00:30", "2015-01-05 10:20:00"),
        _trip("2015-01-05 10:19:59", "2015-01-05 10:25:00"),
        _trip("2015-01-05 10:19:59", "2015-01-05 10:25:00"),
        _trip("2015-01-05 10:25:00", "2015-01-05 10:40:00"),
    ]
    found = fleet.peak_trips_in_progress(silver_trips(raw(spark, rows))).collect()
    assert {str(r.service_date): (r.trips, r.peak_trips, str(r.peak_start)) for r in found} == {
        "2015-01-01": (2, 2, "2015-01-01 23:55:00"),
        "2015-01-02": (5, 1, "2015-01-02 00:00:00"),
        "2015-01-05": (5, 4, "2015-01-05 10:19:59"),
    }


def test_balance_counts_each_trip_where_and_when_it_starts_and_ends(spark):
    rows = [
        _trip("2015-01-04 23:50:00", "2015-01-05 00:10:00"),
        _trip("2015-01-05 00:00:00", "2015-01-05 00:59:00", pulocationid=2, dolocationid=2),
        _trip("2015-01-05 00:00:00", "2015-01-05 00:30:00", pulocationid=None, dolocationid=999),
    ]
    found = fleet.zone_vehicle_balance(silver_trips(raw(spark, rows))).collect()
    assert {tuple(r) for r in found} == {(1, 7, 23, 1, 0, -1), (2, 1, 0, 1, 2, 1), (None, 1, 0, 1, 0, -1), (999, 1, 0, 0, 1, 1)}


def test_shifts_list_every_date_of_a_month(spark):
    rows = [_trip(f"2015-02-{d:02} 10:00:00", f"2015-02-{d:02} 10:10:00", month="02") for d in (2, 2, 2, 9, 16, 16, 3)]
    misfiled = [_trip("2015-03-01 00:00:00", "2015-03-01 00:10:00", month="02"), _trip("2008-04-02 01:00:00", "2008-04-02 01:10:00", month="04")]
    found = {str(r.pickup_date): tuple(r)[1:] for r in forecast.daily_demand_shifts(silver_trips(raw(spark, rows + misfiled))).collect()}
    assert len(found) == 28 + 30
    assert found["2015-02-02"] == (3, 36.0, 1.0, 200.0)
    assert found["2015-02-23"] == (0, 0.0, 2.0, -100.0)
    assert found["2015-02-03"] == (1, 12.0, 0.0, None)
    assert found["2015-04-02"] == (0, 0.0, 0.0, None)


def _months(spark, last: int):
    """Ten trips on each Monday at 10, and one on each Tuesday; ``last`` each
    Monday of the last month."""
    rows = []
    for year, month, days in ((2015, 12, 31), (2016, 1, 31), (2016, 2, 29)):
        for day in range(1, days + 1):
            date = dt.date(year, month, day)
            times = {0: last if month == 2 else 10, 1: 1}.get(date.weekday(), 0)
            rows += [_trip(f"{date} 10:00:00", f"{date} 10:10:00", year=str(year), month=f"{month:02}")] * times
    return forecast.monthly_cells(silver_trips(raw(spark, rows)))


def test_forecast_learns_only_from_earlier_months(spark):
    found = {r.pickup_day_of_week: r for r in forecast.zone_demand_forecast(_months(spark, 10)).collect()}
    # Both months have four Tuesdays; February has five Mondays, January four.
    assert (found[1].previous_trips, found[1].actual_trips) == (40, 50)
    assert abs(found[1].forecast_trips - 50) < 1 and abs(found[2].forecast_trips - 4) < 1
    errors = forecast.forecast_errors(forecast.zone_demand_forecast(_months(spark, 10))).first()
    assert errors.forecast_trips_error < errors.previous_trips_error
    other = {r.pickup_day_of_week: r for r in forecast.zone_demand_forecast(_months(spark, 3)).collect()}
    assert other[1].actual_trips == 15
    assert [other[d].forecast_trips for d in (1, 2)] == [found[d].forecast_trips for d in (1, 2)]


def test_one_month_gives_no_forecast(spark):
    assert forecast.zone_demand_forecast(forecast.monthly_cells(silver_trips(raw(spark, [trip()])))).collect() == []


def test_audit_finds_stale_and_doubled_months(spark, scratch):
    listed = zones(spark, [(1, "A", "x", "s"), (1, "A", "y", "s"), (2, "B", "z", "s"), (2, "B", "z", "s")])
    trips = raw(spark, [trip(), trip(month="02"), trip(month="02", pulocationid=None), trip(month="03", dolocationid=7)])
    pipeline.build_gold_tables(spark, trips, listed, scratch + "/t")

    def disagreeing(trips):
        rows = reconcile_stored_tables(spark, trips, listed, scratch + "/t").collect()
        return len(rows), {(r.table_name, r.month, r.expected_trips, r.stored_trips) for r in rows if not r.agrees}

    assert disagreeing(trips) == (12, set())
    silver = pipeline.read_silver(spark, scratch + "/t", pipeline.silver_schema(spark))
    doubled = silver.where("month = '03'").collect()
    spark.createDataFrame(doubled, silver.schema).write.mode("append").partitionBy("year", "month").parquet(scratch + "/t/silver_trips")
    count, found = disagreeing(trips.unionByName(raw(spark, [trip(month="04")])))
    assert count == 16
    assert found == {
        ("silver_trips", "03", 1, 2),
        ("silver_trips", "04", 1, 0),
        ("gold_monthly_performance", "04", 1, 0),
        ("gold_zone_performance", "04", 2, 0),
        ("gold_route_performance", "04", 4, 0),
    }
