"""The physical plans read only what they need and stay on the JVM."""

from __future__ import annotations

import inspect
import os

from meterflow.operators import gold
from meterflow.plans import jobs, pipeline
from meterflow.plans.tables import bronze, silver, zones
from meterflow.sources.files import read_trips

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF")


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_cleaning_filters_reach_the_scan(spark, small):
    p = plan(silver(spark, small))
    scan = [line for line in p.splitlines() if "FileScan parquet" in line][0]
    for col in ("trip_distance", "fare_amount", "total_amount"):
        assert col in scan.split("PushedFilters:")[1], scan


def test_summary_reads_only_needed_columns(spark, small):
    p = plan(gold.gold_monthly_performance(silver(spark, small)))
    schema = p.split("ReadSchema:")[1]
    assert "pulocationid" not in schema and "payment_type" not in schema


def test_one_month_is_pruned_by_partition(spark, small, scratch):
    path = os.path.join(scratch, "bronze")
    pipeline.land_bronze(spark, bronze(spark, small), path)
    p = plan(read_trips(spark, path, year="2016", month="01"))
    assert "PartitionFilters: [isnotnull(year" in p


def test_zone_dictionary_is_broadcast(spark, small):
    p = plan(gold.gold_route_performance(silver(spark, small), zones(spark, small)))
    assert p.count("BroadcastHashJoin") == 2
    assert "SortMergeJoin" not in p


def test_top_k_reports_use_a_bounded_sort(spark, small):
    assert "TakeOrderedAndProject" in plan(jobs.top_pickup_zones(spark, small))


def test_no_python_in_any_report(spark, small):
    for name, fn in inspect.getmembers(jobs, inspect.isfunction):
        if fn.__module__ != jobs.__name__ or name.startswith("_"):
            continue
        p = plan(fn(spark, small))
        assert not any(node in p for node in PYTHON_NODES), name


def test_per_month_top_k_limits_before_the_shuffle(spark, small):
    for job in (jobs.top_zones_per_month, jobs.top_routes_per_month):
        assert plan(job(spark, small)).count("WindowGroupLimit") == 2, job.__name__


def test_year_over_year_scans_trips_once(spark, small):
    p = plan(jobs.yoy_monthly_trend(spark, small))
    assert "Join" not in p and p.count("FileScan parquet") == 1
