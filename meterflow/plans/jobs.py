"""Jobs over a data folder, one per report or table.

Each function takes ``(spark, folder)``, reads the raw tables from the
folder and returns the lazy result.  The summary-table jobs compute Gold
straight from the cleaned trips; ``build_gold_tables`` is the stored
variant that writes Silver first and builds Gold from the written table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from meterflow.operators import audit, demand, earnings, fleet, forecast, gold, outliers, quality, reports
from meterflow.operators import silver as silver_ops
from meterflow.plans.tables import bronze, late, silver, zone_trips, zones


# Cleaned trips and summary tables -------------------------------------------

def silver_trips(spark: SparkSession, folder: str) -> DataFrame:
    return silver(spark, folder)


def gold_monthly_performance(spark: SparkSession, folder: str) -> DataFrame:
    return gold.gold_monthly_performance(silver(spark, folder))


def gold_zone_performance(spark: SparkSession, folder: str) -> DataFrame:
    return gold.gold_zone_performance(silver(spark, folder), zones(spark, folder))


def gold_route_performance(spark: SparkSession, folder: str) -> DataFrame:
    return gold.gold_route_performance(silver(spark, folder), zones(spark, folder))


def pickup_zone_join(spark: SparkSession, folder: str) -> DataFrame:
    return gold.with_zone(silver(spark, folder), zones(spark, folder), "pickup")


def route_zone_join(spark: SparkSession, folder: str) -> DataFrame:
    return gold.with_route(silver(spark, folder), zones(spark, folder))


def trip_time_features(spark: SparkSession, folder: str) -> DataFrame:
    return silver_ops.trip_time_features(bronze(spark, folder))


def trip_unit_revenue(spark: SparkSession, folder: str) -> DataFrame:
    return silver_ops.trip_unit_revenue(bronze(spark, folder))


# Reports ---------------------------------------------------------------------

def monthly_report(spark: SparkSession, folder: str) -> DataFrame:
    return reports.monthly_report(gold_monthly_performance(spark, folder))


def zone_report(spark: SparkSession, folder: str) -> DataFrame:
    return reports.zone_report(gold_zone_performance(spark, folder))


def top_pickup_zones(spark: SparkSession, folder: str) -> DataFrame:
    return reports.top_pickup_zones(gold_zone_performance(spark, folder))


def top_revenue_routes(spark: SparkSession, folder: str) -> DataFrame:
    return reports.top_revenue_routes(gold_route_performance(spark, folder))


# Quality profiles ------------------------------------------------------------

def bronze_row_count(spark: SparkSession, folder: str) -> DataFrame:
    return quality.row_count(bronze(spark, folder), "total_rows")


def bronze_partition_counts(spark: SparkSession, folder: str) -> DataFrame:
    return quality.partition_counts(bronze(spark, folder))


def missing_value_profile(spark: SparkSession, folder: str) -> DataFrame:
    return quality.missing_value_profile(bronze(spark, folder))


def invalid_value_profile(spark: SparkSession, folder: str) -> DataFrame:
    return quality.invalid_value_profile(bronze(spark, folder))


def cleaning_impact(spark: SparkSession, folder: str) -> DataFrame:
    return quality.cleaning_impact(bronze(spark, folder))


def silver_row_count(spark: SparkSession, folder: str) -> DataFrame:
    return quality.row_count(silver(spark, folder), "silver_rows")


def silver_partition_counts(spark: SparkSession, folder: str) -> DataFrame:
    return quality.partition_counts(silver(spark, folder))


def silver_validation(spark: SparkSession, folder: str) -> DataFrame:
    return quality.silver_validation(silver(spark, folder))


def zone_lookup_preview(spark: SparkSession, folder: str) -> DataFrame:
    return quality.zone_lookup_preview(zones(spark, folder))


def zone_key_uniqueness(spark: SparkSession, folder: str) -> DataFrame:
    return quality.zone_key_uniqueness(zones(spark, folder))


def outlier_profile(spark: SparkSession, folder: str) -> DataFrame:
    return outliers.outlier_profile(bronze(spark, folder))


def outlier_profile_approx(spark: SparkSession, folder: str) -> DataFrame:
    return outliers.outlier_profile_approx(bronze(spark, folder))


def outlier_profile_by_month(spark: SparkSession, folder: str) -> DataFrame:
    return outliers.outlier_profile_by_month(bronze(spark, folder))


def layer_retention(spark: SparkSession, folder: str) -> DataFrame:
    return quality.layer_retention(bronze(spark, folder))


def layer_retention_by_month(spark: SparkSession, folder: str) -> DataFrame:
    return quality.layer_retention_by_month(bronze(spark, folder))


def dry_run_gap(spark: SparkSession, folder: str) -> DataFrame:
    return audit.dry_run_gap(bronze(spark, folder))


# Row-level audits ------------------------------------------------------------

def cleaning_rule_flags(spark: SparkSession, folder: str) -> DataFrame:
    return audit.cleaning_rule_flags(bronze(spark, folder))


def rejected_trips(spark: SparkSession, folder: str) -> DataFrame:
    return audit.rejected_trips(bronze(spark, folder))


def misfiled_trips(spark: SparkSession, folder: str) -> DataFrame:
    return audit.misfiled_trips(bronze(spark, folder))


def duplicate_trip_groups(spark: SparkSession, folder: str) -> DataFrame:
    return audit.duplicate_trip_groups(bronze(spark, folder))


def unmatched_zone_ids(spark: SparkSession, folder: str) -> DataFrame:
    return audit.unmatched_zone_ids(bronze(spark, folder), zones(spark, folder))


def zone_lookup_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    return audit.zone_lookup_duplicates(zones(spark, folder))


def zone_lookup_unquoted(spark: SparkSession, folder: str) -> DataFrame:
    return audit.zone_lookup_unquoted(zones(spark, folder))


def conform_late_delivery(spark: SparkSession, folder: str) -> DataFrame:
    return late(spark, folder)


def late_delivery_profile(spark: SparkSession, folder: str) -> DataFrame:
    return audit.late_delivery_profile(late(spark, folder), bronze(spark, folder))


# Headline, trend and ranking reports -----------------------------------------

def kpi_summary(spark: SparkSession, folder: str) -> DataFrame:
    return reports.kpi_summary(gold_monthly_performance(spark, folder))


def yoy_monthly_trend(spark: SparkSession, folder: str) -> DataFrame:
    return reports.yoy_monthly_trend(gold_monthly_performance(spark, folder))


def yoy_quarter_change(spark: SparkSession, folder: str) -> DataFrame:
    return reports.yoy_quarter_change(gold_monthly_performance(spark, folder))


def zone_yoy_change(spark: SparkSession, folder: str) -> DataFrame:
    return reports.zone_yoy_change(gold_zone_performance(spark, folder))


def zone_demand_vs_efficiency(spark: SparkSession, folder: str) -> DataFrame:
    return reports.zone_demand_vs_efficiency(zone_trips(spark, folder))


def zone_revenue_efficiency_monthly(spark: SparkSession, folder: str) -> DataFrame:
    return reports.zone_revenue_efficiency_monthly(gold_zone_performance(spark, folder))


def borough_demand_share(spark: SparkSession, folder: str) -> DataFrame:
    return reports.borough_demand_share(gold_zone_performance(spark, folder))


def top_zones_per_month(spark: SparkSession, folder: str) -> DataFrame:
    return reports.top_zones_per_month(gold_zone_performance(spark, folder))


def top_routes_per_month(spark: SparkSession, folder: str) -> DataFrame:
    return reports.top_routes_per_month(gold_route_performance(spark, folder))


def borough_flow_matrix(spark: SparkSession, folder: str) -> DataFrame:
    return reports.borough_flow_matrix(gold_route_performance(spark, folder))


def airport_corridors(spark: SparkSession, folder: str) -> DataFrame:
    return reports.airport_corridors(gold_route_performance(spark, folder), zones(spark, folder))


def two_way_corridors(spark: SparkSession, folder: str) -> DataFrame:
    return reports.two_way_corridors(gold_route_performance(spark, folder), zones(spark, folder))


def temporal_demand(spark: SparkSession, folder: str) -> DataFrame:
    return demand.temporal_demand(silver(spark, folder))


def temporal_demand_by_borough(spark: SparkSession, folder: str) -> DataFrame:
    return demand.temporal_demand_by_borough(zone_trips(spark, folder))


def airport_share_by_month(spark: SparkSession, folder: str) -> DataFrame:
    return demand.airport_share_by_month(silver(spark, folder), zones(spark, folder))


def payment_type_mix(spark: SparkSession, folder: str) -> DataFrame:
    return demand.payment_type_mix(silver(spark, folder))


def hourly_revenue_by_month(spark: SparkSession, folder: str) -> DataFrame:
    return demand.hourly_revenue_by_month(silver(spark, folder))


def vendor_quality_profile(spark: SparkSession, folder: str) -> DataFrame:
    return quality.vendor_quality_profile(bronze(spark, folder))


def passenger_count_profile(spark: SparkSession, folder: str) -> DataFrame:
    return quality.passenger_count_profile(bronze(spark, folder))


def zone_pair_duration_profile(spark: SparkSession, folder: str) -> DataFrame:
    return outliers.zone_pair_duration_profile(bronze(spark, folder))


# Vehicles and what to expect -------------------------------------------------

def peak_trips_in_progress(spark: SparkSession, folder: str) -> DataFrame:
    return fleet.peak_trips_in_progress(silver(spark, folder))


def zone_vehicle_balance(spark: SparkSession, folder: str) -> DataFrame:
    return fleet.zone_vehicle_balance(silver(spark, folder))


def daily_demand_shifts(spark: SparkSession, folder: str) -> DataFrame:
    return forecast.daily_demand_shifts(silver(spark, folder))


def revenue_change_drivers(spark: SparkSession, folder: str) -> DataFrame:
    return earnings.revenue_change_drivers(silver(spark, folder))
