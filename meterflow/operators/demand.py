"""Demand patterns over cleaned trips: weekday and hour, borough, airports."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from meterflow.functions.trip_columns import per_unit
from meterflow.operators.reports import airport_ids, flag_airports


def temporal_demand(silver: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
    """Trips, revenue and unit revenue per pickup weekday and hour over all
    months, optionally split further by the columns in ``by``."""
    return silver.groupBy(*by, "pickup_day_of_week", "pickup_hour").agg(
        F.count(F.lit(1)).alias("total_trips"),
        F.sum("total_amount").cast("double").alias("total_revenue"),
        per_unit(F.sum("total_amount"), F.sum("trip_distance")).alias("revenue_per_mile"),
        per_unit(F.sum("total_amount"), F.sum("trip_duration_minutes")).alias(
            "revenue_per_minute"
        ),
    )


def temporal_demand_by_borough(zone_trips: DataFrame) -> DataFrame:
    """Trips and revenue by pickup borough, weekday and hour.

    ``zone_trips`` are cleaned trips labelled as for the zone summary
    (``Unknown`` when unmatched).
    """
    return temporal_demand(zone_trips, by=("pickup_borough",)).select(
        "pickup_borough",
        "pickup_day_of_week",
        "pickup_hour",
        "total_trips",
        "total_revenue",
        "revenue_per_minute",
    )


def airport_share_by_month(silver: DataFrame, zones: DataFrame) -> DataFrame:
    """Per file month, the share of cleaned trips and revenue that start or
    end at an airport zone.

    The airport set is distinct IDs, so flagging never duplicates a trip.
    """
    airports = airport_ids(zones)
    flagged = flag_airports(silver, airports)
    at_airport = F.col("pickup_is_airport") | F.col("dropoff_is_airport")
    per_month = flagged.groupBy("year", "month").agg(
        F.count(F.lit(1)).alias("total_trips"),
        F.sum("total_amount").cast("double").alias("total_revenue"),
        F.sum(F.when(at_airport, F.lit(1)).otherwise(F.lit(0))).cast("long").alias("airport_trips"),
        F.sum(F.when(at_airport, F.col("total_amount"))).cast("double").alias("airport_revenue"),
    )
    # A month with no airport trip has revenue 0, not NULL.
    per_month = per_month.withColumn(
        "airport_revenue",
        F.when(F.col("airport_trips") == 0, F.lit(0.0)).otherwise(F.col("airport_revenue")),
    )
    return per_month.withColumns(
        {
            "airport_trip_share": per_unit("airport_trips", "total_trips"),
            "airport_revenue_share": per_unit("airport_revenue", "total_revenue"),
        }
    )


def payment_type_mix(silver: DataFrame) -> DataFrame:
    """Per file month and payment type: trips, revenue, mean tip, and the
    type's share of the month's trips and revenue.

    Card tips are recorded and cash tips are not, so the mix explains the
    tip averages of the summary tables.  The share window runs over one row
    per month and payment type, never over trips.
    """
    per_type = silver.groupBy("year", "month", "payment_type").agg(
        F.count(F.lit(1)).alias("total_trips"),
        F.sum("total_amount").cast("double").alias("total_revenue"),
        F.avg("tip_amount").alias("average_tip"),
    )
    month = Window.partitionBy("year", "month")
    return per_type.select(
        "year",
        "month",
        "payment_type",
        "total_trips",
        "total_revenue",
        "average_tip",
        per_unit(F.col("total_trips"), F.sum("total_trips").over(month)).alias("trip_share"),
        per_unit(F.col("total_revenue"), F.sum("total_revenue").over(month)).alias("revenue_share"),
    )


def hourly_revenue_by_month(silver: DataFrame) -> DataFrame:
    """Trips, revenue and revenue per minute per file month and pickup hour,
    to see whether the busy hours shift between months and years."""
    return silver.groupBy("year", "month", "pickup_hour").agg(
        F.count(F.lit(1)).alias("total_trips"),
        F.sum("total_amount").cast("double").alias("total_revenue"),
        per_unit(F.sum("total_amount"), F.sum("trip_duration_minutes")).alias(
            "revenue_per_minute"
        ),
    )
