"""The cleaned trip table (Silver) and per-trip derived columns."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterflow.functions.rules import DEFAULT_RULES, CleaningRules
from meterflow.functions.trip_columns import (
    duration_minutes,
    per_unit,
    pickup_day_of_week,
    pickup_hour,
)
from meterflow.schemas import (
    BRONZE_TRIPS,
    PARTITION_COLUMNS,
    SILVER_RENAMES,
)


def _renamed_measures() -> list:
    return [
        F.col(f.name).alias(SILVER_RENAMES.get(f.name, f.name))
        for f in BRONZE_TRIPS.fields
        if f.name not in PARTITION_COLUMNS
    ]


def silver_trips(bronze: DataFrame, rules: CleaningRules = DEFAULT_RULES) -> DataFrame:
    """Keep trips that pass all eight rules; rename and derive columns.

    The duration in whole minutes is computed once and shared by the
    duration rules and the derived columns.  The column-against-literal
    rules on distance, fare and total reach the Parquet scan as pushed
    filters; the timestamp rules compare two columns and stay in the
    ``Filter``.  ``year`` and ``month`` are the file's, never recomputed
    from the pickup time, so a misfiled trip stays in its file's month.
    """
    m = "trip_duration_minutes"
    with_m = bronze.withColumn(m, duration_minutes(rules.pickup_col, rules.dropoff_col))
    kept = with_m.filter(rules.keep(minutes=F.col(m)))
    return kept.select(
        *_renamed_measures(),
        F.col(m),
        per_unit("total_amount", "trip_distance").alias("revenue_per_mile"),
        per_unit("total_amount", m).alias("revenue_per_minute"),
        pickup_hour("tpep_pickup_datetime").alias("pickup_hour"),
        pickup_day_of_week("tpep_pickup_datetime").alias("pickup_day_of_week"),
        *PARTITION_COLUMNS,
    )


def trip_time_features(bronze: DataFrame) -> DataFrame:
    """Every raw trip with its whole-minute duration, pickup hour and ISO
    weekday; nothing is filtered."""
    return bronze.select(
        "tpep_pickup_datetime",
        "tpep_dropoff_datetime",
        duration_minutes("tpep_pickup_datetime", "tpep_dropoff_datetime").alias(
            "trip_duration_minutes"
        ),
        pickup_hour("tpep_pickup_datetime").cast("long").alias("pickup_hour"),
        pickup_day_of_week("tpep_pickup_datetime").cast("long").alias("pickup_day_of_week"),
    )


def trip_unit_revenue(bronze: DataFrame) -> DataFrame:
    """Every raw trip with revenue per mile and per minute; NULL where the
    divisor is 0 or NULL, so uncleaned rows never fail the query."""
    m = duration_minutes("tpep_pickup_datetime", "tpep_dropoff_datetime")
    return bronze.select(
        "total_amount",
        "trip_distance",
        m.alias("trip_duration_minutes"),
        per_unit("total_amount", "trip_distance").alias("revenue_per_mile"),
        per_unit("total_amount", m).alias("revenue_per_minute"),
    )
