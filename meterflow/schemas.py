"""Declared schemas of the raw, cleaned and summary tables.

Partition values ``year`` and ``month`` are strings: a declared schema keeps
``month='01'`` as text, where inference would turn it into the integer 1.
"""

from __future__ import annotations

from pyspark.sql.types import (
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

L, D, S, T = LongType(), DoubleType(), StringType(), TimestampNTZType()

# Raw trip columns in file order, with their declared types.
BRONZE_TRIPS = StructType(
    [
        StructField("vendorid", L),
        StructField("tpep_pickup_datetime", T),
        StructField("tpep_dropoff_datetime", T),
        StructField("passenger_count", L),
        StructField("trip_distance", D),
        StructField("ratecodeid", L),
        StructField("store_and_fwd_flag", S),
        StructField("pulocationid", L),
        StructField("dolocationid", L),
        StructField("payment_type", L),
        StructField("fare_amount", D),
        StructField("extra", D),
        StructField("mta_tax", D),
        StructField("tip_amount", D),
        StructField("tolls_amount", D),
        StructField("improvement_surcharge", D),
        StructField("total_amount", D),
        StructField("year", S),
        StructField("month", S),
    ]
)

PARTITION_COLUMNS = ("year", "month")

# Raw name -> cleaned name, for the six columns that are renamed; the other
# measure columns keep their names.
SILVER_RENAMES = {
    "vendorid": "vendor_id",
    "tpep_pickup_datetime": "pickup_datetime",
    "tpep_dropoff_datetime": "dropoff_datetime",
    "ratecodeid": "rate_code_id",
    "pulocationid": "pickup_location_id",
    "dolocationid": "dropoff_location_id",
}

# The 17 measure columns, in order, under their cleaned names.
SILVER_MEASURE_COLUMNS = [
    SILVER_RENAMES.get(f.name, f.name)
    for f in BRONZE_TRIPS.fields
    if f.name not in PARTITION_COLUMNS
]

SILVER_DERIVED_COLUMNS = [
    "trip_duration_minutes",
    "revenue_per_mile",
    "revenue_per_minute",
    "pickup_hour",
    "pickup_day_of_week",
]

SILVER_COLUMNS = SILVER_MEASURE_COLUMNS + SILVER_DERIVED_COLUMNS + list(PARTITION_COLUMNS)

ZONE_LOOKUP = StructType(
    [
        StructField("locationid", L),
        StructField("borough", S),
        StructField("zone", S),
        StructField("service_zone", S),
    ]
)
