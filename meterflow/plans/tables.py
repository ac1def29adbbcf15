"""Locations of the input tables inside a data folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from pyspark.sql import functions as F

from meterflow.operators.gold import with_zone
from meterflow.operators.silver import silver_trips
from meterflow.sources.conform import conform
from meterflow.sources.files import read_trips, read_zones


def table_path(folder: str, name: str) -> str:
    return os.path.join(folder, f"{name}.parquet")


def bronze(spark: SparkSession, folder: str) -> DataFrame:
    return read_trips(spark, table_path(folder, "trips"))


def zones(spark: SparkSession, folder: str) -> DataFrame:
    return read_zones(spark, table_path(folder, "zone_lookup"))


def zone_lines(spark: SparkSession, folder: str) -> DataFrame:
    """The lines of the hand-kept dictionary file."""
    return spark.read.parquet(table_path(folder, "zone_csv_lines"))


def late_path(folder: str) -> str:
    return table_path(folder, "late_trips")


def late(spark: SparkSession, folder: str) -> DataFrame:
    """The late delivery cast to the raw trip schema."""
    return conform(spark.read.parquet(late_path(folder)))


def silver(spark: SparkSession, folder: str) -> DataFrame:
    return silver_trips(bronze(spark, folder))


def zone_trips(spark: SparkSession, folder: str, unknown: str = "Unknown") -> DataFrame:
    """Cleaned trips labelled with their pickup borough and zone as the zone
    summary labels them: ``unknown`` when unmatched or NULL."""
    j = with_zone(silver(spark, folder), zones(spark, folder), "pickup")
    return j.withColumns(
        {
            "pickup_borough": F.coalesce("pickup_borough", F.lit(unknown)),
            "pickup_zone": F.coalesce("pickup_zone", F.lit(unknown)),
        }
    )
