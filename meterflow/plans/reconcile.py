"""Whether the stored tables still fit the raw trips, month by month."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from meterflow.functions.rules import DEFAULT_RULES, CleaningRules
from meterflow.operators.silver import silver_trips
from meterflow.plans import pipeline

MONTH = ("year", "month")
#: Revenues are sums of doubles, whose last digits depend on the order.
TOLERANCE = 1e-9


def expected_totals(bronze: DataFrame, zones: DataFrame, rules: CleaningRules = DEFAULT_RULES) -> DataFrame:
    """Trips and revenue per month that each stored table should hold.

    An ID that the dictionary lists several times multiplies its trips in the
    tables that join the dictionary.  Trips are added up per pair of IDs first, so
    only those totals are joined.
    """
    pairs = silver_trips(bronze, rules).groupBy(*MONTH, "pickup_location_id", "dropoff_location_id").agg(
        F.count(F.lit(1)).alias("trips"), F.sum("total_amount").cast("double").alias("revenue")
    )
    listed = zones.groupBy("locationid").agg(F.count(F.lit(1)).alias("times"))
    for role in ("pickup", "dropoff"):
        side = listed.select(F.col("locationid").alias(f"{role}_location_id"), F.col("times").alias(f"{role}_times"))
        pairs = pairs.join(side, f"{role}_location_id", "left")
    pickups = F.coalesce("pickup_times", F.lit(1))
    times = {
        "silver_trips": F.lit(1),
        "gold_monthly_performance": F.lit(1),
        "gold_zone_performance": pickups,
        "gold_route_performance": pickups * F.coalesce("dropoff_times", F.lit(1)),
    }
    tables = F.inline(F.array(*(F.struct(F.lit(n).alias("table_name"), t.cast("long").alias("times")) for n, t in times.items())))
    return (
        pairs.select(*MONTH, "trips", "revenue", tables)
        .groupBy("table_name", *MONTH)
        .agg(F.sum(F.col("trips") * F.col("times")).alias("expected_trips"), F.sum(F.col("revenue") * F.col("times")).alias("expected_revenue"))
    )


def stored_totals(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Trips and revenue per month that the tables do hold."""

    def totals(name: str, trips: Column, revenue: str) -> DataFrame:
        held = tables[name].groupBy(*MONTH).agg(trips.alias("stored_trips"), F.sum(revenue).cast("double").alias("stored_revenue"))
        return held.select(F.lit(name).alias("table_name"), *MONTH, "stored_trips", "stored_revenue")

    parts = [totals("silver_trips", F.count(F.lit(1)), "total_amount")]
    parts += [totals(name, F.sum("total_trips"), "total_revenue") for name in pipeline.GOLD_TABLES]
    return reduce(DataFrame.unionByName, parts)


def reconcile(
    bronze: DataFrame, zones: DataFrame, tables: Mapping[str, DataFrame], rules: CleaningRules = DEFAULT_RULES
) -> DataFrame:
    """Expected beside stored totals per table and month, and whether they agree.

    ``tables`` holds the cleaned and summary tables by name, read as they are.
    A month that only one side has counts as 0 on the other.
    """
    both = expected_totals(bronze, zones, rules).join(stored_totals(tables), ["table_name", *MONTH], "full_outer")
    both = both.fillna(0, ["expected_trips", "expected_revenue", "stored_trips", "stored_revenue"])
    gap = F.abs(F.col("expected_revenue") - F.col("stored_revenue"))
    close = gap <= TOLERANCE * F.greatest(F.abs("expected_revenue"), F.abs("stored_revenue"))
    return both.withColumn("agrees", (F.col("expected_trips") == F.col("stored_trips")) & close)


def reconcile_stored_tables(spark: SparkSession, bronze: DataFrame, zones: DataFrame, root: str) -> DataFrame:
    """:func:`reconcile` for the tables that ``build_gold_tables`` keeps under ``root``."""
    tables = {name: pipeline.read_gold(spark, root, name) for name in pipeline.GOLD_TABLES}
    tables["silver_trips"] = pipeline.read_silver(spark, root, pipeline.silver_schema(spark))
    return reconcile(bronze, zones, tables)
