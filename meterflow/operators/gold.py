"""Summary tables (Gold): per month, per pickup zone and per directed route.

Trips are first added up per month and zone IDs; these totals are joined to the
zone dictionary and added up again by name.  Spark chooses the join by the dictionary's size in bytes:
a broadcast, or a sort-merge join with adaptive skew splitting, so a hot pickup
zone never lands in one task.  Measures are partial-aggregated before the
shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterflow.functions.trip_columns import per_unit

MONTH_KEYS = ["year", "month"]
PAIR_KEYS = [*MONTH_KEYS, "pickup_location_id", "dropoff_location_id"]
_SUMMED = ("total_amount", "fare_amount", "tip_amount", "trip_distance", "trip_duration_minutes")


def trip_totals(silver: DataFrame, keys: list[str] = PAIR_KEYS) -> DataFrame:
    """Trips, sums and non-NULL counts per ``keys``.

    Any summary over some of the keys can be added up from these, so zones are
    joined to a row per ID pair and not to every trip.  A stream can't aggregate
    twice; there, each trip is a total of its own.
    """
    if silver.isStreaming:
        trips = F.lit(1).cast("long")
        totals = [(c, F.col(c), F.col(c).isNotNull().cast("long")) for c in _SUMMED]
    else:
        trips = F.count(F.lit(1))
        totals = [(c, F.sum(c), F.count(c)) for c in _SUMMED]
    columns = [trips.alias("trips")]
    for c, total, known in totals:
        columns += [total.alias(f"{c}_sum"), known.alias(f"{c}_known")]
    return silver.select(*keys, *columns) if silver.isStreaming else silver.groupBy(*keys).agg(*columns)


def measures(with_tip: bool = True) -> list[Column]:
    """The summary measures over :func:`trip_totals`, in column order.

    Means skip NULLs.  Unit revenues are ratios of sums, not means of per-trip
    ratios, and NULL when the divisor sums to 0.
    """

    def total(c: str) -> Column:
        return F.sum(f"{c}_sum")

    def mean(c: str) -> Column:
        return per_unit(total(c), F.sum(f"{c}_known"))

    out = [
        F.coalesce(F.sum("trips"), F.lit(0)).cast("long").alias("total_trips"),
        total("total_amount").cast("double").alias("total_revenue"),
        mean("fare_amount").alias("average_fare"),
    ]
    if with_tip:
        out.append(mean("tip_amount").alias("average_tip"))
    out += [
        mean("trip_distance").alias("average_trip_distance"),
        mean("trip_duration_minutes").alias("average_trip_duration"),
        per_unit(total("total_amount"), total("trip_distance")).alias("revenue_per_mile"),
        per_unit(total("total_amount"), total("trip_duration_minutes")).alias("revenue_per_minute"),
    ]
    return out


def _zone_side(zones: DataFrame, role: str) -> DataFrame:
    return zones.select(
        F.col("locationid").alias(f"_{role}_locationid"),
        F.col("borough").alias(f"{role}_borough"),
        F.col("zone").alias(f"{role}_zone"),
    )


def with_zone(trips: DataFrame, zones: DataFrame, role: str = "pickup") -> DataFrame:
    """Left-join the dictionary's borough and zone for one trip end.

    ``role`` is ``"pickup"`` or ``"dropoff"``; the trip's
    ``{role}_location_id`` is matched with ``locationid``.  Unmatched trips
    (and NULL IDs) keep one row with NULL names; an ID listed twice matches
    twice.
    """
    side = _zone_side(zones, role)
    joined = trips.join(side, trips[f"{role}_location_id"] == side[f"_{role}_locationid"], "left")
    return joined.drop(f"_{role}_locationid")


def with_route(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Both trip ends joined to the dictionary, each as its own role."""
    return with_zone(with_zone(trips, zones, "pickup"), zones, "dropoff")


def gold_monthly_performance(silver: DataFrame) -> DataFrame:
    """Eight measures per file (year, month)."""
    return monthly_summary(trip_totals(silver, MONTH_KEYS))


def monthly_summary(totals: DataFrame) -> DataFrame:
    return totals.groupBy(*MONTH_KEYS).agg(*measures())


def gold_zone_performance(
    silver: DataFrame, zones: DataFrame, unknown: str = "Unknown"
) -> DataFrame:
    """Eight measures per file month and pickup zone.

    A missing match or a NULL stored name is labelled ``unknown``; a NULL
    pickup ID is its own group.
    """
    return zone_summary(trip_totals(silver, [*MONTH_KEYS, "pickup_location_id"]), zones, unknown)


def zone_summary(totals: DataFrame, zones: DataFrame, unknown: str = "Unknown") -> DataFrame:
    j = with_zone(totals, zones, "pickup")
    keyed = j.withColumns(
        {
            "pickup_borough": F.coalesce("pickup_borough", F.lit(unknown)),
            "pickup_zone": F.coalesce("pickup_zone", F.lit(unknown)),
        }
    )
    return keyed.groupBy(
        "year", "month", "pickup_location_id", "pickup_borough", "pickup_zone"
    ).agg(*measures())


ROUTE_KEYS = [
    "year",
    "month",
    "pickup_location_id",
    "pickup_borough",
    "pickup_zone",
    "dropoff_location_id",
    "dropoff_borough",
    "dropoff_zone",
]


def gold_route_performance(silver: DataFrame, zones: DataFrame) -> DataFrame:
    """Seven measures (no tip) per file month and directed zone pair.

    Unmatched names stay NULL.  A to B and B to A are different routes.
    """
    return route_summary(trip_totals(silver), zones)


def route_summary(totals: DataFrame, zones: DataFrame) -> DataFrame:
    return with_route(totals, zones).groupBy(*ROUTE_KEYS).agg(*measures(with_tip=False))
