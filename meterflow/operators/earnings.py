"""What trips earn: what a driver can expect from a zone, which trips cost far
more than usual, and why revenue changed on the year before."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from meterflow.functions.trip_columns import per_unit

ROUTE = ["pickup_location_id", "dropoff_location_id"]


def known_routes(silver: DataFrame) -> DataFrame:
    """Trips with both zone IDs."""
    return silver.where(F.col("pickup_location_id").isNotNull() & F.col("dropoff_location_id").isNotNull())


def route_earnings(silver: DataFrame) -> DataFrame:
    """Trips, revenue and minutes per directed zone pair: all that
    :func:`zone_onward_earnings` needs to know of the trips."""
    return known_routes(silver).groupBy(*ROUTE).agg(
        F.count(F.lit(1)).alias("trips"),
        F.sum("total_amount").alias("revenue"),
        F.sum("trip_duration_minutes").alias("minutes"),
    )


def zone_onward_earnings(routes: DataFrame, trips: int = 10) -> DataFrame:
    """Expected revenue and minutes of a driver's next ``trips`` trips from each
    zone, from stored :func:`route_earnings`.

    Each trip is one of those that start in the zone, all equally likely, and
    the next starts where it ends; the driver stops early in a zone where none
    starts.  What can be expected of k trips is the mean of the first one plus
    what k - 1 trips bring from its dropoff zone, so each further trip is one
    join of the zone pairs with a row per zone, whatever the number of trips
    behind them.
    """
    first = routes.groupBy("pickup_location_id").agg(
        F.sum("trips").alias("total_trips"),
        (F.sum("revenue") / F.sum("trips")).alias("first_revenue"),
        (F.sum("minutes") / F.sum("trips")).alias("first_minutes"),
    )
    onward = first.select(
        F.col("pickup_location_id").alias("zone"), F.col("first_revenue").alias("onward_revenue"), F.col("first_minutes").alias("onward_minutes")
    )

    def expected(own: str, onward: str):
        further = F.col("trips") * F.coalesce(onward, F.lit(0.0))
        return (F.sum(F.col(own) + further) / F.sum("trips")).alias(onward)

    for _ in range(trips - 1):
        onward = (
            routes.join(onward, F.col("dropoff_location_id") == F.col("zone"), "left")
            .groupBy(F.col("pickup_location_id").alias("zone"))
            .agg(expected("revenue", "onward_revenue"), expected("minutes", "onward_minutes"))
        )
    return first.join(onward, F.col("pickup_location_id") == F.col("zone")).select(
        "pickup_location_id",
        "total_trips",
        F.col("onward_revenue").alias("expected_revenue"),
        F.col("onward_minutes").alias("expected_minutes"),
        per_unit("onward_revenue", "onward_minutes").alias("onward_revenue_per_minute"),
        per_unit("first_revenue", "first_minutes").alias("first_revenue_per_minute"),
    )


def usual_fares(silver: DataFrame, min_trips: int = 30) -> DataFrame:
    """The median fare of each directed zone pair with ``min_trips`` or more.

    The median is the smallest fare that at least half of the trips don't
    exceed.  Trips are counted per fare first, so a busy route is sorted by
    its distinct fares, whose number the smallest coin bounds, and not by its trips.
    """
    fares = known_routes(silver).groupBy(*ROUTE, "fare_amount").agg(F.count(F.lit(1)).alias("trips"))
    route = Window.partitionBy(*ROUTE)
    return (
        fares.withColumn("up_to", F.sum("trips").over(route.orderBy("fare_amount")))
        .withColumn("route_trips", F.sum("trips").over(route))
        .where((F.col("route_trips") >= min_trips) & (2 * F.col("up_to") >= F.col("route_trips")))
        .groupBy(*ROUTE, "route_trips")
        .agg(F.min("fare_amount").alias("usual_fare"))
    )


def overpriced_trips(silver: DataFrame, usual: DataFrame, times: float = 3.0) -> DataFrame:
    """Trips whose fare is more than ``times`` the usual one of their route.

    ``usual`` are stored :func:`usual_fares`.  Spark knows the size of a stored
    table before it plans the join: a small one is broadcast and the trips are
    only filtered, a large one is joined by a sort that splits busy routes.
    """
    return (
        silver.join(usual, ROUTE)
        .where(F.col("fare_amount") > times * F.col("usual_fare"))
        .select(
            "vendor_id",
            "pickup_datetime",
            "dropoff_datetime",
            *ROUTE,
            "rate_code_id",
            "trip_distance",
            "fare_amount",
            "total_amount",
            "usual_fare",
            "route_trips",
        )
    )


def revenue_change_drivers(silver: DataFrame) -> DataFrame:
    """Each month's revenue change on the same month a year earlier, split into
    the number of trips, the mix of routes and the revenue per trip.

    ``volume_effect`` is what more or fewer trips would have brought at the
    earlier revenue per trip.  ``price_effect`` compares revenue per trip on
    routes with trips in both months.  ``mix_effect`` is the rest: trips moved
    between routes, among them new and abandoned ones.  A NULL zone ID is a
    value of its own.  Months without trips a year earlier are left out.

    Each month's route totals are counted twice, for their own year and as the
    earlier figures of the next, so both meet by grouping and not by a join.
    """
    routes = silver.groupBy("year", "month", *ROUTE).agg(F.count(F.lit(1)).alias("n"), F.sum("total_amount").alias("r"))
    own = F.struct(F.col("year").cast("int").alias("of_year"), "year", "n", "r", F.lit(0).cast("long").alias("n0"), F.lit(0.0).alias("r0"))
    earlier = F.struct(
        (F.col("year").cast("int") + 1).alias("of_year"),
        F.lit(None).cast("string").alias("year"),
        F.lit(0).cast("long").alias("n"),
        F.lit(0.0).alias("r"),
        F.col("n").alias("n0"),
        F.col("r").alias("r0"),
    )
    paired = (
        routes.select("month", *ROUTE, F.inline(F.array(own, earlier)))
        .groupBy("of_year", "month", *ROUTE)
        .agg(F.max("year").alias("year"), *(F.sum(c).alias(c) for c in ("n", "r", "n0", "r0")))
    )
    dearer = F.when((F.col("n") > 0) & (F.col("n0") > 0), F.col("r") - F.col("n") * F.col("r0") / F.col("n0"))
    months = (
        paired.groupBy("of_year", "month")
        .agg(
            F.max("year").alias("year"),
            *(F.sum(c).alias(c) for c in ("n", "r", "n0", "r0")),
            F.coalesce(F.sum(dearer), F.lit(0.0)).alias("price_effect"),
        )
        .where((F.col("n") > 0) & (F.col("n0") > 0))
        .withColumn("volume_effect", (F.col("n") - F.col("n0")) * F.col("r0") / F.col("n0"))
    )
    return months.select(
        "year",
        "month",
        F.col("r").alias("total_revenue"),
        F.col("r0").alias("prior_revenue"),
        "volume_effect",
        (F.col("r") - F.col("r0") - F.col("volume_effect") - F.col("price_effect")).alias("mix_effect"),
        "price_effect",
    )
