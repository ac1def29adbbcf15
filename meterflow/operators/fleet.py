"""What the trips say about the vehicles that made them: how many were under
way at once, and where they end up free."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from meterflow.functions.trip_columns import pickup_day_of_week, pickup_hour


def peak_trips_in_progress(silver: DataFrame) -> DataFrame:
    """Per date the trips under way at some moment, the most at one moment, and
    the first moment with that many.

    A trip is under way from its pickup up to, but not including, its dropoff,
    on every date that it touches.  Starts and ends are added up per moment and
    then swept in order.  Each minute is swept on its own, and its peak is moved
    by what the minutes before it leave under way; so a busy date is shared out,
    and only one row per minute is ordered over the whole date.
    """
    last = F.to_date(F.col("dropoff_datetime") - F.expr("interval 1 microsecond"))
    midnight = F.col("service_date").cast("timestamp_ntz")
    next_midnight = F.date_add("service_date", 1).cast("timestamp_ntz")
    dated = silver.select(
        "pickup_datetime",
        "dropoff_datetime",
        F.explode(F.sequence(F.to_date("pickup_datetime"), last)).alias("service_date"),
    )
    start = F.struct(F.greatest("pickup_datetime", midnight).alias("moment"), F.lit(1).alias("starts"), F.lit(0).alias("ends"))
    end = F.struct(F.col("dropoff_datetime").alias("moment"), F.lit(0).alias("starts"), F.lit(1).alias("ends"))
    events = dated.select(
        "service_date",
        F.explode(F.when(F.col("dropoff_datetime") < next_midnight, F.array(start, end)).otherwise(F.array(start))).alias("event"),
    )
    moments = events.groupBy("service_date", "event.moment").agg(
        F.sum("event.starts").alias("starts"), F.sum(F.col("event.starts") - F.col("event.ends")).alias("change")
    )

    minute = F.date_trunc("minute", "moment").cast("timestamp_ntz").alias("minute")
    in_minute = Window.partitionBy("service_date", "minute").orderBy("moment")
    # The smallest pair is the highest level, and of equal ones the earliest.
    minutes = (
        moments.select("*", minute)
        .withColumn("level", F.sum("change").over(in_minute))
        .groupBy("service_date", "minute")
        .agg(
            F.sum("starts").alias("starts"),
            F.sum("change").alias("change"),
            F.min(F.struct((-F.col("level")).alias("below"), "moment")).alias("peak"),
        )
    )
    before = Window.partitionBy("service_date").orderBy("minute").rowsBetween(Window.unboundedPreceding, -1)
    carried = F.coalesce(F.sum("change").over(before), F.lit(0))
    return (
        minutes.withColumn("peak", F.struct((F.col("peak.below") - carried).alias("below"), "peak.moment"))
        .groupBy("service_date")
        .agg(F.sum("starts").alias("trips"), F.min("peak").alias("peak"))
        .select("service_date", "trips", (-F.col("peak.below")).alias("peak_trips"), F.col("peak.moment").alias("peak_start"))
    )


def zone_vehicle_balance(silver: DataFrame) -> DataFrame:
    """Departures, arrivals and their difference per zone, weekday and hour.

    Each trip leaves its pickup zone at the pickup time and reaches its dropoff
    zone at the dropoff time, which may lie in a later hour or on another day.
    A NULL zone is a zone of its own.
    """

    def event(role: str, departures: int):
        return F.struct(
            F.col(f"{role}_location_id").alias("location_id"),
            pickup_day_of_week(f"{role}_datetime").alias("day_of_week"),
            pickup_hour(f"{role}_datetime").alias("hour"),
            F.lit(departures).alias("departures"),
        )

    events = silver.select(F.inline(F.array(event("pickup", 1), event("dropoff", 0))))
    arrivals = F.sum(1 - F.col("departures"))
    departures = F.sum("departures")
    return events.groupBy("location_id", "day_of_week", "hour").agg(
        departures.alias("departures"), arrivals.alias("arrivals"), (arrivals - departures).alias("net_arrivals")
    )
