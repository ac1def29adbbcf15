"""Usual demand, departures from it, and what to expect next month."""

from __future__ import annotations

import calendar
import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

CELL = ("pickup_location_id", "pickup_day_of_week", "pickup_hour")


def daily_demand_shifts(silver: DataFrame) -> DataFrame:
    """Each date's trips and revenue beside the mean of the same weekday's other
    dates in that month.

    Every date of a file month is listed, also without trips.  Trips whose
    pickup lies outside their file's month are left out.
    """
    year, month = F.col("year").try_cast("int"), F.col("month").try_cast("int")
    own = (F.year("pickup_datetime") == year) & (F.month("pickup_datetime") == month)
    per_date = silver.groupBy(
        F.make_date(year, month, F.lit(1)).alias("first"), F.when(own, F.to_date("pickup_datetime")).alias("date")
    ).agg(F.count(F.lit(1)).alias("trips"), F.sum("total_amount").cast("double").alias("revenue"))
    # At most 31 dates and one row of left-out trips are gathered for a month.
    months = per_date.groupBy("first").agg(F.collect_list(F.struct("date", "trips", "revenue")).alias("dates"))
    every = months.where("first is not null").select(
        "first", "dates", F.explode(F.sequence("first", F.last_day("first"))).alias("pickup_date")
    )
    found = F.get(F.filter("dates", lambda d: d.date == F.col("pickup_date")), 0)
    weekday = Window.partitionBy("first", F.weekday("pickup_date"))
    others = F.count(F.lit(1)).over(weekday) - 1
    usual = F.col("usual_trips")
    return (
        every.withColumn("found", found)
        .withColumn("total_trips", F.coalesce("found.trips", F.lit(0)))
        .withColumn("total_revenue", F.coalesce("found.revenue", F.lit(0.0)))
        .withColumn("usual_trips", (F.sum("total_trips").over(weekday) - F.col("total_trips")) / others)
        .select(
            "pickup_date",
            "total_trips",
            "total_revenue",
            "usual_trips",
            F.try_divide(100 * (F.col("total_trips") - usual), usual).alias("change_pct"),
        )
    )


def monthly_cells(silver: DataFrame) -> DataFrame:
    """Pickups per file month, zone, weekday and hour: all that a forecast
    needs, and small enough to store and read again."""
    return silver.groupBy("year", "month", *CELL).agg(F.count(F.lit(1)).alias("trips"))


def _weekdays(year: str, month: str) -> list[int]:
    """How often each weekday, Monday first, falls in the month."""
    days = calendar.monthrange(int(year), int(month))[1]
    first = dt.date(int(year), int(month), 1).weekday()
    return [sum((first + d) % 7 == w for d in range(days)) for w in range(7)]


def zone_demand_forecast(cells: DataFrame) -> DataFrame:
    """Expected pickups per zone, weekday and hour in the last month of
    ``cells``, learnt from the months before, beside the true number and the
    previous month's.

    Counts of single cells are noisy, so each is drawn towards what the zone's
    total and the hour's share of all trips lead one to expect.  How strongly
    depends on how far cells differ from that expectation beyond chance, which is
    fitted over all cells (a gamma-Poisson model).  Weekdays count by how often
    they fall in each month.  Empty with fewer than two months.
    """
    months = sorted(((r.year, r.month) for r in cells.select("year", "month").distinct().collect()), key=lambda m: (int(m[0]), int(m[1])))
    schema = ", ".join([*(f"{c} long" for c in CELL), "previous_trips long, actual_trips long, forecast_trips double"])
    if len(months) < 2:
        return cells.sparkSession.createDataFrame([], schema)
    *known, previous, test = months
    past = [_weekdays(*m) for m in (*known, previous)]

    def trips_of(month: tuple[str, str]):
        return F.coalesce(F.sum(F.when((F.col("year") == month[0]) & (F.col("month") == month[1]), F.col("trips"))), F.lit(0))

    def by_weekday(numbers: list[int]):
        return F.element_at(F.array(*map(F.lit, numbers)), F.col("pickup_day_of_week").cast("int"))

    per_cell = (
        cells.dropna(subset=list(CELL))
        .groupBy(*CELL)
        .agg(F.sum("trips").alias("all_trips"), trips_of(previous).alias("previous_trips"), trips_of(test).alias("actual_trips"))
        .withColumn("seen", F.col("all_trips") - F.col("actual_trips"))
        .where("seen > 0")
        .withColumn("past_days", by_weekday([sum(w) for w in zip(*past)]))
        .withColumn("next_days", by_weekday(_weekdays(*test)))
    )
    total = per_cell.agg(F.sum("seen")).first()[0]
    if not total:
        return cells.sparkSession.createDataFrame([], schema)
    zone, hour = Window.partitionBy("pickup_location_id"), Window.partitionBy("pickup_day_of_week", "pickup_hour")
    expected = per_cell.withColumn("expected", F.sum("seen").over(zone) * F.sum("seen").over(hour) / total)
    # Beyond chance, squared differences grow with the square of the expectation.
    beyond, square = expected.agg(
        F.sum((F.col("seen") - F.col("expected")) ** 2 - F.col("expected")), F.sum(F.col("expected") ** 2)
    ).first()
    spread = max(beyond / square, 1e-9)
    drawn = F.col("expected") * (F.col("seen") + 1 / spread) / (F.col("expected") + 1 / spread)
    return expected.select(
        *CELL, "previous_trips", "actual_trips", (drawn * F.col("next_days") / F.col("past_days")).alias("forecast_trips")
    )


def forecast_errors(forecast: DataFrame) -> DataFrame:
    """One row: mean squared error of the forecast, and of expecting the
    previous month's trips again."""
    return forecast.agg(
        *(F.avg((F.col(c) - F.col("actual_trips")) ** 2).alias(f"{c}_error") for c in ("forecast_trips", "previous_trips"))
    )
