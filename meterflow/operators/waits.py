"""How long free vehicles wait in a zone for their next passenger.

Trips name no vehicle.  Each trip's end leaves a free vehicle in its dropoff
zone; each trip's start takes the one in its pickup zone that has waited longest,
if it has not waited too long.  That is a queue per zone, and a busy zone's queue
may hold a large part of all trips.  So it is cut into periods as long as the
longest wait: a vehicle taken in one period came in that period or the one
before.  All that a period must know of the past is how many vehicles of the
period before are gone.  How it passes that number on is found for all periods
at once, then the numbers are chained over a zone's periods, and then all
periods are worked through at once.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MAX_WAIT_MINUTES = 60
_MICROSECONDS = 60_000_000


def zone_periods(silver: DataFrame, max_wait_minutes: int = MAX_WAIT_MINUTES) -> DataFrame:
    """Per zone and period its starts and ends by moment, in order, together with
    the ends of the period before.

    Trips are added up per moment first, so a period holds at most a row for
    each tick of the meters' clock, however busy the zone.  Times count from
    the start of the period, in microseconds.
    """
    length = max_wait_minutes * _MICROSECONDS

    def event(role: str, starts: int):
        moment = F.timestamp_diff("MICROSECOND", F.lit("1970-01-01").cast("timestamp_ntz"), F.col(f"{role}_datetime"))
        return F.struct(
            F.col(f"{role}_location_id").alias("location_id"),
            moment.alias("moment"),
            F.lit(starts).alias("starts"),
            F.lit(1 - starts).alias("ends"),
        )

    moments = (
        silver.select(F.inline(F.array(event("pickup", 1), event("dropoff", 0))))
        .where(F.col("location_id").isNotNull())
        .groupBy("location_id", "moment")
        .agg(F.sum("starts").alias("starts"), F.sum("ends").alias("ends"))
        .withColumn("time", F.pmod("moment", F.lit(length)))
        .withColumn("period", F.expr(f"(moment - time) div {length}"))
    )

    def entry(later: int, starts):
        return F.struct(
            (F.col("period") + later).alias("period"),
            F.struct((F.col("time") - later * length).alias("time"), starts.alias("starts"), F.col("ends").alias("ends")).alias("entry"),
        )

    own, carried = entry(0, F.col("starts")), entry(1, F.lit(0).cast("long"))
    entries = moments.select("location_id", F.inline(F.when(F.col("ends") > 0, F.array(own, carried)).otherwise(F.array(own))))
    is_own = F.col("entry.time") >= 0
    return (
        entries.groupBy("location_id", "period")
        .agg(
            F.sum("entry.starts").alias("departures"),
            F.sum(F.when(is_own, F.col("entry.ends")).otherwise(0)).alias("arrivals"),
            F.sort_array(F.collect_list("entry")).alias("entries"),
        )
        .where((F.col("departures") > 0) | (F.col("arrivals") > 0))
        .select("location_id", "period", "departures", "arrivals", *(F.col(f"entries.{c}").alias(c) for c in ("time", "starts", "ends")))
    )


def _serve(gone: int, time: np.ndarray, starts: np.ndarray, ends: np.ndarray, length: int) -> tuple[int, int, int]:
    """Work through a period whose first ``gone`` vehicles are gone.  Returns how
    many are gone at its end, how many starts were served, and their waits added up."""
    arrived = np.cumsum(ends)
    before = arrived - ends
    at = np.flatnonzero(starts)
    # Vehicles that have waited too long at each start.
    late = np.append(before, arrived[-1])[np.searchsorted(time, time[at] - length)]
    first, last = np.zeros(len(at), np.int64), np.zeros(len(at), np.int64)
    for i, (wanted, expired, present) in enumerate(zip(starts[at].tolist(), late.tolist(), arrived[at].tolist())):
        first[i] = gone = max(gone, expired)
        last[i] = gone = min(gone + wanted, present)

    waited_from = np.append(0, np.cumsum(ends * time))

    def times_up_to(vehicles: np.ndarray) -> np.ndarray:
        """Sum of the arrival times of the first ``vehicles``."""
        moment = np.searchsorted(arrived, vehicles)
        return waited_from[moment] + (vehicles - before[moment]) * time[moment]

    served = last - first
    waited = (served * time[at]).sum() - (times_up_to(last) - times_up_to(first)).sum()
    return gone, int(served.sum()), int(waited)


def _passed_on(length: int):
    def passed_on(batches: Iterator[tuple[pd.Series, ...]]) -> Iterator[pd.DataFrame]:
        for time, starts, ends in batches:
            rows = []
            for t, s, e in zip(time, starts, ends):
                earlier = int(e[t < 0].sum())
                least, most = (max(_serve(gone, t, s, e, length)[0] - earlier, 0) for gone in (0, earlier))
                rows.append((int(s.sum()) - earlier, least, most))
            yield pd.DataFrame(rows, columns=["shift", "least", "most"])

    return F.pandas_udf(passed_on, "shift long, least long, most long")


def _served(length: int):
    def served(batches: Iterator[tuple[pd.Series, ...]]) -> Iterator[pd.DataFrame]:
        for gone, time, starts, ends in batches:
            rows = [_serve(g, t, s, e, length)[1:] for g, t, s, e in zip(gone, time, starts, ends)]
            yield pd.DataFrame(rows, columns=["served", "waited"])

    return F.pandas_udf(served, "served long, waited long")


def _chain(periods: pd.DataFrame) -> pd.DataFrame:
    """How many vehicles of the period before are gone when each period of a
    zone begins.  After a period without starts none are."""
    periods = periods.sort_values("period")
    gone, previous, out = 0, None, []
    for period, shift, least, most in periods[["period", "shift", "least", "most"]].itertuples(index=False):
        gone = gone if previous == period - 1 else 0
        out.append(gone)
        gone, previous = min(max(gone + shift, least), most), period
    return pd.DataFrame({"location_id": periods["location_id"], "period": periods["period"], "gone": out})


def zone_vehicle_waits(periods: DataFrame, max_wait_minutes: int = MAX_WAIT_MINUTES) -> DataFrame:
    """Per zone how many starts found a free vehicle and how long those had
    waited on average, from stored :func:`zone_periods` of the same longest wait.

    At the same moment vehicles come before they are taken.  A vehicle that has
    waited for exactly the longest wait may still be taken.  ``came_empty`` are
    starts that found none, ``left_empty`` vehicles that nobody took.  Trips
    without a zone ID count only at their other end.
    """
    length = max_wait_minutes * _MICROSECONDS
    passed_on = _passed_on(length)("time", "starts", "ends")
    # A row per zone and period: the calendar bounds what one zone can have.
    gone = (
        periods.where("departures > 0")
        .select("location_id", "period", passed_on.alias("p"))
        .select("location_id", "period", "p.*")
        .groupBy("location_id")
        .applyInPandas(_chain, "location_id long, period long, gone long")
    )
    found = periods.join(gone, ["location_id", "period"], "left").select(
        "location_id",
        "departures",
        "arrivals",
        _served(length)(F.coalesce("gone", F.lit(0)), "time", "starts", "ends").alias("s"),
    )
    totals = found.groupBy("location_id").agg(
        F.sum("departures").alias("departures"),
        F.sum("arrivals").alias("arrivals"),
        F.sum("s.served").alias("served_locally"),
        F.sum("s.waited").alias("waited"),
    )
    return totals.select(
        "location_id",
        "departures",
        "arrivals",
        "served_locally",
        (F.col("departures") - F.col("served_locally")).alias("came_empty"),
        (F.col("arrivals") - F.col("served_locally")).alias("left_empty"),
        F.when(F.col("served_locally") > 0, F.col("waited") / F.col("served_locally") / _MICROSECONDS).alias("mean_wait_minutes"),
    )
