"""Waits of free vehicles against a queue kept vehicle by vehicle."""

from __future__ import annotations

import datetime as dt
import random
from collections import defaultdict, deque

import pytest

from meterflow.operators.silver import silver_trips
from meterflow.operators.waits import zone_periods, zone_vehicle_waits
from rows import raw, trip

DAY = dt.datetime(2015, 1, 5)


def _queue(trips: list[dict], longest: dt.timedelta) -> dict:
    events = [(t["tpep_dropoff_datetime"], 0, t["dolocationid"]) for t in trips]
    events += [(t["tpep_pickup_datetime"], 1, t["pulocationid"]) for t in trips]
    free, out = defaultdict(deque), defaultdict(lambda: [0, 0, 0, 0.0])
    for moment, is_start, zone in sorted((e for e in events if e[2] is not None)):
        out[zone][1 - is_start] += 1
        if not is_start:
            free[zone].append(moment)
            continue
        while free[zone] and moment - free[zone][0] > longest:
            free[zone].popleft()
        if free[zone]:
            out[zone][2] += 1
            out[zone][3] += (moment - free[zone].popleft()).total_seconds() / 60
    return {z: (d, a, s, pytest.approx(w / s) if s else None) for z, (d, a, s, w) in out.items()}


def _trip(start: float, minutes: float, origin, to) -> dict:
    start = DAY + dt.timedelta(minutes=start)
    return trip(tpep_pickup_datetime=start, tpep_dropoff_datetime=start + dt.timedelta(minutes=minutes), pulocationid=origin, dolocationid=to)


def _found(spark, trips: list[dict], minutes: int) -> dict:
    rows = zone_vehicle_waits(zone_periods(silver_trips(raw(spark, trips)), minutes), minutes).collect()
    assert all(r.came_empty == r.departures - r.served_locally and r.left_empty == r.arrivals - r.served_locally for r in rows)
    return {r.location_id: (r.departures, r.arrivals, r.served_locally, r.mean_wait_minutes) for r in rows}


@pytest.mark.parametrize("minutes, step", [(60, 1), (60, 0.25), (7, 1)])
def test_equals_a_queue_of_single_vehicles(spark, minutes, step):
    chance = random.Random(minutes + step)
    trips = []
    for _ in range(1500):
        # Busy and quiet hours by turns; many trips share a moment.
        hour = chance.choice([0, 1, 1, 1, 2, 3, 3, 4, 7, 8])
        start = hour * 60 + step * chance.randrange(int(60 / step))
        trips.append(_trip(start, chance.choice([1, 5, 30, 60, 90]), chance.choice([1, 1, 1, 2, 3, None]), chance.choice([1, 1, 2, 2, 4, None])))
    assert _found(spark, trips, minutes) == _queue(trips, dt.timedelta(minutes=minutes))


def test_longest_wait_and_equal_moments(spark):
    trips = [_trip(0, 10, 1, 2), _trip(70, 5, 2, 3), _trip(75, 5, 3, 9), _trip(141, 1, 9, 9)]
    assert _found(spark, trips, 60) == {1: (1, 0, 0, None), 2: (1, 1, 1, 60.0), 3: (1, 1, 1, 0.0), 9: (1, 2, 0, None)}


def test_no_trips(spark):
    assert _found(spark, [trip(fare_amount=-1.0)], 60) == {}
