"""Build small raw trip and zone tables for tests.

All trips, zones and amounts built here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt

from meterflow.schemas import BRONZE_TRIPS, ZONE_LOOKUP

START = dt.datetime(2015, 1, 4, 10, 0, 50)  # a Sunday

ORDINARY = dict(
    vendorid=1,
    tpep_pickup_datetime=START,
    tpep_dropoff_datetime=START + dt.timedelta(seconds=600),
    passenger_count=1,
    trip_distance=2.0,
    ratecodeid=1,
    store_and_fwd_flag="N",
    pulocationid=1,
    dolocationid=2,
    payment_type=1,
    fare_amount=10.0,
    extra=0.0,
    mta_tax=0.5,
    tip_amount=1.0,
    tolls_amount=0.0,
    improvement_surcharge=0.3,
    total_amount=12.0,
    year="2015",
    month="01",
)


def trip(seconds: float | None = 600, **changes) -> dict:
    """An ordinary trip with ``changes``; ``seconds`` sets the dropoff time
    from the pickup time (``None`` for a NULL dropoff)."""
    row = dict(ORDINARY)
    row["tpep_dropoff_datetime"] = (
        None if seconds is None else START + dt.timedelta(seconds=seconds)
    )
    row.update(changes)
    return row


def raw(spark, rows: list[dict]):
    return spark.createDataFrame(
        [tuple(r[f.name] for f in BRONZE_TRIPS.fields) for r in rows], BRONZE_TRIPS
    )


def zones(spark, rows: list[tuple]):
    return spark.createDataFrame(rows, ZONE_LOOKUP)
