"""Answers from merged monthly summaries against all trips."""

from __future__ import annotations

from collections import defaultdict

from meterflow.operators import zone_periods
from meterflow.plans import pipeline
from meterflow.plans.tables import silver

COLUMNS = ("total_amount", "trip_duration_minutes", "revenue_per_minute")


def _groups(trips: list) -> dict:
    groups = defaultdict(list)
    for t in trips:
        quarter = f"{t.year}-Q{(int(t.month) + 2) // 3}"
        for period in (f"{t.year}-{t.month}", quarter, t.year, "all"):
            groups[period, t.pickup_location_id].append(t)
    return groups


def _close_in_rank(values: list, share: float, got) -> bool:
    values, n = sorted(values), len(values)
    below, upto = sum(v < got for v in values), sum(v <= got for v in values)
    exact = max(1, -(-round(share * 100) * n // 100))
    return got in values and below + 1 - 0.01 * n <= exact <= upto + 0.01 * n


def test_periods_from_stored_months(spark, odd, scratch):
    cleaned = silver(spark, odd)
    path = f"{scratch}/zone-months"
    first = cleaned.where("year = '2015'")
    pipeline.write_months(zone_periods.zone_month_sketches(first), path, "dynamic")
    schema = zone_periods.zone_month_sketches(cleaned).schema
    early = {f for r in spark.read.parquet(path).inputFiles() for f in [r]}
    pipeline.write_months(zone_periods.zone_month_sketches(cleaned.where("year = '2016'")), path, "dynamic")
    stored = spark.read.schema(schema).parquet(path)
    assert early < set(stored.inputFiles())

    groups = _groups(cleaned.select("year", "month", "pickup_location_id", "dropoff_location_id", *COLUMNS).collect())
    found = zone_periods.zone_period_profile(stored).collect()
    assert len(found) == len(groups)
    for row in found:
        trips = groups[row.period, row.pickup_location_id]
        zones = {t.dropoff_location_id for t in trips} - {None}
        assert row.total_trips == len(trips) and abs(row.dropoff_zones - len(zones)) <= 0.05 * len(zones)
        for k, column in enumerate(COLUMNS):
            values = [t[column] for t in trips]
            assert _close_in_rank(values, 0.5, row[4 + 2 * k]) and _close_in_rank(values, 0.95, row[5 + 2 * k])
