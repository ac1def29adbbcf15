"""Packing of fragmented months and withdrawal of a delivery, on tables made
up for the tests."""

from __future__ import annotations

from collections import Counter

import pytest

from meterflow.plans import pipeline, upkeep
from meterflow.sources.files import land_trips, read_trips, unsorted_writes
from rows import raw, trip, zones


def _rows(df) -> Counter:
    return Counter(tuple(r) for r in df.select(*sorted(df.columns)).collect())


def _files(spark, path: str) -> dict:
    files = read_trips(spark, path).select("month", "_metadata.file_path").distinct().collect()
    return {m: {r.file_path for r in files if r.month == m} for m in {r.month for r in files}}


@pytest.fixture
def scattered(spark, scratch):
    """January in six files, February in two."""
    path = scratch + "/trips"
    rows = [trip(passenger_count=i) for i in range(6)] + [trip(passenger_count=i, month="02", vendorid=None) for i in (1, 1)]
    for row in rows:
        raw(spark, [row]).write.mode("append").partitionBy("year", "month").parquet(path)
    return path


def test_only_fragmented_months_are_rewritten(spark, scattered, scratch):
    rows, files = _rows(read_trips(spark, scattered)), _files(spark, scattered)
    found = {r.month: r for r in upkeep.compact_fragmented_months(spark, scattered, scratch + "/copy").collect()}
    assert [(found[m].row_count, found[m].files_before, found[m].files_after, found[m].rewritten) for m in ("01", "02")] == [
        (6, 6, 1, True),
        (2, 2, 2, False),
    ]
    assert _rows(read_trips(spark, scattered)) == rows
    packed = _files(spark, scattered)
    assert packed["02"] == files["02"]
    again = upkeep.compact_fragmented_months(spark, scattered, scratch + "/second").collect()
    assert not any(r.rewritten for r in again) and _files(spark, scattered) == packed


def test_nothing_is_replaced_by_a_copy_that_lacks_rows(spark, scattered, scratch, monkeypatch):
    files = _files(spark, scattered)
    write = upkeep._write_month
    monkeypatch.setattr(upkeep, "_write_month", lambda trips, *rest: write(trips.limit(5), *rest))
    with pytest.raises(RuntimeError, match="was not changed"):
        upkeep.compact_fragmented_months(spark, scattered, scratch + "/copy")
    assert _files(spark, scattered) == files


def test_a_month_lost_by_a_stop_comes_back_from_the_copy(spark, scattered, scratch):
    rows = read_trips(spark, scattered)
    expected = _rows(rows)
    upkeep.compact_fragmented_months(spark, scattered, scratch + "/copy")
    # What a stop between the removal of a month and its replacement leaves.
    stopped = scratch + "/stopped"
    land_trips(read_trips(spark, scattered, month="02"), stopped)
    assert upkeep.restore_missing_months(spark, stopped, scratch + "/copy") == [("2015", "01")]
    assert _rows(read_trips(spark, stopped)) == expected
    assert upkeep.restore_missing_months(spark, stopped, scratch + "/copy") == []


def test_a_month_is_packed_without_sorting_its_rows(spark, scattered, scratch, monkeypatch):
    held = []
    monkeypatch.setattr(upkeep, "unsorted_writes", lambda s: held.append(s) or unsorted_writes(s))
    upkeep.compact_fragmented_months(spark, scattered, scratch + "/copy")
    # Once for the copy and once for the month that it replaces.
    assert len(held) == 2


def test_only_trips_like_the_added_ones_are_shuffled(spark, scattered):
    added = raw(spark, [trip(passenger_count=3), trip(passenger_count=1, month="02", vendorid=None)])
    table = read_trips(spark, scattered)
    kept = upkeep._without(table, added)
    assert _rows(kept) == _rows(table.where("month = '01' and passenger_count != 3"))
    others = kept._jdf.queryExecution().optimizedPlan().children().head().toString()
    assert "LeftAnti" in kept._jdf.queryExecution().optimizedPlan().toString() and "LeftAnti" not in others


def test_withdrawal_leaves_the_tables_as_before_the_merge(spark, scratch):
    listed = zones(spark, [(1, "A", "x", "s"), (2, "B", "y", "s")])
    landed = [trip(), trip(), trip(month="02", tip_amount=None), trip(month="03", fare_amount=-1.0), trip(month="04")]
    # A re-send, repeated new rows, a month's only valid trip, a month of its own.
    late = [trip(), trip(tip_amount=None), trip(tip_amount=None), trip(month="03"), trip(month="03", year="2016"), trip(month="04")]
    path, root = scratch + "/trips", scratch + "/tables"
    land_trips(raw(spark, landed), path)
    pipeline.build_gold_tables(spark, read_trips(spark, path), listed, root)

    def tables() -> list[Counter]:
        stored = [read_trips(spark, path), pipeline.read_silver(spark, root, pipeline.silver_schema(spark))]
        return [_rows(t) for t in stored + [pipeline.read_gold(spark, root, name) for name in pipeline.GOLD_TABLES]]

    before, untouched = tables(), _files(spark, path)["04"]
    pipeline.refresh_late_months(spark, path, raw(spark, late), listed, root, scratch + "/staged")
    assert tables() != before
    added = read_trips(spark, scratch + "/staged")
    found = upkeep.withdraw_delivery(spark, path, added, listed, root, scratch + "/copy").collect()
    assert {tuple(r) for r in found} == {
        ("2015", "01", 4, 2, 2, 2),
        ("2015", "02", 1, 0, 1, 1),
        ("2015", "03", 2, 1, 1, 0),
        ("2015", "04", 1, 0, 1, 1),
        ("2016", "03", 1, 1, 0, 0),
    }
    assert tables() == before and _files(spark, path)["04"] == untouched
    again = upkeep.withdraw_delivery(spark, path, added, listed, root, scratch + "/second").collect()
    assert not any(r.withdrawn_rows for r in again) and tables() == before
