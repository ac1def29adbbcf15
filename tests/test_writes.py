"""Tables are written by month without more shuffles and sorts than they need."""

from __future__ import annotations

import uuid
from collections import Counter

from meterflow.plans import pipeline, streamed
from meterflow.sources.files import land_trips, read_trips, unsorted_writes
from rows import raw, trip

SETTING = "spark.sql.maxConcurrentOutputFileWriters"


def _stages(spark, action) -> int:
    """How many stages ``action`` runs."""
    context, group = spark.sparkContext, uuid.uuid4().hex
    context.setJobGroup(group, "")
    action()
    tracker = context.statusTracker()
    return len({s for job in tracker.getJobIdsForGroup(group) for s in tracker.getJobInfo(job).stageIds})


def _trips(spark):
    return raw(spark, [trip(passenger_count=i, month=f"0{1 + i % 3}") for i in range(9)])


def test_rows_of_a_table_by_month_are_written_without_a_shuffle(spark, scratch):
    land_trips(_trips(spark), scratch + "/trips")
    table = read_trips(spark, scratch + "/trips")
    assert _stages(spark, lambda: pipeline.write_months(table, scratch + "/a", "static", by_month=True)) == 1
    assert _stages(spark, lambda: pipeline.write_months(table, scratch + "/b", "static")) > 1
    rows = [Counter(map(tuple, read_trips(spark, scratch + p).collect())) for p in ("/trips", "/a", "/b")]
    assert rows[0] == rows[1] == rows[2]


def test_months_are_written_side_by_side_without_a_sort(spark, scratch):
    _trips(spark).createOrReplaceTempView("raw_trips")
    name = pipeline.unique_table_name("by_month")
    spark.sql(f"create table {name} (n long, month string) using parquet partitioned by (month)")
    insert = f"explain insert into {name} select passenger_count, month from raw_trips"
    before = spark.conf.get(SETTING)
    with unsorted_writes(spark):
        assert "Sort" not in spark.sql(insert).first()[0]
    assert spark.conf.get(SETTING) == before and "Sort" in spark.sql(insert).first()[0]


def test_streams_write_months_side_by_side(spark, small, monkeypatch):
    seen, run = [], streamed.run_to_end
    monkeypatch.setattr(streamed, "run_to_end", lambda query: seen.append(int(spark.conf.get(SETTING))) or run(query))
    assert streamed.stream_silver_trips(spark, small).count() > 0
    streamed.stream_rejected_quarantine(spark, small)
    assert len(seen) == 2 and min(seen) > 1
