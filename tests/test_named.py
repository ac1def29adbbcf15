"""Tables stored by name, and the hand-kept dictionary file."""

from __future__ import annotations

import os

import pytest
from compare import diff, spark_rows
from meterflow.plans import jobs, named, pipeline, stored
from meterflow.plans.tables import bronze, zone_lines
from meterflow.sources.zone_csv import zone_rows


def test_zone_lines(spark):
    # A made-up dictionary file.
    lines = [
        '"locationid","borough","zone","service_zone"',
        '1,"East","Pier, Dock, and ""Old"" Yard","Core"',
        '2,West, Plain zone ,',
        '2,"West","","x"',
        '3,"West"',
        '4,"West","unfinished,x',
        "",
        None,
    ]
    rows = spark.createDataFrame([(x,) for x in lines], "line string")
    assert sorted(map(tuple, zone_rows(rows).collect()), key=str) == [
        (1, "East", 'Pier, Dock, and "Old" Yard', "Core"),
        (2, "West", " Plain zone ", None),
        (2, "West", "", "x"),
    ]
    quoted = {r.zone for r in zone_rows(rows, keep_quotes=True).collect()}
    assert quoted == {'"Pier, Dock, and "Old" Yard"', " Plain zone ", '""'}


def test_stored_tables_hold_the_computed_rows(spark, small):
    for name in ("silver_trips", "gold_monthly_performance", "gold_zone_performance", "gold_route_performance"):
        got, expected = getattr(stored, name)(spark, small), getattr(jobs, name)(spark, small)
        assert [(f.name, f.dataType) for f in got.schema] == [(f.name, f.dataType) for f in expected.schema]
        assert not diff(spark_rows(got), spark_rows(expected))


def test_published_tables_are_refused_then_replaced(spark, odd, scratch):
    prefix, root = pipeline.unique_table_name("t") + "_", os.path.join(scratch, "published")
    trips, lines = bronze(spark, odd), zone_lines(spark, odd)
    first = named.publish(spark, trips, lines, prefix, root)
    before = {r.table_name: r.asDict() for r in named.describe_tables(spark, first.names).collect()}
    assert before["trips"]["row_count"] == trips.count() and before["trips"]["partition_columns"] == ["year", "month"]
    assert before["gold_zone_performance"]["partition_columns"] == []
    with pytest.raises(FileExistsError):
        named.publish(spark, trips, lines, prefix, root)
    again = named.publish(spark, trips, lines, prefix, root, mode="overwrite")
    assert {r.table_name: r.asDict() for r in named.describe_tables(spark, again.names).collect()} == before


def test_landing_again_under_the_same_name(spark, small, scratch):
    name, path = pipeline.unique_table_name("landed"), os.path.join(scratch, "landed")
    trips = bronze(spark, small)
    pipeline.land_bronze(spark, trips, path, name)
    one_month = trips.where("year = '2016' and month = '03'")
    assert pipeline.land_bronze(spark, one_month, path, name, mode="overwrite").count() == one_month.count()
    with pytest.raises(FileExistsError):
        pipeline.land_bronze(spark, trips, path + "-other", name, mode="overwrite")
