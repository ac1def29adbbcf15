"""Written tables: landing, repair, compaction, late merges, refreshes and
reruns."""

from __future__ import annotations

import os
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from compare import diff, spark_rows
from meterflow.plans import pipeline
from meterflow.plans.tables import bronze, late, zones
from meterflow.sources.files import compact, count_files, read_trips


def _same(a, b):
    problems = diff(spark_rows(a), spark_rows(b))
    assert not problems, "\n".join(problems)


def test_landing_keeps_month_text_and_refuses_occupied_target(spark, small, scratch):
    path = os.path.join(scratch, "bronze")
    landed = pipeline.land_bronze(spark, bronze(spark, small), path)
    months = {r.month for r in landed.select("month").distinct().collect()}
    assert months == {"01", "02", "03"}
    _same(landed.select(*bronze(spark, small).columns), bronze(spark, small))
    with pytest.raises(Exception):
        pipeline.land_bronze(spark, bronze(spark, small), path)


def test_read_one_month(spark, small, scratch):
    path = os.path.join(scratch, "bronze")
    pipeline.land_bronze(spark, bronze(spark, small), path)
    one = read_trips(spark, path, year="2016", month="01")
    want = bronze(spark, small).filter("year = '2016' and month = '01'")
    _same(one, want)


def test_compaction_keeps_every_row(spark, small, scratch):
    src, dst = os.path.join(scratch, "src"), os.path.join(scratch, "dst")
    bronze(spark, small).repartition(24).write.partitionBy("year", "month").parquet(src)
    compact(spark, src, dst)
    assert count_files(spark, dst) < count_files(spark, src)
    _same(read_trips(spark, dst), read_trips(spark, src))


def test_late_merge_twice_adds_nothing_the_second_time(spark, small, scratch):
    path = os.path.join(scratch, "bronze")
    pipeline.land_bronze(spark, bronze(spark, small), path)
    first = pipeline.merge_late_delivery(spark, path, late(spark, small), os.path.join(scratch, "s1"))
    assert first.added_rows == first.delivered_rows - first.resent_rows > 0
    size = read_trips(spark, path).count()
    second = pipeline.merge_late_delivery(spark, path, late(spark, small), os.path.join(scratch, "s2"))
    assert second.added_rows == 0 and second.months == []
    assert read_trips(spark, path).count() == size


def test_refresh_equals_full_rebuild(spark, small, scratch):
    z = zones(spark, small)
    path = os.path.join(scratch, "bronze")
    pipeline.land_bronze(spark, bronze(spark, small), path)
    root = os.path.join(scratch, "tables")
    pipeline.build_gold_tables(spark, read_trips(spark, path), z, root)
    report = pipeline.refresh_late_months(
        spark, path, late(spark, small), z, root, os.path.join(scratch, "staging")
    )
    assert report.months
    full = os.path.join(scratch, "full")
    pipeline.build_gold_tables(spark, read_trips(spark, path), z, full)
    for name in pipeline.GOLD_TABLES:
        _same(pipeline.read_gold(spark, root, name), pipeline.read_gold(spark, full, name))
    schema = pipeline.silver_schema(spark)
    _same(pipeline.read_silver(spark, root, schema), pipeline.read_silver(spark, full, schema))


def test_build_resume_skips_committed_tables(spark, small, scratch):
    z = zones(spark, small)
    root = os.path.join(scratch, "tables")
    first = pipeline.build_gold_tables(spark, bronze(spark, small), z, root)
    assert set(first.validation.values()) == {0}
    again = pipeline.build_gold_tables(spark, bronze(spark, small), z, root, mode="resume")
    assert set(again.skipped) == {"silver_trips", *pipeline.GOLD_TABLES}
    with pytest.raises(FileExistsError):
        pipeline.build_gold_tables(spark, bronze(spark, small), z, root)
    counts = dict(pipeline.stored_table_counts(spark, root).collect())
    assert counts["silver_trips"] == pipeline.read_silver(
        spark, root, pipeline.silver_schema(spark)
    ).count()


def test_quarantine_accounts_for_every_dropped_row(spark, small, scratch):
    from meterflow.operators.silver import silver_trips

    b = bronze(spark, small)
    path = os.path.join(scratch, "quarantine")
    per_reason = pipeline.quarantine_rejected(spark, b, path)
    assert per_reason.agg(F.sum("rejected_rows")).first()[0] > 0
    stored = spark.read.parquet(path).count()
    assert stored + silver_trips(b).count() == b.count()


@pytest.mark.parametrize("bits", [1 << 27, 1])
def test_probe_finds_exactly_the_landed_rows(spark, odd, monkeypatch, bits):
    """Also where all rows have the same mark, as if all hashes collided."""
    from meterflow.operators import audit

    monkeypatch.setattr(audit, "MARK_BITS", bits)
    b, lt = bronze(spark, odd), late(spark, odd)
    landed = {repr(tuple(r)) for r in b.select(*audit.RAW_COLUMNS).collect()}
    flagged = [(repr(tuple(r)[:-1]), r.hit) for r in audit.flag_present(lt.select(*audit.RAW_COLUMNS), b, flag="hit").collect()]
    assert len(flagged) == lt.count()
    assert all(hit == (row in landed) for row, hit in flagged)
    assert {hit for _, hit in flagged} == {True, False}


def test_probe_tells_rows_apart_that_hash_alike(spark):
    """A hash skips NULLs, so a value that moves to the next column keeps it."""
    from meterflow.operators.audit import flag_present

    schema = "a long, b long, x double"
    table = spark.createDataFrame([(1, None, 0.0), (2, 2, float("nan"))], schema)
    rows = spark.createDataFrame([(None, 1, 0.0), (1, None, -0.0), (2, 2, float("nan")), (2, 2, None)], schema)
    got = [r.hit for r in flag_present(rows, table, ["a", "b", "x"], "hit").orderBy(F.col("a").asc_nulls_first(), F.col("x").desc_nulls_last()).collect()]
    assert got == [False, True, True, False]


def test_merge_finishes_an_append_that_stopped_halfway(spark, small, scratch):
    b, lt = bronze(spark, small), late(spark, small)
    lt = lt.unionByName(lt)
    whole, part = os.path.join(scratch, "whole"), os.path.join(scratch, "part")
    for path in (whole, part):
        pipeline.land_trips(b, path)
    before = {str(f) for f in Path(part).rglob("*.parquet")}
    report = pipeline.merge_late_delivery(spark, whole, lt, os.path.join(scratch, "s1"))
    assert report.added_rows > 0
    pipeline.merge_late_delivery(spark, part, lt, os.path.join(scratch, "s2"))
    added = sorted({str(f) for f in Path(part).rglob("*.parquet")} - before)
    assert len(added) > 1
    for file in added[::2]:
        os.remove(file)
    pipeline.merge_late_delivery(spark, part, lt, os.path.join(scratch, "s3"))
    _same(read_trips(spark, part), read_trips(spark, whole))


def test_rebuild_replaces_the_summaries(spark, small, scratch):
    z = zones(spark, small)
    root = os.path.join(scratch, "tables")
    pipeline.build_gold_tables(spark, bronze(spark, small), z, root)
    pipeline.build_gold_tables(spark, bronze(spark, small), z, root, mode="overwrite")
    from meterflow.operators import gold
    from meterflow.plans.tables import silver

    _same(
        pipeline.read_gold(spark, root, "gold_zone_performance"),
        gold.gold_zone_performance(silver(spark, small), z),
    )


def test_zone_csv_keeps_or_removes_quotes(spark, scratch):
    from meterflow.operators.audit import zone_lookup_unquoted
    from meterflow.sources.files import read_zone_csv

    # A made-up dictionary in the hand-kept CSV form.
    path = os.path.join(scratch, "zones.csv")
    with open(path, "w") as f:
        f.write('"LocationID","Borough","Zone","service_zone"\n')
        f.write('1,"EWR","Newark Airport","EWR"\n')
        f.write('2," Queens ","Jamaica Bay","Boro Zone"\n')
        f.write('264,"Unknown","NV","N/A"\n')
    raw_rows = {r.locationid: r for r in read_zone_csv(spark, path).collect()}
    assert raw_rows[1].zone == '"Newark Airport"'
    standard = {r.locationid: r for r in read_zone_csv(spark, path, keep_quotes=False).collect()}
    assert standard[1].zone == "Newark Airport"
    cleaned = {r.locationid: r for r in zone_lookup_unquoted(read_zone_csv(spark, path)).collect()}
    assert cleaned[1].zone == "Newark Airport" and cleaned[2].borough == "Queens"


def test_command_line_report_and_build(spark, small, scratch):
    from meterflow.__main__ import main
    from meterflow.plans import jobs

    out = os.path.join(scratch, "report")
    assert main(["report", "kpi_summary", "--input", small, "--out", out]) == 0
    _same(spark.read.parquet(out), jobs.kpi_summary(spark, small))
    root = os.path.join(scratch, "tables")
    assert main(["build", "--input", small, "--root", root]) == 0
    _same(pipeline.read_gold(spark, root, "gold_route_performance"), jobs.gold_route_performance(spark, small))
