"""Runs that stopped halfway are finished by running them again."""

from __future__ import annotations

import pytest
from compare import diff, spark_rows
from meterflow.operators.outliers import zone_pair_duration_profile
from meterflow.plans import pipeline
from meterflow.plans.tables import bronze, late, zones
from pyspark.sql import functions as F


def _tables(spark, root):
    return {n: spark_rows(pipeline.read_gold(spark, root, n)) for n in pipeline.GOLD_TABLES}


def test_refresh_after_a_stop_between_merge_and_refresh(spark, small, scratch):
    raw, z, delivery = bronze(spark, small), zones(spark, small), late(spark, small)
    path, root, full = f"{scratch}/raw", f"{scratch}/tables", f"{scratch}/full"
    pipeline.land_trips(raw, path)
    pipeline.build_gold_tables(spark, raw, z, root)
    pipeline.merge_late_delivery(spark, path, delivery, f"{scratch}/stopped")
    pipeline.refresh_late_months(spark, path, delivery, z, root, f"{scratch}/again")
    pipeline.build_gold_tables(spark, pipeline.read_trips(spark, path), z, full)
    expected = _tables(spark, full)
    for name, rows in _tables(spark, root).items():
        assert not diff(rows, expected[name]), name


def test_an_occupied_summary_is_refused_before_anything_is_written(spark, small, scratch):
    spark.range(1).write.parquet(f"{scratch}/gold_zone_performance")
    with pytest.raises(FileExistsError):
        pipeline.build_gold_tables(spark, bronze(spark, small), zones(spark, small), scratch)
    assert not pipeline.path_exists(spark, pipeline.silver_path(scratch))


def test_duration_percentiles_are_close_in_rank(spark, small):
    trips = bronze(spark, small)
    one = trips.groupBy("pulocationid", "dolocationid").count().orderBy(F.desc("count")).first()
    pair = (F.col("pulocationid") == one[0]) & (F.col("dolocationid") == one[1])
    minutes = "timestampdiff(MINUTE, tpep_pickup_datetime, tpep_dropoff_datetime)"
    all_minutes = sorted(r[0] for r in trips.where(pair).selectExpr(minutes).collect() if r[0] is not None)
    row = zone_pair_duration_profile(trips.where(pair)).first()
    n = len(all_minutes)
    assert (row.timed_trips, row.max_duration) == (n, all_minutes[-1])
    for share, got in ((0.5, row.median_duration), (0.95, row.p95_duration), (0.99, row.p99_duration)):
        below, upto = sum(x < got for x in all_minutes), sum(x <= got for x in all_minutes)
        assert below - 0.01 * n <= share * n <= upto + 0.01 * n + 1
