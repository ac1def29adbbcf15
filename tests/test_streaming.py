"""Streaming jobs end with the batch result, whatever the batching, and
across a stop in the middle of a run and a restart from the checkpoint."""

from __future__ import annotations

import os
import shutil
import time

import pytest
from pyspark.sql import functions as F

from compare import diff, spark_rows
from meterflow.operators import gold
from meterflow.operators.audit import rejected_trips
from meterflow.operators.quality import layer_retention_by_month
from meterflow.operators.silver import silver_trips
from meterflow.plans import pipeline
from meterflow.plans.tables import bronze, late, late_path, zones
from meterflow.sources.files import read_trips
from meterflow.streaming import jobs as streams
from meterflow.streaming.sinks import read_output, run_to_end

PIECES = 6


def _split(df, folder: str) -> list[str]:
    df.repartition(PIECES).write.parquet(folder)
    return sorted(os.path.join(folder, f) for f in os.listdir(folder) if f.endswith(".parquet"))


@pytest.fixture(scope="module")
def raw_files(spark, small, tmp_path_factory):
    return _split(bronze(spark, small), str(tmp_path_factory.mktemp("raw-pieces") / "t"))


@pytest.fixture(scope="module")
def late_files(spark, small, tmp_path_factory):
    df = spark.read.parquet(late_path(small))
    return _split(df, str(tmp_path_factory.mktemp("late-pieces") / "t"))


def _arrive(files: list[str], landing: str) -> None:
    os.makedirs(landing, exist_ok=True)
    for f in files:
        shutil.copy(f, os.path.join(landing, os.path.basename(f)))


def _wait_for_batches(query, n: int, timeout_s: float = 120) -> None:
    end = time.time() + timeout_s
    while time.time() < end:
        done = [p for p in query.recentProgress if p["numInputRows"] > 0]
        if len(done) >= n or not query.isActive:
            return
        time.sleep(0.2)
    raise TimeoutError("stream made no progress")


def _stop_and_resume(start, files: list[str], landing: str) -> None:
    """Half the files arrive; the job runs a micro-batch at a time and is
    stopped after two; the rest arrive and the job resumes to the end."""
    half = len(files) // 2
    _arrive(files[:half], landing)
    q = start({"processingTime": "0 seconds"}, 1)
    _wait_for_batches(q, 2)
    q.stop()
    _arrive(files[half:], landing)
    run_to_end(start(None, 2), timeout_s=300)


def _same(a, b):
    problems = diff(spark_rows(a), spark_rows(b))
    assert not problems, "\n".join(problems)


def test_clean_and_quarantine(spark, small, raw_files, scratch):
    landing = os.path.join(scratch, "landing")
    clean_out, q_out = os.path.join(scratch, "clean"), os.path.join(scratch, "quarantine")

    def start(trigger, per):
        return streams.clean_trips(spark, landing, clean_out, os.path.join(scratch, "ck1"), trigger, per)

    _stop_and_resume(start, raw_files, landing)
    run_to_end(streams.quarantine_trips(spark, landing, q_out, os.path.join(scratch, "ck2"), None, 1))
    everything = bronze(spark, small)
    cleaned = read_output(spark, clean_out, silver_trips(everything).schema)
    quarantined = read_output(spark, q_out, rejected_trips(everything).schema)
    _same(cleaned, silver_trips(everything))
    _same(quarantined, rejected_trips(everything))
    assert cleaned.count() + quarantined.count() == everything.count()


@pytest.mark.parametrize("kind", ["monthly", "zones", "routes", "retention", "reasons"])
def test_running_summaries(spark, small, raw_files, scratch, kind):
    landing, out, ck = (os.path.join(scratch, n) for n in ("landing", "out", "ck"))
    z = zones(spark, small)
    everything = bronze(spark, small)
    cleaned = silver_trips(everything)
    expected = {
        "monthly": gold.gold_monthly_performance(cleaned),
        "zones": gold.gold_zone_performance(cleaned, z),
        "routes": gold.gold_route_performance(cleaned, z),
        "retention": layer_retention_by_month(everything),
        "reasons": (
            rejected_trips(everything)
            .select("year", "month", F.explode("reasons").alias("reason"))
            .groupBy("year", "month", "reason")
            .agg(F.count(F.lit(1)).alias("rejected_rows"))
        ),
    }[kind]

    def start(trigger, per):
        if kind == "monthly":
            return streams.monthly_performance(spark, landing, out, ck, trigger, per)
        if kind == "zones":
            return streams.zone_performance(spark, landing, z, out, ck, trigger, per)
        if kind == "routes":
            return streams.route_performance(spark, landing, z, out, ck, trigger, per)
        if kind == "retention":
            return streams.layer_retention(spark, landing, out, ck, trigger, per)
        return streams.rejection_reasons(spark, landing, out, ck, trigger, per)

    _stop_and_resume(start, raw_files, landing)
    _same(read_output(spark, out, expected.schema), expected)


def test_late_merge(spark, small, late_files, scratch):
    landed = os.path.join(scratch, "bronze")
    pipeline.land_bronze(spark, bronze(spark, small), landed)
    landing, out, ck = (os.path.join(scratch, n) for n in ("landing", "out", "ck"))

    def start(trigger, per):
        return streams.late_deliveries(spark, landing, out, ck, trigger, per)

    _stop_and_resume(start, late_files, landing)
    assert streams.land_deliveries(spark, landed, out, os.path.join(scratch, "land")).added_rows > 0
    merged = read_trips(spark, landed)

    expected_path = os.path.join(scratch, "batch-bronze")
    pipeline.land_bronze(spark, bronze(spark, small), expected_path)
    pipeline.merge_late_delivery(spark, expected_path, late(spark, small), os.path.join(scratch, "staging"))
    _same(merged, read_trips(spark, expected_path))

    # Neither landing again nor a batch merge of the same delivery adds rows.
    assert streams.land_deliveries(spark, landed, out, os.path.join(scratch, "again")).added_rows == 0
    batch = pipeline.merge_late_delivery(spark, landed, late(spark, small), os.path.join(scratch, "batch"))
    assert batch.added_rows == 0


def test_a_stream_without_input_reads_as_empty(spark, small, scratch):
    schema = gold.gold_monthly_performance(silver_trips(bronze(spark, small))).schema
    assert read_output(spark, os.path.join(scratch, "nothing"), schema).count() == 0
