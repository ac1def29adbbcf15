"""Streaming jobs over a folder of input tables.

Each job watches the folder's raw trips (or late delivery) as a file
stream, runs every file present to the end (``availableNow`` trigger), and
returns what it reads back from its output.  Outputs and checkpoints go to
fresh folders under the session's shared checkpoint folder.  Started again
with the same folders, a job resumes where it stopped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import LongType, StringType, StructField, StructType

from meterflow.operators import gold
from meterflow.operators.audit import rejected_trips
from meterflow.operators.quality import layer_retention_by_month
from meterflow.operators.silver import silver_trips
from meterflow.plans import pipeline
from meterflow.plans.tables import bronze, late_path, table_path, zones
from meterflow.schemas import BRONZE_TRIPS
from meterflow.sources.files import fresh_dir, read_trips, unsorted_writes
from meterflow.streaming import jobs as streams
from meterflow.streaming.sinks import read_output, run_to_end


def _empty_raw(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame([], BRONZE_TRIPS)


def _trips(folder: str) -> str:
    return table_path(folder, "trips")


def _folders(spark: SparkSession, label: str) -> tuple[str, str]:
    return fresh_dir(spark, f"{label}-out"), fresh_dir(spark, f"{label}-checkpoint")


def stream_silver_trips(spark: SparkSession, folder: str) -> DataFrame:
    out, ckpt = _folders(spark, "stream-silver")
    with unsorted_writes(spark):
        run_to_end(streams.clean_trips(spark, _trips(folder), out, ckpt))
    return read_output(spark, out, silver_trips(_empty_raw(spark)).schema)


def stream_rejected_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    out, ckpt = _folders(spark, "stream-quarantine")
    with unsorted_writes(spark):
        run_to_end(streams.quarantine_trips(spark, _trips(folder), out, ckpt))
    return read_output(spark, out, rejected_trips(_empty_raw(spark)).schema)


def stream_monthly_performance(spark: SparkSession, folder: str) -> DataFrame:
    out, ckpt = _folders(spark, "stream-monthly")
    run_to_end(streams.monthly_performance(spark, _trips(folder), out, ckpt))
    schema = gold.gold_monthly_performance(silver_trips(_empty_raw(spark))).schema
    return read_output(spark, out, schema)


def stream_zone_performance(spark: SparkSession, folder: str) -> DataFrame:
    out, ckpt = _folders(spark, "stream-zones")
    z = zones(spark, folder)
    run_to_end(streams.zone_performance(spark, _trips(folder), z, out, ckpt))
    schema = gold.gold_zone_performance(silver_trips(_empty_raw(spark)), z).schema
    return read_output(spark, out, schema)


def stream_route_performance(spark: SparkSession, folder: str) -> DataFrame:
    out, ckpt = _folders(spark, "stream-routes")
    z = zones(spark, folder)
    run_to_end(streams.route_performance(spark, _trips(folder), z, out, ckpt))
    schema = gold.gold_route_performance(silver_trips(_empty_raw(spark)), z).schema
    return read_output(spark, out, schema)


def stream_layer_retention_by_month(spark: SparkSession, folder: str) -> DataFrame:
    out, ckpt = _folders(spark, "stream-retention")
    run_to_end(streams.layer_retention(spark, _trips(folder), out, ckpt))
    schema = layer_retention_by_month(_empty_raw(spark)).schema
    return read_output(spark, out, schema)


def stream_quarantine_reason_counts(spark: SparkSession, folder: str) -> DataFrame:
    out, ckpt = _folders(spark, "stream-reasons")
    run_to_end(streams.rejection_reasons(spark, _trips(folder), out, ckpt))
    schema = StructType(
        [
            StructField("year", StringType()),
            StructField("month", StringType()),
            StructField("reason", StringType()),
            StructField("rejected_rows", LongType(), False),
        ]
    )
    return read_output(spark, out, schema)


def stream_late_merge(spark: SparkSession, folder: str) -> DataFrame:
    """Land the raw trips, merge the late delivery as a stream, and read the
    raw table again."""
    landed = fresh_dir(spark, "bronze")
    pipeline.land_bronze(spark, bronze(spark, folder), landed)
    out, ckpt = _folders(spark, "stream-late")
    run_to_end(streams.late_deliveries(spark, late_path(folder), out, ckpt))
    streams.land_deliveries(spark, landed, out, fresh_dir(spark, "staging"))
    return read_trips(spark, landed)
