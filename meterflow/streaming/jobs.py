"""Continuous versions of the cleaning, quarantine, summary and late-merge
jobs.

The batch operators are reused unchanged on streaming DataFrames: cleaning
and quarantining are per-row filters, the summaries are grouped aggregates
over a stream-static join with the zone dictionary.  Rows are grouped by
their file month, never by event time, so no watermark is set and a late or
misfiled row is always counted; state is one row per group.

Every job takes a ``checkpoint`` folder.  Stopping a job and starting it
again with the same checkpoint and output resumes at the first uncommitted
micro-batch and ends with the same result as one uninterrupted run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from meterflow.functions.rules import DEFAULT_RULES, CleaningRules
from meterflow.operators import gold
from meterflow.operators.audit import rejected_trips
from meterflow.operators.quality import layer_retention_by_month
from meterflow.operators.silver import silver_trips
from meterflow.plans.pipeline import MergeReport, merge_late_delivery
from meterflow.schemas import BRONZE_TRIPS, PARTITION_COLUMNS
from meterflow.sources.conform import conform
from meterflow.streaming.sinks import read_output, start_file_sink, start_summary
from meterflow.streaming.sources import delivery_stream, trip_stream



# Row outputs -------------------------------------------------------------------

def clean_trips(
    spark: SparkSession,
    source: str,
    out: str,
    checkpoint: str,
    trigger: dict | None = None,
    max_files_per_trigger: int | None = None,
    rules: CleaningRules = DEFAULT_RULES,
) -> StreamingQuery:
    """Clean arriving raw trips into Parquet at ``out``, by file month."""
    cleaned = silver_trips(trip_stream(spark, source, max_files_per_trigger), rules)
    return start_file_sink(cleaned, out, checkpoint, PARTITION_COLUMNS, trigger, "clean_trips")


def quarantine_trips(
    spark: SparkSession,
    source: str,
    out: str,
    checkpoint: str,
    trigger: dict | None = None,
    max_files_per_trigger: int | None = None,
    rules: CleaningRules = DEFAULT_RULES,
) -> StreamingQuery:
    """Set aside arriving raw trips that cleaning drops, with their reasons,
    as Parquet at ``out`` by file month.  With :func:`clean_trips` on the
    same source every raw row lands in exactly one of the two outputs."""
    rejected = rejected_trips(trip_stream(spark, source, max_files_per_trigger), rules)
    return start_file_sink(rejected, out, checkpoint, PARTITION_COLUMNS, trigger, "quarantine_trips")


# Running summaries -------------------------------------------------------------

def monthly_performance(
    spark: SparkSession,
    source: str,
    out: str,
    checkpoint: str,
    trigger: dict | None = None,
    max_files_per_trigger: int | None = None,
    rules: CleaningRules = DEFAULT_RULES,
) -> StreamingQuery:
    """Keep the eight monthly measures of the cleaned trips up to date."""
    cleaned = silver_trips(trip_stream(spark, source, max_files_per_trigger), rules)
    return start_summary(
        gold.gold_monthly_performance(cleaned), out, checkpoint, trigger, "monthly_performance"
    )


def zone_performance(
    spark: SparkSession,
    source: str,
    zones: DataFrame,
    out: str,
    checkpoint: str,
    trigger: dict | None = None,
    max_files_per_trigger: int | None = None,
    rules: CleaningRules = DEFAULT_RULES,
) -> StreamingQuery:
    """Keep the pickup-zone summary per file month up to date; the zone
    dictionary is a static side joined to every micro-batch."""
    cleaned = silver_trips(trip_stream(spark, source, max_files_per_trigger), rules)
    return start_summary(
        gold.gold_zone_performance(cleaned, zones), out, checkpoint, trigger, "zone_performance"
    )


def route_performance(
    spark: SparkSession,
    source: str,
    zones: DataFrame,
    out: str,
    checkpoint: str,
    trigger: dict | None = None,
    max_files_per_trigger: int | None = None,
    rules: CleaningRules = DEFAULT_RULES,
) -> StreamingQuery:
    """Keep the directed route summary per file month up to date."""
    cleaned = silver_trips(trip_stream(spark, source, max_files_per_trigger), rules)
    return start_summary(
        gold.gold_route_performance(cleaned, zones), out, checkpoint, trigger, "route_performance"
    )


def layer_retention(
    spark: SparkSession,
    source: str,
    out: str,
    checkpoint: str,
    trigger: dict | None = None,
    max_files_per_trigger: int | None = None,
    rules: CleaningRules = DEFAULT_RULES,
) -> StreamingQuery:
    """Keep raw and cleaned row counts per file month up to date while a
    delivery lands, so a month with a collapsing retention rate shows
    before the load finishes."""
    raw = trip_stream(spark, source, max_files_per_trigger)
    return start_summary(
        layer_retention_by_month(raw, rules), out, checkpoint, trigger, "layer_retention"
    )


def rejection_reasons(
    spark: SparkSession,
    source: str,
    out: str,
    checkpoint: str,
    trigger: dict | None = None,
    max_files_per_trigger: int | None = None,
    rules: CleaningRules = DEFAULT_RULES,
) -> StreamingQuery:
    """Keep the count of rejected raw rows per file month and reason up to
    date while a delivery lands; a row with two reasons counts under both.
    State is one row per month and reason."""
    rejected = rejected_trips(trip_stream(spark, source, max_files_per_trigger), rules)
    per_reason = (
        rejected.select("year", "month", F.explode("reasons").alias("reason"))
        .groupBy("year", "month", "reason")
        .agg(F.count(F.lit(1)).alias("rejected_rows"))
    )
    return start_summary(per_reason, out, checkpoint, trigger, "rejection_reasons")


# Late deliveries ----------------------------------------------------------------

def late_deliveries(
    spark: SparkSession,
    source: str,
    out: str,
    checkpoint: str,
    trigger: dict | None = None,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Cast late deliveries arriving under ``source`` to the raw trip schema and
    gather them at ``out``, from where :func:`land_deliveries` merges them."""
    conformed = conform(delivery_stream(spark, source, max_files_per_trigger))
    return start_file_sink(conformed, out, checkpoint, (), trigger, "late_deliveries")


def land_deliveries(spark: SparkSession, bronze_path: str, gathered: str, staging: str) -> MergeReport:
    """Add the gathered trips that equal no landed one to the raw table.

    This is the batch merge over those rows, so doing it again adds nothing,
    nor does a batch merge of the same delivery.  It may run while the stream
    does; a copy of a trip that arrives after the trip was landed is a re-send.
    """
    return merge_late_delivery(spark, bronze_path, read_output(spark, gathered, BRONZE_TRIPS), staging)
